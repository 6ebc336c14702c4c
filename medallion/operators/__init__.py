"""Reusable DataFrame operators: snapshot joins, rule tagging, metrics, histories, top-k."""
