"""Structured Streaming versions of validation, quarantine and sales metrics."""
