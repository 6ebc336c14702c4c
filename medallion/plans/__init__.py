"""The sales pipeline, its batch runs, audits and reports, as DataFrame plans."""
