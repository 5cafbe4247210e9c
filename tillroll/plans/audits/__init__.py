"""Audits of the published metrics: what each rule filtered out, and data quality issues in the input."""
