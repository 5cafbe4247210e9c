"""Customer data maintenance and analysis of purchase behavior over time."""
