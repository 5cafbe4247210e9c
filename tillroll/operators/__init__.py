"""General-purpose DataFrame operators for skewed data, where a single key may hold a large share of the rows."""
