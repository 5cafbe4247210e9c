"""The published outputs (rejects, order table, daily summary, CSV exports) and the runs that write them."""
