"""Column expressions for parsing dirty data. Results are independent of the session time zone and ANSI mode."""
