"""Output sinks: Parquet tables, CSV exports, catalog entries and JDBC tables."""
