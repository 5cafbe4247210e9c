"""Readers for Parquet tables and the CSV and JSON files delivered by the shops."""
