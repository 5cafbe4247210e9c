"""Ingestion and validation of raw shop data, before any business rules are applied."""
