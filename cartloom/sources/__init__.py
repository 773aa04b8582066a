"""Data ingestion: CSV landing, record parsing and typed staging tables."""
