"""The storage layer: Parquet and CSV tables, incremental tables and shared scratch space."""
