"""Column expressions shared across analyses."""
