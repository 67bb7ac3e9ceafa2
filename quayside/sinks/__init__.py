"""Targets: Parquet, CSV, JDBC tables and versioned object-store folders."""
