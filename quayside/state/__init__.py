"""Run state kept as Parquet tables: high-water marks and run history."""
