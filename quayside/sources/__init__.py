"""Sources: Parquet (plain or partitioned), CSV, JDBC tables and queries, SQL
queries over registered views, object-store paths and landed CSV text."""
