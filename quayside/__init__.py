"""quayside: extract-and-load jobs on Spark.

Moves a source relation (Parquet, CSV, JDBC, object store, or a SQL query) into a
target (Parquet, CSV, JDBC), optionally keeping only rows past a stored high-water
mark, with overwrite, append and upsert writes, schema drift handling, profiling,
reconciliation, run history and log analytics.  Everything is expressed with
DataFrames so that Catalyst plans the work and the rows stay on the executors.
"""

__version__ = "0.1.0"
