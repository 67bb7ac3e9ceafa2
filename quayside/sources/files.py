"""File sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.sinks import parquet as pq


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """All columns at a path: a file, a glob, a folder or a target of an earlier load."""
    return pq.read_table(spark, path) if pq.read_manifest(spark, path) else spark.read.parquet(path)


def read_partitioned(spark: SparkSession, root: str, partition_columns: list[str] | None = None) -> DataFrame:
    """A ``key=value/...`` folder tree; partition values come back as columns.

    ``basePath`` pins discovery to the root so that reading a sub-folder still
    yields every partition column; filters on partition columns prune folders.
    """
    df = pq.read_table(spark, root) if pq.read_manifest(spark, root) else spark.read.option("basePath", root).parquet(root)
    for c in partition_columns or []:
        if c in df.columns:
            df = df.withColumn(c, F.col(c).cast("int"))
    return df
