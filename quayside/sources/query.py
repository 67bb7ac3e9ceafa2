"""A SQL SELECT as the source of a load.

The query runs in Spark SQL over views registered for the load, so Catalyst
pushes its filters and projections into the underlying scans.  A query given
together with an object name wins over the object.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def query_source(spark: SparkSession, query: str, views: dict[str, DataFrame] | None = None) -> DataFrame:
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
