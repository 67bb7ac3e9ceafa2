"""Global positions in sorted order without a single-partition window.

Rows are range-partitioned on the sort key (equal keys land in the same
partition), numbered within each partition, and offset by the row counts of
the partitions before them.  Only the per-partition counts - one row per
partition - are combined in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PID = "__pid"
_SALT = "__row_id"


def sorted_positions(df: DataFrame, order_by: list[str], position_col: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """``df`` plus a 1-based ``position`` in ascending order of ``order_by``;
    equal keys take consecutive positions."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    from quayside.session import shared_root
    shared_root(spark)
    # The row id breaks ties in the range key, so one very frequent value is
    # spread over several partitions instead of filling one task.
    salted = df.withColumn(_SALT, F.monotonically_increasing_id())
    ranged = (salted.repartitionByRange(n, *order_by, _SALT)
              .withColumn(_PID, F.spark_partition_id()).checkpoint())
    within = F.row_number().over(Window.partitionBy(_PID).orderBy(*order_by, _SALT))
    counts = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(_PID, F.coalesce(F.sum("__n").over(
        Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__off"))
    # One row per partition: a size bounded by the partition count.
    numbered = ranged.withColumn("__within", within).join(F.broadcast(offsets), _PID)
    return numbered.select(*df.columns, (F.col("__off") + F.col("__within")).cast("int").alias(position_col))
