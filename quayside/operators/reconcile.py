"""Load reconciliation: compare source and target as multisets of rows.

Rows are tagged by side and grouped on every column in one shuffle (with a
partial aggregation first), so the comparison never pairs rows up.  Floats are
compared by their exact text so that -0.0 differs from 0.0 and NaN equals NaN;
nested columns are compared by their JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DataType, DoubleType, FloatType, MapType, StructType)


def canonical(col: Column, dtype: DataType) -> Column:
    """A value with the same identity as ``col`` under exact comparison."""
    if isinstance(dtype, (DoubleType, FloatType)):
        return col.cast("string")
    if isinstance(dtype, (ArrayType, StructType, MapType)):
        return F.to_json(col)
    return col


def canonical_frame(df: DataFrame) -> DataFrame:
    return df.select(*[canonical(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in df.schema.fields])


def multiset_diff(source: DataFrame, target: DataFrame) -> DataFrame:
    """One row: source_rows, target_rows, missing_rows (source rows absent from
    the target) and extra_rows (target rows absent from the source)."""
    cols = source.columns
    left = canonical_frame(source).select(*[F.col(f"`{c}`") for c in cols],
                                          F.lit(1).alias("__s"), F.lit(0).alias("__t"))
    right = canonical_frame(target.select(*[F.col(f"`{c}`") for c in cols])).select(
        *[F.col(f"`{c}`") for c in cols], F.lit(0).alias("__s"), F.lit(1).alias("__t"))
    grouped = left.unionByName(right).groupBy(*[F.col(f"`{c}`") for c in cols]).agg(
        F.sum("__s").alias("__ns"), F.sum("__t").alias("__nt")).select("__ns", "__nt")
    s, t = F.col("__ns"), F.col("__nt")
    return grouped.agg(
        F.coalesce(F.sum(s), F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce(F.sum(t), F.lit(0)).cast("bigint").alias("target_rows"),
        F.coalesce(F.sum(F.greatest(s - t, F.lit(0))), F.lit(0)).cast("bigint").alias("missing_rows"),
        F.coalesce(F.sum(F.greatest(t - s, F.lit(0))), F.lit(0)).cast("bigint").alias("extra_rows"),
    )
