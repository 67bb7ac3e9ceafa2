"""Column profiling: one aggregation pass, then one row per column.

Every statistic of every column is computed in a single ``agg`` (a hash
aggregate with map-side partial results; distinct counts and quantiles use
mergeable sketches), and the one wide result row is turned into one row per
column with ``inline`` - all inside Spark, nothing collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DataType, DateType, DecimalType, DoubleType, FloatType,
                               IntegralType, NumericType, StringType, TimestampNTZType, TimestampType)

from quayside.functions.columns import sql_type_name

DISTINCT_RSD = 0.02          # relative standard deviation of approximate distinct counts (2.5 sigma inside 5%)
QUANTILE_ACCURACY = 10_000   # rank error of quantiles is about 1/accuracy of the row count


def _orderable(dtype: DataType) -> bool:
    return isinstance(dtype, (NumericType, StringType, DateType, TimestampType, TimestampNTZType, BooleanType))


def _text(col: Column) -> Column:
    return col.cast("string")


def _avg(col: Column, dtype: DataType) -> Column:
    if isinstance(dtype, IntegralType):
        # Exact sum in decimal so that BIGINT extremes never overflow.
        # The quotient is taken in doubles: a decimal one would keep four digits only.
        return F.try_divide(F.sum(col.cast("decimal(38,0)")).cast("double"), F.count(col))
    if isinstance(dtype, DecimalType):
        return F.try_divide(F.sum(col).cast("double"), F.count(col))
    return F.avg(col.cast("double"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: type, min, max (as text), approximate distinct count, mean,
    sample standard deviation, quartiles, row count and NULL percentage."""
    aggs, rows = [], []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        numeric = isinstance(f.dataType, NumericType)
        p = f"c{i}_"
        aggs += [
            (_text(F.min(c)) if _orderable(f.dataType) else F.lit(None).cast("string")).alias(p + "min"),
            (_text(F.max(c)) if _orderable(f.dataType) else F.lit(None).cast("string")).alias(p + "max"),
            F.approx_count_distinct(c, DISTINCT_RSD).alias(p + "approx"),
            (_avg(c, f.dataType) if numeric else F.lit(None).cast("double")).alias(p + "avg"),
            (F.stddev_samp(c.cast("double")) if numeric else F.lit(None).cast("double")).alias(p + "std"),
            (F.percentile_approx(c.cast("double"), [0.25, 0.5, 0.75], QUANTILE_ACCURACY) if numeric
             else F.lit(None).cast("array<double>")).alias(p + "q"),
            F.count_if(c.isNull()).alias(p + "nulls"),
        ]
        rows.append(F.struct(
            F.lit(f.name).alias("column_name"), F.lit(sql_type_name(f.dataType)).alias("column_type"),
            F.col(p + "min").alias("min"), F.col(p + "max").alias("max"),
            F.col(p + "approx").cast("bigint").alias("approx_unique"),
            F.col(p + "avg").alias("avg"), F.col(p + "std").alias("std"),
            F.col(p + "q")[0].alias("q25"), F.col(p + "q")[1].alias("q50"), F.col(p + "q")[2].alias("q75"),
            F.col("__count").alias("count"),
            F.when(F.col("__count") > 0, F.col(p + "nulls") * 100.0 / F.col("__count")).alias("null_percentage"),
        ))
    wide = df.agg(F.count(F.lit(1)).alias("__count"), *aggs)
    return wide.select(F.inline(F.array(*rows)))


_EXACT_MINMAX = (IntegralType, FloatType, DoubleType, DecimalType, BooleanType, TimestampNTZType,
                 TimestampType, DateType, StringType)
_EXACT_MEAN = (IntegralType, FloatType, DoubleType, DecimalType)


def profile_exact(df: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Exact per-column figures: count, NULLs, distinct non-NULL values (NaN
    equals NaN, -0.0 equals 0.0, lists and structs by content), min and max as
    text for atomic orderable types (NaN above every number), and mean and
    sample standard deviation as doubles for numbers.  Key columns (row
    identifiers) get counts only."""
    aggs, rows = [], []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        p = f"c{i}_"
        has_minmax = isinstance(f.dataType, _EXACT_MINMAX) and f.name not in keys
        has_mean = isinstance(f.dataType, _EXACT_MEAN) and f.name not in keys
        aggs += [
            F.count_if(c.isNull()).alias(p + "nulls"),
            F.count_distinct(c).alias(p + "distinct"),
            (_text(F.min(c)) if has_minmax else F.lit(None).cast("string")).alias(p + "min"),
            (_text(F.max(c)) if has_minmax else F.lit(None).cast("string")).alias(p + "max"),
            (_avg(c, f.dataType) if has_mean else F.lit(None).cast("double")).alias(p + "avg"),
            (F.stddev_samp(c.cast("double")) if has_mean else F.lit(None).cast("double")).alias(p + "std"),
        ]
        rows.append(F.struct(
            F.lit(f.name).alias("column_name"), F.col("__count").alias("count"),
            F.col(p + "nulls").cast("bigint").alias("nulls"), F.col(p + "distinct").cast("bigint").alias("distinct"),
            F.col(p + "min").alias("min"), F.col(p + "max").alias("max"),
            F.col(p + "avg").alias("avg"), F.col(p + "std").alias("std"),
        ))
    wide = df.agg(F.count(F.lit(1)).alias("__count"), *aggs)
    return wide.select(F.inline(F.array(*rows)))


def cardinality(df: DataFrame, exact: bool = False) -> DataFrame:
    """Distinct non-NULL values per column: approximate (2% standard error),
    and exact as well in exact mode (NULL otherwise)."""
    aggs, rows = [], []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.approx_count_distinct(c, DISTINCT_RSD).alias(f"a{i}"))
        aggs.append((F.count_distinct(c) if exact else F.lit(None).cast("bigint")).alias(f"e{i}"))
        rows.append(F.struct(F.lit(f.name).alias("column_name"), F.col(f"a{i}").cast("bigint").alias("approx_unique"),
                             F.col(f"e{i}").cast("bigint").alias("exact_unique")))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def preview(batch: DataFrame, n: int = 50) -> DataFrame:
    """Up to ``n`` rows of the batch, not a random sample; the limit stops the
    scan early, so it never reads the batch more than the write does."""
    return batch.limit(n)


def ordered_preview(df: DataFrame, key: str, n: int = 50, rank_col: str = "preview_rank") -> DataFrame:
    """The first ``n`` rows by ``key`` with ``rank_col`` 1..n (repeatable)."""
    from pyspark.sql import Window
    top = df.orderBy(F.col(f"`{key}`").asc()).limit(n)
    return top.select(F.row_number().over(Window.orderBy(F.col(f"`{key}`").asc())).cast("int").alias(rank_col), *df.columns)
