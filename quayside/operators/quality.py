"""Quality checks of a change feed before it is loaded.

The feed's row identity is ``customer_id``; ``updated_at`` is the change time
(the incremental key) and ``landed_at`` the arrival time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.columns import strip_ws

KEY_PATTERN = r"^SUB-[0-9]{10}\z"
CATEGORICAL = ("gender", "service_type", "contract", "payment_method", "churn")


def violation_reasons(key: str = "customer_id", change: str = "updated_at", arrival: str = "landed_at",
                      key_pattern: str = KEY_PATTERN) -> Column:
    """Sorted array of broken rules: null_key (no change time), bad_key
    (identifier not matching the pattern, case and spaces counting) and
    future_change (change time after arrival)."""
    checks = [
        F.when(F.col(change).isNull(), F.lit("null_key")),
        F.when(~F.coalesce(F.col(key).rlike(key_pattern), F.lit(False)), F.lit("bad_key")),
        F.when(F.col(change) > F.col(arrival), F.lit("future_change")),
    ]
    return F.array_sort(F.filter(F.array(*checks), lambda x: x.isNotNull()))


def validate_feed(feed: DataFrame) -> DataFrame:
    """Rows breaking at least one rule, repeats kept, with their ``reasons``."""
    return feed.select("*", violation_reasons().alias("reasons")).where(F.size("reasons") > 0)


def quarantine_counts(quarantined: DataFrame) -> DataFrame:
    """Quarantined rows per rule."""
    return (quarantined.select(F.explode("reasons").alias("rule")).groupBy("rule")
            .agg(F.count(F.lit(1)).alias("rows")))


def duplicate_deliveries(feed: DataFrame, arrival: str = "landed_at") -> DataFrame:
    """Groups of rows equal in every column but the arrival time (NULLs equal)
    that hold more than one row: copies, distinct landings and their range."""
    same = [c for c in feed.columns if c != arrival]
    grouped = feed.groupBy(*same).agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct(arrival).alias("landings"),
        F.min(arrival).alias("first_landed"), F.max(arrival).alias("last_landed"))
    return grouped.where(F.col("copies") > 1).select(
        "customer_id", "updated_at", "copies", F.col("landings").cast("bigint").alias("landings"),
        "first_landed", "last_landed")


def value_frequency(feed: DataFrame, columns=CATEGORICAL) -> DataFrame:
    """Rows per raw value of each categorical column (NULL is a value), with
    the trimmed lower-case form that variants of one category share."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    counted = feed.select(F.inline(pairs)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("column_name", "value", "rows", F.lower(strip_ws(F.col("value"))).alias("normalized"))


def top_keys(feed: DataFrame, key: str = "customer_id", n: int = 10) -> DataFrame:
    """The ``n`` keys with the most rows (ties by key), with their share."""
    total = feed.select(F.count(F.lit(1))).scalar()
    counts = feed.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    order = [F.col("rows").desc(), F.col(key).asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), key, "rows",
                      (F.col("rows") / total).alias("share"))


def arrival_delays(feed: DataFrame, change: str = "updated_at", arrival: str = "landed_at",
                   accuracy: int = 10_000) -> DataFrame:
    """Delay from change to arrival per landing month: rows, maximum, and the
    50th, 90th and 99th percentiles (seconds), to size a look-back window."""
    delay = (F.timestamp_diff("MICROSECOND", F.col(change), F.col(arrival)) / 1e6).alias("delay")
    month = F.trunc(F.col(arrival).cast("date"), "month").alias("month")
    rows = feed.where(F.col(change).isNotNull()).select(month, delay)
    agg = rows.groupBy("month").agg(F.count(F.lit(1)).alias("rows"), F.max("delay").alias("max_delay_s"),
                                    F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return agg.select("month", "rows", "max_delay_s", F.col("q")[0].alias("p50_s"),
                      F.col("q")[1].alias("p90_s"), F.col("q")[2].alias("p99_s"))
