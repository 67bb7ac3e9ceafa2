"""Find the days on which a target differs from its source, and reload only those.

Rows that land late fall behind the mark of an incremental append and never reach
its target.  Each day's rows are summed up in a fingerprint on both sides, which
moves one small row per task and day.  Only days whose fingerprints differ are
compared row by row, and only their folders are replaced.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quayside.operators.reconcile import canonical, canonical_frame
from quayside.sinks import parquet as pq
from quayside.sinks.parquet import PublishHooks
from quayside.state.history import RunHistory, recorded

DAY = "day"
REPORT = "day date, missing_rows bigint, extra_rows bigint"
# A day is written by so many tasks at most, so that a heavy one does not wait for a single task.
TASKS_A_DAY = 4


def by_day(rows: DataFrame, at: str) -> DataFrame:
    """``rows`` plus the calendar day of ``at``, dealt so that each day gets few files."""
    dealt = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns]), F.lit(TASKS_A_DAY))
    return rows.withColumn(DAY, F.to_date(F.col(f"`{at}`"))).repartition(DAY, dealt)


def _on(days: list) -> Column:
    found = F.coalesce(F.col(DAY).isin([day for day in days if day is not None]), F.lit(False))
    return found | F.col(DAY).isNull() if None in days else found


def _fingerprints(rows: DataFrame, columns: list[str], name: str) -> DataFrame:
    """Per day the number of rows and two sums of row hashes, whatever the rows' order."""
    values = [canonical(F.col(f"`{c}`"), rows.schema[c].dataType) for c in columns]
    nulls = F.array(*[F.col(f"`{c}`").isNull() for c in columns])  # a hash passes over NULLs, so their places are hashed too
    sums = [F.sum(F.xxhash64(F.lit(seed), *values, nulls).cast("decimal(20,0)")).alias(f"sum_{seed}") for seed in (1, 2)]
    return rows.groupBy(DAY).agg(F.count(F.lit(1)).alias("n"), *sums).select(DAY, F.struct("n", "sum_1", "sum_2").alias(name))


def differing_days(source: DataFrame, target: DataFrame) -> DataFrame:
    """(day, missing_rows, extra_rows) of each day on which the two do not hold the same rows equally often.

    Both have a column ``day``; rows without one form a group of their own.  NULL
    equals NULL and NaN equals NaN.
    """
    columns = [c for c in source.columns if c != DAY]
    in_source, in_target = _fingerprints(source, columns, "s").alias("a"), _fingerprints(target, columns, "t").alias("b")
    unequal = in_source.join(in_target, F.col(f"a.{DAY}").eqNullSafe(F.col(f"b.{DAY}")), "full_outer").where(~F.col("s").eqNullSafe(F.col("t")))
    # One value for each day, however many rows it has.
    days = [row[0] for row in unequal.select(F.coalesce(f"a.{DAY}", f"b.{DAY}")).collect()]
    if not days:
        return source.sparkSession.createDataFrame([], REPORT)
    sides = [canonical_frame(rows.select(DAY, *[f"`{c}`" for c in columns]).where(_on(days))).withColumn("__n", F.lit(n))
             for rows, n in ((source, 1), (target, -1))]
    surplus = sides[0].unionByName(sides[1]).groupBy(DAY, *[f"`{c}`" for c in columns]).agg(F.sum("__n").alias("__n"))
    return (surplus.groupBy(DAY).agg(F.sum(F.greatest("__n", F.lit(0))).alias("missing_rows"),
                                     F.sum(F.greatest(-F.col("__n"), F.lit(0))).alias("extra_rows"))
            .where("missing_rows > 0 or extra_rows > 0"))


def repair_days(spark: SparkSession, name: str, source: DataFrame, path: str, at: str,
                history: RunHistory | None = None, hooks: PublishHooks | None = None) -> DataFrame:
    """Replace each differing day of the target by the source's rows; the days as ``differing_days`` found them.

    The target is partitioned by ``day``, as ``by_day`` adds it.  All days change in
    one step, and the files of equal days stay untouched.  Where nothing differs,
    nothing is written.  The load's mark is left as it is.
    """
    with recorded(history, name) as run:
        days = differing_days(source.withColumn(DAY, F.to_date(F.col(f"`{at}`"))), pq.read_table(spark, path)).collect()
        if days:
            counted = Observation(f"repair-{uuid.uuid4().hex[:8]}")
            affected = [(row[DAY],) for row in days]
            rows = by_day(source, at).where(_on([day for day, in affected])).observe(counted, F.count(F.lit(1)).alias("rows"))
            pq.write_partitions(rows, path, [DAY], affected, hooks=hooks)
            run.rows = int(counted.get["rows"])
    return spark.createDataFrame(days, REPORT)
