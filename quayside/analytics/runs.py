"""Run-history analytics.

History rows are ``timestamp, pipeline, rows (text), duration_s, status``.  A
run succeeded when its status, trimmed and upper-cased, is ``SUCCESS``.  Rows
written twice (equal in every column) count once wherever runs are counted.
All figures are grouped aggregations with a map-side partial step, so a
pipeline with a huge share of the runs does not pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.earlier import add_earlier
from quayside.functions.marks import value_literal
from quayside.functions.columns import digits_only, strip_ws
from quayside.sources.files import read_table

STALE_AFTER_DAYS = 7


def _status() -> F.Column:
    return F.upper(strip_ws(F.col("status")))


def succeeded() -> F.Column:
    return F.coalesce(_status() == "SUCCESS", F.lit(False))


def recent_runs(history: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` latest runs, newest first, with ``recency`` 1 for the newest.

    Ties on time go to the greater pipeline, rows, duration and status (NULL
    lowest).  The top-k is taken per partition before one small final sort.
    """
    order = [F.col(c).desc_nulls_last() for c in ("timestamp", "pipeline", "rows", "duration_s", "status")]
    top = history.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("recency"),
                      "timestamp", "pipeline", "rows", "duration_s", "status")


def throughput(history: DataFrame) -> DataFrame:
    """Rows per second per pipeline over measured successful runs.

    A run is measured when it succeeded, its rows text is digits only and its
    duration is positive; ``rows_per_s`` is 0 when there is no measured time.
    """
    runs = history.dropDuplicates()
    ok = succeeded()
    measured = ok & F.coalesce(digits_only(F.col("rows")), F.lit(False)) & F.coalesce(F.col("duration_s") > 0, F.lit(False))
    agg = runs.groupBy("pipeline").agg(
        F.count_if(ok).alias("runs"),
        F.count_if(measured).alias("measured"),
        F.coalesce(F.sum(F.when(measured, F.col("rows").cast("bigint"))), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.when(measured, F.col("duration_s"))), F.lit(0.0)).alias("total_seconds"),
    )
    return agg.select("pipeline", "runs", "measured", "total_rows", "total_seconds",
                      F.when(F.col("total_seconds") > 0, F.col("total_rows") / F.col("total_seconds"))
                      .otherwise(F.lit(0.0)).alias("rows_per_s"))


def daily_summary(history: DataFrame) -> DataFrame:
    """Runs per calendar day and pipeline: all, succeeded, failed, unknown and
    rows loaded by succeeded runs with a whole-number row count."""
    runs = history.dropDuplicates()
    status = _status()
    ok = F.coalesce(status == "SUCCESS", F.lit(False))
    failed = F.coalesce(status == "FAILED", F.lit(False))
    loaded = F.when(ok & F.coalesce(digits_only(F.col("rows")), F.lit(False)), F.col("rows").cast("bigint"))
    return runs.groupBy(F.to_date("timestamp").alias("day"), "pipeline").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(ok).alias("succeeded"),
        F.count_if(failed).alias("failed"),
        F.count_if(~ok & ~failed).alias("unknown"),
        F.coalesce(F.sum(loaded), F.lit(0)).cast("bigint").alias("rows_loaded"),
    )


def duration_percentiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 95th-percentile duration of successful runs per pipeline.

    ``percentile_approx`` keeps a mergeable sketch per group (rank error about
    1/accuracy of the group size), so no group is ever sorted in one task.
    """
    runs = history.dropDuplicates().where(succeeded() & (F.col("duration_s") > 0))
    agg = runs.groupBy("pipeline").agg(
        F.count(F.lit(1)).alias("runs"),
        F.max("duration_s").alias("max_s"),
        F.percentile_approx("duration_s", [0.5, 0.95], accuracy).alias("q"),
    )
    return agg.select("pipeline", "runs", "max_s", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p95_s"))


def stale_pipelines(configs: DataFrame, history: DataFrame, days: int = STALE_AFTER_DAYS) -> DataFrame:
    """Configured pipelines whose last success is older than ``days`` before the
    latest recorded run (or missing), plus recorded names with no config."""
    reference = history.select(F.max("timestamp")).scalar()
    last = history.groupBy("pipeline").agg(F.max(F.when(succeeded(), F.col("timestamp"))).alias("last_success"))
    names = configs.select("pipeline", F.lit(True).alias("configured")).distinct()
    joined = names.join(last, "pipeline", "full_outer")
    configured = F.coalesce(F.col("configured"), F.lit(False))
    stale = configured & (F.col("last_success").isNull()
                          | (F.col("last_success") < reference - F.expr(f"INTERVAL {days} DAYS")))
    return joined.select("pipeline", configured.alias("configured"), "last_success",
                         F.coalesce(stale, F.lit(False)).alias("stale"))


def run_gaps(history: DataFrame, times_usual: float = 3) -> DataFrame:
    """Periods in which a pipeline did not run for over ``times_usual`` its usual interval.

    The usual interval is the exact median between a pipeline's runs, whatever
    their status.  A gap that lasts until the newest run of all pipelines is open:
    it has no end.  A pipeline that ran once has no usual interval and no gaps.
    """
    runs = history.select("pipeline", F.col("timestamp").alias("gap_start")).distinct()
    newest = value_literal(runs.agg(F.max("gap_start")).first()[0], history.schema["timestamp"].dataType)
    spans = add_earlier(runs, ["pipeline"], "gap_start", F.col("gap_start"), "gap_end", later=True).withColumn(
        "span", F.timestamp_diff("MICROSECOND", F.col("gap_start"), F.coalesce("gap_end", newest)))
    usual = spans.where("gap_end is not null").groupBy("pipeline").agg(F.median("span").alias("usual"))
    return spans.join(usual, "pipeline").where(F.col("span") > times_usual * F.col("usual")).select(
        "pipeline", "gap_start", "gap_end", (F.col("span") / 1e6).alias("gap_s"), (F.col("usual") / 1e6).alias("usual_s"))


def run_history_recent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most recent recorded runs, newest first."""
    return recent_runs(read_table(spark, tables_dir, "run_history"))


def run_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows loaded per second for each pipeline over its successful runs."""
    return throughput(read_table(spark, tables_dir, "run_history"))


def run_history_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs, failures and rows loaded per day and pipeline."""
    return daily_summary(read_table(spark, tables_dir, "run_history"))


def run_duration_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and tail run duration per pipeline."""
    return duration_percentiles(read_table(spark, tables_dir, "run_history"))


def history_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which a load did not run for much longer than usual."""
    return run_gaps(read_table(spark, tables_dir, "run_history"))


def stale_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored pipelines whose last success is old or missing, and unknown names."""
    return stale_pipelines(read_table(spark, tables_dir, "pipeline_configs"),
                           read_table(spark, tables_dir, "run_history"))


# Expected results in DuckDB SQL over the same tables (used by the tests).
RECENT_RUNS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY timestamp DESC NULLS LAST, pipeline DESC NULLS LAST,
       rows DESC NULLS LAST, duration_s DESC NULLS LAST, status DESC NULLS LAST) AS INTEGER) AS recency,
       timestamp, pipeline, rows, duration_s, status
FROM run_history
ORDER BY recency
LIMIT 5
"""

THROUGHPUT_SQL = """
WITH r AS (SELECT DISTINCT * FROM run_history),
f AS (
  SELECT pipeline, rows, duration_s,
         coalesce(upper(trim(status)) = 'SUCCESS', false) AS ok,
         coalesce(upper(trim(status)) = 'SUCCESS', false)
           AND coalesce(regexp_full_match(rows, '[0-9]+'), false)
           AND coalesce(duration_s > 0, false) AS measured
  FROM r)
SELECT pipeline,
       count(*) FILTER (WHERE ok) AS runs,
       count(*) FILTER (WHERE measured) AS measured,
       coalesce(sum(TRY_CAST(rows AS BIGINT)) FILTER (WHERE measured), 0) AS total_rows,
       coalesce(sum(duration_s) FILTER (WHERE measured), 0.0) AS total_seconds,
       CASE WHEN coalesce(sum(duration_s) FILTER (WHERE measured), 0) > 0
            THEN sum(TRY_CAST(rows AS BIGINT)) FILTER (WHERE measured) / sum(duration_s) FILTER (WHERE measured)
            ELSE 0.0 END AS rows_per_s
FROM f GROUP BY pipeline
"""

DAILY_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT * FROM run_history),
f AS (SELECT CAST(timestamp AS DATE) AS day, pipeline, rows, upper(trim(status)) AS s FROM r)
SELECT day, pipeline, count(*) AS runs,
       count(*) FILTER (WHERE s = 'SUCCESS') AS succeeded,
       count(*) FILTER (WHERE s = 'FAILED') AS failed,
       count(*) FILTER (WHERE s IS NULL OR s NOT IN ('SUCCESS', 'FAILED')) AS unknown,
       coalesce(sum(TRY_CAST(rows AS BIGINT)) FILTER (WHERE s = 'SUCCESS' AND regexp_full_match(rows, '[0-9]+')), 0)
         AS rows_loaded
FROM f GROUP BY day, pipeline
"""

STALE_PIPELINES_SQL = """
WITH ref AS (SELECT max(timestamp) AS t FROM run_history),
last AS (SELECT pipeline, max(timestamp) FILTER (WHERE upper(trim(status)) = 'SUCCESS') AS last_success
         FROM run_history GROUP BY pipeline),
names AS (SELECT DISTINCT pipeline FROM pipeline_configs)
SELECT coalesce(n.pipeline, l.pipeline) AS pipeline,
       n.pipeline IS NOT NULL AS configured,
       l.last_success,
       n.pipeline IS NOT NULL AND (l.last_success IS NULL
         OR l.last_success < (SELECT t FROM ref) - INTERVAL 7 DAY) AS stale
FROM names n FULL OUTER JOIN last l ON n.pipeline = l.pipeline
"""

RUN_GAPS_SQL = """
WITH t AS (SELECT DISTINCT pipeline, timestamp FROM run_history),
i AS (SELECT pipeline, timestamp AS gap_start, lead(timestamp) OVER (PARTITION BY pipeline ORDER BY timestamp) AS gap_end FROM t),
u AS (SELECT pipeline, median(epoch_us(gap_end) - epoch_us(gap_start)) AS usual FROM i WHERE gap_end IS NOT NULL GROUP BY pipeline),
s AS (SELECT i.pipeline, gap_start, gap_end, usual,
             epoch_us(coalesce(gap_end, (SELECT max(timestamp) FROM run_history))) - epoch_us(gap_start) AS span
      FROM i JOIN u ON i.pipeline = u.pipeline)
SELECT pipeline, gap_start, gap_end, span / 1000000.0 AS gap_s, usual / 1000000.0 AS usual_s FROM s WHERE span > 3 * usual
"""
