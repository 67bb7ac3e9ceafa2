"""Jobs and reports over the subscriber change feed.

The feed (``subscriber_feed``) holds change records keyed by ``customer_id``;
``updated_at`` is the change time and the incremental key, ``landed_at`` the
time the row reached the source.  ``subscriber_target`` is the table an
earlier load left, and ``watermark_state`` holds the stored marks.

Per key the current row is the top-ranked one: highest ``updated_at`` (NULL
lowest), then latest ``landed_at``, then greater values of the remaining
columns in order.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from quayside.functions.marks import mark_literal, value_literal
from quayside.functions.ranking import top_per_key
from quayside.operators import profile, quality
from quayside.operators.incremental import incremental_filter, never_loaded
from quayside.operators.merge import merge_into
from quayside.operators.reconcile import canonical_frame
from quayside.operators.schema import SchemaMismatchError, diff_schemas, refused_columns
from quayside.operators.versions import version_history
from quayside.plans.runner import RunOptions, Source, Target, run_load
from quayside.plans.workspace import Workspace
from quayside.sinks import fs
from quayside.sinks.parquet import write_overwrite
from quayside.sources.files import read_table
from quayside.state.watermarks import WatermarkStore, read_marks

log = logging.getLogger("quayside.feed")

FEED, TARGET, STATE = "subscriber_feed", "subscriber_target", "watermark_state"
KEY, CHANGE, ARRIVAL = "customer_id", "updated_at", "landed_at"
RANK_BY = [CHANGE, ARRIVAL]
INCREMENTAL_PIPELINE = "subscribers_incremental"
UPSERT_PIPELINE = "subscribers_upsert"
# Arrival cut-offs of the three-run append schedule (the last run sees everything).
THREE_RUN_CUTOFFS = ("2024-04-01 00:00:00", "2024-08-01 00:00:00", None)


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FEED)


def stored_batch(spark: SparkSession, tables_dir: str, pipeline: str) -> DataFrame:
    """Feed rows past the pipeline's stored mark (all rows if it has none)."""
    feed = _feed(spark, tables_dir)
    stored = WatermarkStore(spark, f"{tables_dir.rstrip('/')}/{STATE}.parquet").read(pipeline)
    mark = (mark_literal(stored.text, stored.mark_type, feed.schema[CHANGE].dataType)
            if stored is not None and stored.usable else None)
    return incremental_filter(feed, CHANGE, mark)


def _upsert_target(ws: Workspace, path: str, evolution: str = "evolve") -> Target:
    return Target("parquet", path=path, mode="upsert", unique_key=KEY, schema_evolution=evolution, rank_by=RANK_BY)


# --- batch selection -------------------------------------------------------

def incremental_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch an incremental run loads: feed rows past the stored mark."""
    return stored_batch(spark, tables_dir, INCREMENTAL_PIPELINE)


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in the incremental batch, the figure a run reports before writing."""
    return stored_batch(spark, tables_dir, INCREMENTAL_PIPELINE).agg(F.count(F.lit(1)).alias("rows"))


def sample_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 50 rows of the incremental batch (not a random sample)."""
    return profile.preview(stored_batch(spark, tables_dir, INCREMENTAL_PIPELINE), 50)


def _incremental_run(spark: SparkSession, tables_dir: str, label: str):
    ws = Workspace.fresh(spark, label, read_table(spark, tables_dir, STATE))
    result = run_load(spark, INCREMENTAL_PIPELINE,
                      Source("frame", frame=_feed(spark, tables_dir), incremental_key=CHANGE),
                      Target("parquet", path=ws.path("target"), mode="append", schema_evolution="evolve"),
                      ws.state, ws.history)
    return ws, result


def watermark_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New mark and row count of the incremental batch, observed during its write."""
    ws, result = _incremental_run(spark, tables_dir, "watermark-max")
    return spark.createDataFrame([(int(result.rows), result.new_mark)], "rows bigint, new_mark timestamp_ntz")


def watermark_state_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The state table after one successful incremental run."""
    ws, _ = _incremental_run(spark, tables_dir, "state-update")
    return ws.state.frame()


def watermark_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the feed pipelines' marks trail the feed, and rows awaiting load."""
    feed = _feed(spark, tables_dir)
    marks = read_marks(read_table(spark, tables_dir, STATE))
    wanted = [INCREMENTAL_PIPELINE, UPSERT_PIPELINE]
    # At most one row per named pipeline reaches the driver.
    stored = {r["pipeline"]: r["mark_ts"] for r in marks.where(F.col("pipeline").isin(*wanted)).collect()}
    aggs = [F.max(CHANGE).alias("source_max")]
    for i, p in enumerate(wanted):
        m = stored.get(p)
        pending = F.count(F.lit(1)) if m is None else F.count_if(F.col(CHANGE) > value_literal(m, TimestampNTZType()))
        aggs.append(pending.alias(f"pending{i}"))
    row = feed.agg(*aggs)
    items = []
    for i, p in enumerate(wanted):
        m = stored.get(p)
        mark = value_literal(m, TimestampNTZType())
        items.append(F.struct(F.lit(p).alias("pipeline"), mark.alias("stored_mark"),
                              F.col("source_max").alias("source_max"),
                              (F.timestamp_diff("MICROSECOND", mark, F.col("source_max")) / 1e6).alias("lag_s"),
                              F.col(f"pending{i}").cast("bigint").alias("pending_rows")))
    return row.select(F.inline(F.array(*items)))


# --- per-key reduction and upserts ------------------------------------------

def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per customer_id."""
    return top_per_key(_feed(spark, tables_dir), [KEY], RANK_BY)


def composite_key_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole feed upserted into an empty target on (customer_id, updated_at)."""
    ws = Workspace.fresh(spark, "composite-upsert")
    target = Target("parquet", path=ws.path("target"), mode="upsert", unique_key="customer_id,updated_at",
                    schema_evolution="evolve", rank_by=[ARRIVAL])
    run_load(spark, "subscribers_by_change", Source("frame", frame=_feed(spark, tables_dir)), target,
             ws.state, ws.history)
    return ws.read("target")


def incremental_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert changes newer than the stored mark into the existing target,
    adding the feed's new columns."""
    ws = Workspace.fresh(spark, "incremental-upsert", read_table(spark, tables_dir, STATE))
    path = ws.seed_target("target", read_table(spark, tables_dir, TARGET))
    run_load(spark, UPSERT_PIPELINE, Source("frame", frame=_feed(spark, tables_dir), incremental_key=CHANGE),
             _upsert_target(ws, path), ws.state, ws.history)
    return ws.read("target")


def _batch_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_per_key(stored_batch(spark, tables_dir, UPSERT_PIPELINE), [KEY], RANK_BY)


def upsert_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What an upsert of the batch does: keys inserted, updated, unchanged, untouched."""
    batch = stored_batch(spark, tables_dir, UPSERT_PIPELINE)
    target = read_table(spark, tables_dir, TARGET)
    top = top_per_key(batch, [KEY], RANK_BY)
    shared = [c for c in target.columns if c in top.columns and c != KEY]
    t = target.select(KEY, *[F.col(c).alias(f"t_{c}") for c in shared], F.lit(True).alias("in_target"))
    b = top.select(KEY, *[F.col(c).alias(f"b_{c}") for c in shared], F.lit(True).alias("in_batch"))
    joined = t.join(b, KEY, "full_outer")
    differs = F.lit(False)
    for c in shared:
        tc, bc = F.col(f"t_{c}"), F.col(f"b_{c}")
        if target.schema[c].dataType != top.schema[c].dataType:
            tc, bc = tc.cast("double"), bc.cast("double")
        differs = differs | ~tc.eqNullSafe(bc)
    in_b, in_t = F.col("in_batch").isNotNull(), F.col("in_target").isNotNull()
    batch_rows = batch.select(F.count(F.lit(1))).scalar()
    return joined.agg(batch_rows.alias("batch_rows"), F.count_if(in_b).alias("batch_keys"),
                      F.count_if(in_b & ~in_t).alias("inserted"), F.count_if(in_b & in_t & differs).alias("updated"),
                      F.count_if(in_b & in_t & ~differs).alias("unchanged"), F.count_if(in_t & ~in_b).alias("untouched"))


def upsert_idempotence_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose row differs between applying the batch once and twice."""
    target = read_table(spark, tables_dir, TARGET)
    top = _batch_top(spark, tables_dir)
    from quayside.operators.schema import plan_schema
    out = plan_schema(top.schema, target.schema, "upsert", "evolve").out_schema
    ws = Workspace.fresh(spark, "idempotence")
    ws.seed_target("once", merge_into(target, top, [KEY], out))
    once = ws.read("once")
    ws.seed_target("twice", merge_into(once, top, [KEY], out))
    twice = ws.read("twice")
    a, b = canonical_frame(once), canonical_frame(twice)
    only_once = a.exceptAll(b).select(KEY).distinct().select(KEY, F.lit("once").alias("side"))
    only_twice = b.exceptAll(a).select(KEY).distinct().select(KEY, F.lit("twice").alias("side"))
    return only_once.unionByName(only_twice)


# --- schema handling ---------------------------------------------------------

def schema_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's schema against the target's: added, target_only, retyped, same."""
    return diff_schemas(spark, _feed(spark, tables_dir).schema, read_table(spark, tables_dir, TARGET).schema)


def schema_retype_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed columns whose type differs in the target, with the rows whose value
    the target's type cannot hold unchanged."""
    from quayside.operators.schema import retype_report
    return retype_report(_feed(spark, tables_dir), read_table(spark, tables_dir, TARGET).schema)


def _append_to_target(spark: SparkSession, tables_dir: str, evolution: str, label: str):
    ws = Workspace.fresh(spark, label, read_table(spark, tables_dir, STATE))
    path = ws.seed_target("target", read_table(spark, tables_dir, TARGET))
    result = run_load(spark, UPSERT_PIPELINE, Source("frame", frame=_feed(spark, tables_dir), incremental_key=CHANGE),
                      Target("parquet", path=path, mode="append", schema_evolution=evolution), ws.state, ws.history)
    return ws, result


def schema_evolve_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the batch after adding the feed's new columns to the target."""
    ws, _ = _append_to_target(spark, tables_dir, "evolve", "evolve-append")
    return ws.read("target")


def schema_ignore_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the batch, dropping (and reporting) columns the target lacks."""
    ws, result = _append_to_target(spark, tables_dir, "ignore", "ignore-append")
    log.info("dropped columns: %s", result.plan.dropped)
    return ws.read("target")


def schema_enforce_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The refusal of an append under ``fail``: each new column and its type."""
    try:
        _append_to_target(spark, tables_dir, "fail", "enforce-check")
    except SchemaMismatchError as err:
        return refused_columns(spark, err)
    return spark.createDataFrame([], "column_name string, source_type string")


# --- whole reloads and backfills -------------------------------------------------

def full_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload the whole feed, ignoring the stored mark, in overwrite mode."""
    ws = Workspace.fresh(spark, "full-refresh", read_table(spark, tables_dir, STATE))
    run_load(spark, INCREMENTAL_PIPELINE, Source("frame", frame=_feed(spark, tables_dir), incremental_key=CHANGE),
             Target("parquet", path=ws.path("target"), mode="overwrite"), ws.state, ws.history,
             RunOptions(full_refresh=True))
    return ws.read("target")


def _month_end(day: dt.date) -> dt.datetime:
    nxt = dt.date(day.year + (day.month == 12), day.month % 12 + 1, 1)
    return dt.datetime.combine(nxt, dt.time()) - dt.timedelta(microseconds=1)


def backfill_windows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill the feed one calendar month of change time per run, until caught up.

    The feed is first laid out by month of change time in one pass; each run
    then reads only its own month's folder (partition pruning), so the whole
    backfill reads the source twice instead of once per month.
    """
    feed = _feed(spark, tables_dir)
    bounds = feed.agg(F.min(CHANGE).alias("lo"), F.max(CHANGE).alias("hi"),
                      F.count_if(F.col(CHANGE).isNull()).alias("nulls")).first()
    ws = Workspace.fresh(spark, "backfill")
    path = ws.path("target")
    if bounds["lo"] is None:
        return spark.createDataFrame([], feed.schema.add("run_no", "int"))
    log.info("rows skipped for NULL %s: %d", CHANGE, bounds["nulls"])
    by_month = ws.path("by_month")
    (feed.where(F.col(CHANGE).isNotNull())
     .withColumn("change_month", F.date_format(F.col(CHANGE), "yyyy-MM"))
     .write.mode("overwrite").partitionBy("change_month").parquet(by_month))
    month = bounds["lo"].date().replace(day=1)
    run_no, mark = 0, None
    while mark is None or mark < bounds["hi"]:
        run_no += 1
        end = _month_end(month)
        folder = f"{by_month}/change_month={month.strftime('%Y-%m')}"
        window = (spark.read.schema(feed.schema).parquet(folder) if fs.exists(spark, folder)
                  else spark.createDataFrame([], feed.schema))
        source = Source("frame", frame=window.withColumn("run_no", F.lit(run_no)), incremental_key=CHANGE)
        run_load(spark, "subscribers_backfill", source,
                 Target("parquet", path=path, mode="append", schema_evolution="evolve"), ws.state, ws.history,
                 RunOptions(until=end.strftime("%Y-%m-%d %H:%M:%S.%f"), until_is_mark=True))
        mark = end
        month = (end + dt.timedelta(microseconds=1)).date()
    return ws.read("target")


# --- audits and feed reports -------------------------------------------------------

def late_row_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows the three-run append schedule never loads, with the run that
    first saw them and the mark in force then."""
    return never_loaded(_feed(spark, tables_dir), CHANGE, ARRIVAL, list(THREE_RUN_CUTOFFS))


def quarantine_feed(feed: DataFrame, ws: Workspace) -> None:
    """Write the rows an incremental upsert cannot place, with their reasons, to the
    work area's ``quarantine``, and their number per broken rule to ``rule_counts``."""
    write_overwrite(quality.validate_feed(feed), ws.path("quarantine"))
    write_overwrite(quality.quarantine_counts(ws.read("quarantine")), ws.path("rule_counts"))


def feed_row_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows an incremental upsert cannot place, with their reasons, from the quarantine."""
    ws = Workspace.fresh(spark, "feed-validation")
    quarantine_feed(_feed(spark, tables_dir), ws)
    return ws.read("quarantine")


MOVES_CUTOFF = "2024-07-01 00:00:00"


def partition_key_moves(spark: SparkSession, tables_dir: str, cutoff: str = MOVES_CUTOFF) -> DataFrame:
    """Keys whose year/month partition of ``updated_at`` changes when rows
    landed after ``cutoff`` are upserted over the rows landed by then: the
    key, its old and new partition.  Sizes the partitions an upsert rewrites."""
    feed = _feed(spark, tables_dir)
    landed = F.col(ARRIVAL) <= F.lit(cutoff).cast("timestamp_ntz")
    before = top_per_key(feed.where(landed), [KEY], RANK_BY)
    after = top_per_key(feed.where(~landed), [KEY], RANK_BY)

    def part(df, side):
        return df.select(KEY, F.year(CHANGE).alias(f"{side}_year"), F.month(CHANGE).alias(f"{side}_month"))
    moved = part(before, "old").join(part(after, "new"), KEY)
    same = F.col("old_year").eqNullSafe(F.col("new_year")) & F.col("old_month").eqNullSafe(F.col("new_month"))
    return moved.where(~same)


def feed_quarantine_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows an upsert would quarantine, counted per broken rule."""
    return quality.quarantine_counts(quality.validate_feed(_feed(spark, tables_dir)))


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows delivered more than once."""
    return quality.duplicate_deliveries(_feed(spark, tables_dir))


def value_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw value counts of the feed's categorical columns."""
    return quality.value_frequency(_feed(spark, tables_dir))


def top_keys_by_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten customer_ids with the most feed rows."""
    return quality.top_keys(_feed(spark, tables_dir), KEY, 10)


def late_arrival_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival delay percentiles per landing month."""
    return quality.arrival_delays(_feed(spark, tables_dir))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of every feed column."""
    return profile.profile_columns(_feed(spark, tables_dir))


def column_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct values per feed column."""
    return profile.cardinality(_feed(spark, tables_dir), exact=False)


def query_source_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A SELECT over the feed as the source of a Parquet load."""
    ws = Workspace.fresh(spark, "query-copy")
    source = Source("query", table="subscriber_feed",
                    query="SELECT customer_id, updated_at, monthly_charges FROM subscriber_feed "
                          "WHERE contract = 'Monthly'",
                    views={"subscriber_feed": _feed(spark, tables_dir)})
    run_load(spark, "monthly_contracts_copy", source, Target("parquet", path=ws.path("target"), mode="overwrite"),
             ws.state, ws.history)
    return ws.read("target")


# Expected results in DuckDB SQL over the same tables (used by the tests).
_MARK_OF = ("(SELECT CAST(watermark AS TIMESTAMP) FROM watermark_state WHERE pipeline = '{p}')")
_INCREMENTAL_MARK = _MARK_OF.format(p=INCREMENTAL_PIPELINE)
_UPSERT_MARK = _MARK_OF.format(p=UPSERT_PIPELINE)
# The feed's ranking: change time, arrival time, then the other columns, NULL lowest.
_RANKING = ("updated_at DESC NULLS LAST, landed_at DESC NULLS LAST, gender DESC NULLS LAST, "
            "senior_citizen DESC NULLS LAST, tenure DESC NULLS LAST, service_type DESC NULLS LAST, "
            "contract DESC NULLS LAST, monthly_charges DESC NULLS LAST, total_charges DESC NULLS LAST, "
            "payment_method DESC NULLS LAST, churn DESC NULLS LAST, notes DESC NULLS LAST")
_TARGET_COLUMNS = ("customer_id, gender, senior_citizen, tenure, service_type, contract, monthly_charges, "
                   "total_charges, churn, updated_at, segment, loaded_at")
_BATCH_AS_TARGET = ("customer_id, gender, CAST(senior_citizen AS INTEGER) AS senior_citizen, tenure, service_type, "
                    "contract, monthly_charges, total_charges, churn, updated_at, NULL::VARCHAR AS segment, "
                    "NULL::TIMESTAMP AS loaded_at")
_UPSERT_BATCH_TOP = f"""
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {_RANKING}) AS rn
    FROM subscriber_feed WHERE updated_at > {_UPSERT_MARK}) WHERE rn = 1"""

INCREMENTAL_DELTA_SQL = f"SELECT * FROM subscriber_feed WHERE updated_at > {_INCREMENTAL_MARK}"

ROW_COUNT_SQL = f"SELECT count(*) AS rows FROM subscriber_feed WHERE updated_at > {_INCREMENTAL_MARK}"

WATERMARK_MAX_SQL = (f"SELECT count(*) AS rows, max(updated_at) AS new_mark FROM subscriber_feed "
                     f"WHERE updated_at > {_INCREMENTAL_MARK}")

LATEST_PER_KEY_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {_RANKING}) AS rn FROM subscriber_feed)
WHERE rn = 1
"""

COMPOSITE_KEY_UPSERT_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY {_RANKING}) AS rn
  FROM subscriber_feed)
WHERE rn = 1
"""

INCREMENTAL_UPSERT_SQL = f"""
WITH b AS ({_UPSERT_BATCH_TOP})
SELECT {_TARGET_COLUMNS}, NULL::TIMESTAMP AS landed_at, NULL::VARCHAR AS payment_method, NULL::VARCHAR AS notes
FROM subscriber_target WHERE customer_id NOT IN (SELECT customer_id FROM b)
UNION ALL
SELECT {_BATCH_AS_TARGET}, landed_at, payment_method, notes FROM b
"""

UPSERT_CHANGE_COUNTS_SQL = f"""
WITH b AS ({_UPSERT_BATCH_TOP}),
j AS (
  SELECT b.customer_id IS NOT NULL AS in_b, t.customer_id IS NOT NULL AS in_t,
         (t.gender IS DISTINCT FROM b.gender OR CAST(t.senior_citizen AS BIGINT) IS DISTINCT FROM b.senior_citizen
          OR t.tenure IS DISTINCT FROM b.tenure OR t.service_type IS DISTINCT FROM b.service_type
          OR t.contract IS DISTINCT FROM b.contract OR t.monthly_charges IS DISTINCT FROM b.monthly_charges
          OR t.total_charges IS DISTINCT FROM b.total_charges OR t.churn IS DISTINCT FROM b.churn
          OR t.updated_at IS DISTINCT FROM b.updated_at) AS differs
  FROM subscriber_target t FULL OUTER JOIN b ON t.customer_id = b.customer_id)
SELECT (SELECT count(*) FROM subscriber_feed WHERE updated_at > {_UPSERT_MARK}) AS batch_rows,
       count(*) FILTER (WHERE in_b) AS batch_keys,
       count(*) FILTER (WHERE in_b AND NOT in_t) AS inserted,
       count(*) FILTER (WHERE in_b AND in_t AND differs) AS updated,
       count(*) FILTER (WHERE in_b AND in_t AND NOT differs) AS unchanged,
       count(*) FILTER (WHERE in_t AND NOT in_b) AS untouched
FROM j
"""

UPSERT_IDEMPOTENCE_SQL = "SELECT NULL::VARCHAR AS customer_id, NULL::VARCHAR AS side WHERE false"

SCHEMA_EVOLVE_APPEND_SQL = f"""
SELECT {_TARGET_COLUMNS}, NULL::TIMESTAMP AS landed_at, NULL::VARCHAR AS payment_method, NULL::VARCHAR AS notes
FROM subscriber_target
UNION ALL
SELECT {_BATCH_AS_TARGET}, landed_at, payment_method, notes FROM subscriber_feed WHERE updated_at > {_UPSERT_MARK}
"""

SCHEMA_IGNORE_APPEND_SQL = f"""
SELECT {_TARGET_COLUMNS} FROM subscriber_target
UNION ALL
SELECT {_BATCH_AS_TARGET} FROM subscriber_feed WHERE updated_at > {_UPSERT_MARK}
"""

FULL_REFRESH_SQL = "SELECT * FROM subscriber_feed"

BACKFILL_WINDOWS_SQL = """
SELECT *, CAST(datediff('month', (SELECT min(updated_at) FROM subscriber_feed), updated_at) + 1 AS INTEGER) AS run_no
FROM subscriber_feed WHERE updated_at IS NOT NULL
"""

LATE_ROW_AUDIT_SQL = """
WITH m AS (
  SELECT max(updated_at) FILTER (WHERE landed_at <= TIMESTAMP '2024-04-01 00:00:00') AS m2,
         max(updated_at) FILTER (WHERE landed_at <= TIMESTAMP '2024-08-01 00:00:00') AS m3
  FROM subscriber_feed),
s AS (
  SELECT f.*, CAST(CASE WHEN landed_at <= TIMESTAMP '2024-04-01 00:00:00' THEN 1
                        WHEN landed_at <= TIMESTAMP '2024-08-01 00:00:00' THEN 2 ELSE 3 END AS INTEGER) AS first_seen_run
  FROM subscriber_feed f),
t AS (SELECT s.*, CASE first_seen_run WHEN 1 THEN NULL WHEN 2 THEN m.m2 ELSE m.m3 END AS mark_then FROM s, m)
SELECT * FROM t WHERE mark_then IS NOT NULL AND (updated_at IS NULL OR updated_at <= mark_then)
"""

FEED_VALIDATION_SQL = """
SELECT * FROM (
  SELECT *, list_sort(list_filter([
      CASE WHEN updated_at IS NULL THEN 'null_key' END,
      CASE WHEN NOT coalesce(regexp_full_match(customer_id, 'SUB-[0-9]{10}'), false) THEN 'bad_key' END,
      CASE WHEN updated_at > landed_at THEN 'future_change' END], lambda x: x IS NOT NULL)) AS reasons
  FROM subscriber_feed)
WHERE len(reasons) > 0
"""

PARTITION_KEY_MOVES_SQL = f"""
WITH r AS (
  SELECT customer_id, updated_at, landed_at <= TIMESTAMP '2024-07-01 00:00:00' AS early,
         row_number() OVER (PARTITION BY customer_id, landed_at <= TIMESTAMP '2024-07-01 00:00:00'
                            ORDER BY {_RANKING}) AS rn
  FROM subscriber_feed),
o AS (SELECT customer_id, year(updated_at) AS y, month(updated_at) AS m FROM r WHERE early AND rn = 1),
n AS (SELECT customer_id, year(updated_at) AS y, month(updated_at) AS m FROM r WHERE NOT early AND rn = 1)
SELECT o.customer_id, o.y AS old_year, o.m AS old_month, n.y AS new_year, n.m AS new_month
FROM o JOIN n ON o.customer_id = n.customer_id
WHERE o.y IS DISTINCT FROM n.y OR o.m IS DISTINCT FROM n.m
"""

RETYPE_REPORT_SQL = """
SELECT 'senior_citizen' AS column_name, 'bigint' AS source_type, 'int' AS target_type,
       count(senior_citizen) AS rows,
       count(*) FILTER (WHERE senior_citizen IS NOT NULL AND TRY_CAST(senior_citizen AS INTEGER) IS NULL) AS unfit_rows
FROM subscriber_feed
"""

QUARANTINE_COUNTS_SQL = f"""
SELECT rule, count(*) AS rows FROM (SELECT unnest(reasons) AS rule FROM ({FEED_VALIDATION_SQL})) GROUP BY rule
"""

DUPLICATE_DELIVERY_SQL = """
SELECT customer_id, updated_at, count(*) AS copies, count(DISTINCT landed_at) AS landings,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM subscriber_feed
GROUP BY customer_id, updated_at, gender, senior_citizen, tenure, service_type, contract, monthly_charges,
         total_charges, payment_method, churn, notes
HAVING count(*) > 1
"""

VALUE_FREQUENCY_SQL = """
SELECT column_name, value, count(*) AS rows, lower(trim(value)) AS normalized FROM (
  SELECT 'gender' AS column_name, gender AS value FROM subscriber_feed
  UNION ALL SELECT 'service_type', service_type FROM subscriber_feed
  UNION ALL SELECT 'contract', contract FROM subscriber_feed
  UNION ALL SELECT 'payment_method', payment_method FROM subscriber_feed
  UNION ALL SELECT 'churn', churn FROM subscriber_feed)
GROUP BY column_name, value
"""

TOP_KEYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rows DESC, customer_id) AS INTEGER) AS rank, customer_id, rows,
       rows / (SELECT count(*) FROM subscriber_feed) AS share
FROM (SELECT customer_id, count(*) AS rows FROM subscriber_feed GROUP BY customer_id)
ORDER BY rows DESC, customer_id LIMIT 10
"""

WATERMARK_LAG_SQL = """
WITH s AS (
  SELECT pipeline, TRY_CAST(replace(watermark, 'T', ' ') AS TIMESTAMP) AS stored_mark FROM watermark_state
  WHERE pipeline IN ('subscribers_incremental', 'subscribers_upsert'))
SELECT pipeline, stored_mark, (SELECT max(updated_at) FROM subscriber_feed) AS source_max,
       epoch_us((SELECT max(updated_at) FROM subscriber_feed)) / 1e6 - epoch_us(stored_mark) / 1e6 AS lag_s,
       (SELECT count(*) FROM subscriber_feed f WHERE s.stored_mark IS NULL OR f.updated_at > s.stored_mark)
         AS pending_rows
FROM s
"""

QUERY_SOURCE_COPY_SQL = ("SELECT customer_id, updated_at, monthly_charges FROM subscriber_feed "
                         "WHERE contract = 'Monthly'")


def subscriber_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed as a history table: one row per version of a subscriber, with its period.

    Changes without a change time go to the work area's ``quarantine``.
    """
    ws, feed = Workspace.fresh(spark, "subscriber-history"), _feed(spark, tables_dir)
    write_overwrite(feed.where(F.col(CHANGE).isNull()), ws.path("quarantine"))
    run_load(spark, "subscriber_history", Source("frame", frame=version_history(feed, KEY, CHANGE, ARRIVAL)),
             Target("parquet", path=ws.path("target"), mode="overwrite"), ws.state, ws.history)
    return ws.read("target")


_ATTRIBUTES = ("gender", "senior_citizen", "tenure", "service_type", "contract", "monthly_charges", "total_charges", "payment_method",
               "churn", "notes")
SUBSCRIBER_HISTORY_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY landed_at DESC,
         {", ".join(f"{c} DESC NULLS LAST" for c in _ATTRIBUTES)}) AS place
  FROM subscriber_feed WHERE updated_at IS NOT NULL),
c AS (
  SELECT *, lag(customer_id) OVER w IS NULL OR {" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in _ATTRIBUTES)} AS opens
  FROM r WHERE place = 1 WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at))
SELECT customer_id, row_number() OVER v AS version, updated_at AS valid_from, lead(updated_at) OVER v AS valid_to,
       lead(updated_at) OVER v IS NULL AS is_current, {", ".join(_ATTRIBUTES)}
FROM c WHERE opens WINDOW v AS (PARTITION BY customer_id ORDER BY updated_at)
"""
