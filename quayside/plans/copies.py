"""Copy jobs over the mixed-type integration table and the shared events table.

``typed_rows`` holds one column per type (integers with extremes, special
floats, text with every awkward character, microsecond timestamps, decimals,
lists, structs and bytes); a copy must bring every value back unchanged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import profile
from quayside.operators.reconcile import multiset_diff
from quayside.operators.schema import describe_tables
from quayside.plans.runner import LoadError, RunOptions, Source, Target, run_load
from quayside.plans.workspace import Workspace
from quayside.sinks import csv as csv_sink
from quayside.sinks.parquet import CODECS, check_codec
from quayside.sources.files import read_table

TYPED = "typed_rows"
SOURCE_TABLES = ("subscriber_feed", "subscriber_target", "typed_rows", "drop_files", "run_history",
                 "app_log", "catalog_tables", "pipeline_configs", "watermark_state")


def parquet_copy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the integration table into a zstd Parquet target in overwrite mode."""
    ws = Workspace.fresh(spark, "parquet-copy")
    result = run_load(spark, "typed_rows_copy", Source("frame", frame=read_table(spark, tables_dir, TYPED)),
                      Target("parquet", path=ws.path("target"), mode="overwrite", compression="zstd"),
                      ws.state, ws.history, RunOptions(sample_rows=50))
    if result.rows is None:
        raise LoadError("copy reported no row count")
    return ws.read("target")


def codec_round_trip(spark: SparkSession, tables_dir: str, codecs=CODECS) -> DataFrame:
    """Write the integration table with each codec and compare each copy with it."""
    for codec in codecs:
        check_codec(codec)
    source = read_table(spark, tables_dir, TYPED)
    ws = Workspace.fresh(spark, "codecs")
    parts = []
    for codec in codecs:
        run_load(spark, f"typed_rows_{codec}", Source("frame", frame=source),
                 Target("parquet", path=ws.path(codec), mode="overwrite", compression=codec), ws.state, ws.history)
        diff = multiset_diff(source, ws.read(codec))
        parts.append(diff.select(F.lit(codec).alias("codec"), F.col("target_rows").alias("rows"),
                                 ((F.col("missing_rows") == 0) & (F.col("extra_rows") == 0)).alias("equal")))
    return reduce(DataFrame.unionByName, parts)


def csv_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the integration table as CSV with a header and read it back."""
    source = read_table(spark, tables_dir, TYPED)
    ws = Workspace.fresh(spark, "csv-export")
    run_load(spark, "typed_rows_to_csv", Source("frame", frame=source),
             Target("csv", path=ws.path("target"), mode="overwrite"), ws.state, ws.history)
    return csv_sink.read_csv(spark, ws.path("target"), csv_sink.csv_schema(source.schema),
                             decode_binary=csv_sink.binary_columns(source.schema))


def column_profile_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact profile of every integration-table column."""
    return profile.profile_exact(read_table(spark, tables_dir, TYPED), keys=("id",))


def ordered_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 50 integration-table rows by id."""
    return profile.ordered_preview(read_table(spark, tables_dir, TYPED), "id", 50)


def describe_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, position and type of every column of the source tables."""
    return describe_tables(spark, {t: read_table(spark, tables_dir, t) for t in SOURCE_TABLES})


def events_catch_up_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load ``events`` by mark on ``ts``: a first run up to 2024-01-15, a second
    over the whole table, and a third that must load nothing."""
    ws = Workspace.fresh(spark, "events-catch-up")
    source = Source("frame", frame=read_table(spark, tables_dir, "events"), incremental_key="ts")
    target = Target("parquet", path=ws.path("target"), mode="append", compression="zstd", schema_evolution="evolve")
    run_load(spark, "events_catch_up", source, target, ws.state, ws.history, RunOptions(before="2024-01-15 00:00:00"))
    run_load(spark, "events_catch_up", source, target, ws.state, ws.history)
    third = run_load(spark, "events_catch_up", source, target, ws.state, ws.history)
    if third.rows != 0:
        raise LoadError(f"a run after catching up loaded {third.rows} rows")
    return ws.read("target")


# Expected results in DuckDB SQL over the same tables (used by the tests).
PARQUET_COPY_SQL = "SELECT * FROM typed_rows"

CODEC_ROUND_TRIP_SQL = """
SELECT codec, (SELECT count(*) FROM typed_rows) AS rows, true AS equal
FROM (VALUES ('zstd'), ('snappy'), ('gzip'), ('none')) AS v(codec)
"""

ORDERED_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS preview_rank, * FROM typed_rows ORDER BY id LIMIT 50
"""

EVENTS_CATCH_UP_SQL = "SELECT * FROM events WHERE ts IS NOT NULL"
