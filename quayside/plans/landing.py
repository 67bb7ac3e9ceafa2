"""Jobs over landed CSV files (``drop_files``: one row per file with its text).

Files differ in delimiter, column order and columns; each is parsed by header
names into typed subscriber records, and records that cannot be loaded go to
a quarantine with their file, position, raw text and reasons.
"""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.ranking import top_per_key
from quayside.plans.runner import Source, Target, run_load
from quayside.plans.workspace import Workspace
from quayside.sinks import parquet as pq
from quayside.sources import landed_csv as lc
from quayside.sources.files import read_table

log = logging.getLogger("quayside.landing")

FILES = "drop_files"
LANDING_PIPELINE = "subscribers_csv_landing"
UPSERT_PIPELINE = "subscribers_csv_upsert"
# Types of the subscriber columns once parsed.
TARGET_SCHEMA = (
    "customer_id string, updated_at timestamp_ntz, gender string, senior_citizen bigint, tenure bigint, "
    "service_type string, contract string, monthly_charges double, total_charges double, payment_method string, "
    "churn string, notes string")


def parse_landed(files: DataFrame) -> DataFrame:
    return lc.typed_records(files)


def screen_files(spark: SparkSession, files: DataFrame, ws: Workspace) -> DataFrame:
    """The good records of landed files, parsed once.

    Bad records are written to the work area's ``quarantine`` and the numbers of
    good and bad records per file to ``file_counts``.  Columns that only some
    files carry come last, as text.
    """
    columns = [*lc.SUBSCRIBER_COLUMNS, *lc.new_columns(files)]
    lc.typed_records(files, columns).write.parquet(ws.path("parsed"))
    typed = spark.read.parquet(ws.path("parsed"))
    pq.write_overwrite(lc.bad_records(typed), ws.path("quarantine"))
    pq.write_overwrite(lc.record_counts(files, typed), ws.path("file_counts"))
    return lc.good_records(typed, columns)


def land_files(spark: SparkSession, files: DataFrame, ws: Workspace) -> None:
    """Append the good records of landed files to the work area's ``target``.

    The target gains a new column when a file first carries it.
    """
    run_load(spark, LANDING_PIPELINE, Source("frame", frame=screen_files(spark, files, ws).drop("record_no")),
             Target("parquet", path=ws.path("target"), mode="append", schema_evolution="evolve"), ws.state, ws.history)


def upsert_files(spark: SparkSession, files: DataFrame, target: Target, ws: Workspace) -> None:
    """Upsert the newest good record of each subscriber in landed files into ``target``.

    Newest by change time, then by file, then by place in the file.  The record
    replaces the stored row whole, and columns that the target lacks are added.
    """
    good = screen_files(spark, files, ws)
    newest = top_per_key(good, ["customer_id"], ["updated_at", "file_id", "record_no"]).drop("file_id", "record_no")
    run_load(spark, UPSERT_PIPELINE, Source("frame", frame=newest),
             replace(target, mode="upsert", unique_key="customer_id", schema_evolution="evolve"), ws.state, ws.history)


def csv_type_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The type each column of the landed files can be loaded as without a declared schema."""
    return lc.field_types(read_table(spark, tables_dir, FILES))


def csv_landing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed CSV files parsed into typed subscriber rows in a Parquet target."""
    ws = Workspace.fresh(spark, "csv-landing")
    land_files(spark, read_table(spark, tables_dir, FILES), ws)
    out = ws.read("target")
    for c in lc.OPTIONAL_COLUMNS:
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast("string"))
    return out.select("file_id", *lc.SUBSCRIBER_COLUMNS, *lc.OPTIONAL_COLUMNS)


def csv_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine of the CSV load: file, record number, reasons and text."""
    return lc.bad_records(parse_landed(read_table(spark, tables_dir, FILES)))


def csv_file_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good and bad records per landed file."""
    files = read_table(spark, tables_dir, FILES)
    return lc.record_counts(files, parse_landed(files))


def csv_header_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed file's delimiter and header compared with the expected columns."""
    return lc.header_drift(read_table(spark, tables_dir, FILES))


# Expected result in DuckDB SQL over the same tables (used by the tests).
HEADER_DRIFT_SQL = """
WITH h AS (
  SELECT file_id, rtrim(regexp_replace(split_part(body, chr(10), 1), '^\\x{FEFF}', ''), chr(13)) AS line FROM drop_files),
d AS (
  SELECT file_id, line, CASE WHEN contains(line, ',') THEN ',' WHEN contains(line, ';') THEN ';'
                             WHEN contains(line, chr(9)) THEN chr(9) WHEN contains(line, '|') THEN '|' ELSE ',' END AS delimiter
  FROM h),
n AS (SELECT file_id, delimiter, string_split(line, delimiter) AS header FROM d),
e AS (SELECT ['customer_id', 'updated_at', 'gender', 'senior_citizen', 'tenure', 'service_type', 'contract',
              'monthly_charges', 'total_charges', 'payment_method', 'churn', 'notes'] AS expected)
SELECT file_id, delimiter, header,
       list_filter(header, lambda x: NOT list_contains(e.expected, x)) AS added,
       list_filter(e.expected, lambda x: NOT list_contains(header, x)) AS missing,
       list_filter(header, lambda x: list_contains(e.expected, x))
         <> list_filter(e.expected, lambda x: list_contains(header, x)) AS reordered
FROM n, e
"""


def csv_incremental_append_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records past the stored mark appended to a target that keeps its
    own columns (``ignore``): columns it lacks are dropped and reported."""
    ws = Workspace.fresh(spark, "csv-incremental", read_table(spark, tables_dir, "watermark_state"))
    path = ws.seed_target("target", spark.createDataFrame([], TARGET_SCHEMA))
    good = screen_files(spark, read_table(spark, tables_dir, FILES), ws).drop("file_id", "record_no")
    result = run_load(spark, LANDING_PIPELINE, Source("frame", frame=good, incremental_key="updated_at"),
                      Target("parquet", path=path, mode="append", schema_evolution="ignore"), ws.state, ws.history)
    log.info("dropped columns: %s", result.plan.dropped)
    return ws.read("target")
