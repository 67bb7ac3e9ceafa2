"""Reports over stored definitions: table listings, load configs and marks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.sources.files import read_table
from quayside.sources.jdbc import user_tables
from quayside.state.watermarks import read_marks

SUPPORTED_TYPES = ("postgres", "snowflake", "parquet", "csv")
FILE_TYPES = ("parquet", "csv")
TABLE_TYPES = ("postgres", "snowflake")
MODES = ("overwrite", "append", "upsert")
EVOLUTIONS = ("evolve", "fail", "ignore")
CODECS = ("zstd", "snappy", "gzip", "none")
IDENTIFIER = r"^[A-Za-z0-9_.]+\z"
KEY_LIST = r"^[A-Za-z0-9_.,]+\z"
SAMPLE_RANGE = (1, 100_000)


def _missing(col: Column) -> Column:
    return col.isNull() | (col == "")


def _not_in(col: Column, allowed) -> Column:
    return F.coalesce(~col.isin(*allowed), F.lit(True))


def config_problems() -> Column:
    """Sorted rule-violation codes of one stored pipeline definition."""
    c = F.col
    bad_ident = ((~_missing(c("source_object")) & ~c("source_object").rlike(IDENTIFIER))
                 | (~_missing(c("target_table")) & ~c("target_table").rlike(IDENTIFIER))
                 | (~_missing(c("unique_key")) & ~c("unique_key").rlike(KEY_LIST)))
    checks = [
        (_not_in(c("source_type"), SUPPORTED_TYPES), "bad_source_type"),
        (_not_in(c("target_type"), SUPPORTED_TYPES), "bad_target_type"),
        (c("source_type").isin(*FILE_TYPES) & _missing(c("source_path")), "no_source_path"),
        (c("target_type").isin(*FILE_TYPES) & _missing(c("target_path")), "no_target_path"),
        (c("target_type").isin(*TABLE_TYPES) & _missing(c("target_table")), "no_target_table"),
        (_not_in(c("mode"), MODES), "bad_mode"),
        (~_missing(c("schema_evolution")) & _not_in(c("schema_evolution"), EVOLUTIONS), "bad_evolution"),
        (~_missing(c("compression")) & _not_in(c("compression"), CODECS), "bad_compression"),
        (bad_ident, "bad_identifier"),
        ((c("mode") == "upsert") & _missing(c("unique_key")), "upsert_without_key"),
        (F.coalesce((c("sample_rows") < SAMPLE_RANGE[0]) | (c("sample_rows") > SAMPLE_RANGE[1]), F.lit(True)),
         "bad_sample_rows"),
    ]
    flagged = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for cond, code in checks])
    return F.array_sort(F.filter(flagged, lambda x: x.isNotNull()))


def check_configs(configs: DataFrame) -> DataFrame:
    """One row per definition: its problems and whether it is valid."""
    return configs.select("pipeline", config_problems().alias("problems")).select(
        "pipeline", "problems", (F.size("problems") == 0).alias("valid"))


def list_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The source database's user tables as sorted schema.table names."""
    return user_tables(read_table(spark, tables_dir, "catalog_tables"))


def load_config_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule violations of every stored pipeline definition."""
    return check_configs(read_table(spark, tables_dir, "pipeline_configs"))


def watermark_state_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored mark read back as a typed value, with its status."""
    return read_marks(read_table(spark, tables_dir, "watermark_state"))


# Expected results in DuckDB SQL over the same tables (used by the tests).
LIST_TABLES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS position, name
FROM (SELECT table_schema || '.' || table_name AS name FROM catalog_tables
      WHERE table_schema NOT IN ('information_schema', 'pg_catalog'))
"""

CONFIG_CHECK_SQL = """
WITH p AS (
  SELECT pipeline, list_sort(list_filter([
    CASE WHEN source_type IS NULL OR source_type NOT IN ('postgres', 'snowflake', 'parquet', 'csv')
         THEN 'bad_source_type' END,
    CASE WHEN target_type IS NULL OR target_type NOT IN ('postgres', 'snowflake', 'parquet', 'csv')
         THEN 'bad_target_type' END,
    CASE WHEN source_type IN ('parquet', 'csv') AND coalesce(source_path, '') = '' THEN 'no_source_path' END,
    CASE WHEN target_type IN ('parquet', 'csv') AND coalesce(target_path, '') = '' THEN 'no_target_path' END,
    CASE WHEN target_type IN ('postgres', 'snowflake') AND coalesce(target_table, '') = ''
         THEN 'no_target_table' END,
    CASE WHEN mode IS NULL OR mode NOT IN ('overwrite', 'append', 'upsert') THEN 'bad_mode' END,
    CASE WHEN coalesce(schema_evolution, '') <> '' AND schema_evolution NOT IN ('evolve', 'fail', 'ignore')
         THEN 'bad_evolution' END,
    CASE WHEN coalesce(compression, '') <> '' AND compression NOT IN ('zstd', 'snappy', 'gzip', 'none')
         THEN 'bad_compression' END,
    CASE WHEN (coalesce(source_object, '') <> '' AND NOT regexp_full_match(source_object, '[A-Za-z0-9_.]+'))
           OR (coalesce(target_table, '') <> '' AND NOT regexp_full_match(target_table, '[A-Za-z0-9_.]+'))
           OR (coalesce(unique_key, '') <> '' AND NOT regexp_full_match(unique_key, '[A-Za-z0-9_.,]+'))
         THEN 'bad_identifier' END,
    CASE WHEN mode = 'upsert' AND coalesce(unique_key, '') = '' THEN 'upsert_without_key' END,
    CASE WHEN sample_rows IS NULL OR sample_rows < 1 OR sample_rows > 100000 THEN 'bad_sample_rows' END
  ], lambda x: x IS NOT NULL)) AS problems
  FROM pipeline_configs)
SELECT pipeline, problems, len(problems) = 0 AS valid FROM p
"""

STATE_READ_SQL = """
WITH s AS (
  SELECT pipeline, watermark AS w, watermark_type AS t,
    CASE WHEN regexp_full_match(watermark, '\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?')
         THEN TRY_CAST(replace(watermark, 'T', ' ') AS TIMESTAMP) END AS ts,
    CASE WHEN regexp_full_match(watermark, '\\d{4}-\\d{2}-\\d{2}') THEN TRY_CAST(watermark AS DATE) END AS d,
    CASE WHEN regexp_full_match(watermark, '[+-]?\\d+') THEN TRY_CAST(watermark AS BIGINT) END AS b,
    CASE WHEN regexp_full_match(watermark, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')
         THEN TRY_CAST(TRY_CAST(watermark AS DOUBLE) AS DECIMAL(38,10)) END AS n
  FROM watermark_state),
k AS (
  SELECT *, CASE WHEN w IS NULL OR w = '' THEN 'missing'
                 WHEN t = 'timestamp' AND ts IS NOT NULL THEN 'ok'
                 WHEN t = 'date' AND d IS NOT NULL THEN 'ok'
                 WHEN t = 'bigint' AND b IS NOT NULL THEN 'ok'
                 WHEN t = 'decimal' AND n IS NOT NULL THEN 'ok'
                 WHEN t = 'string' THEN 'ok'
                 ELSE 'unreadable' END AS status FROM s)
SELECT pipeline, status,
       CASE WHEN status = 'ok' AND t = 'timestamp' THEN ts WHEN status = 'ok' AND t = 'date' THEN CAST(d AS TIMESTAMP) END
         AS mark_ts,
       CASE WHEN status = 'ok' AND t = 'bigint' THEN CAST(b AS DECIMAL(38,10)) WHEN status = 'ok' AND t = 'decimal' THEN n END
         AS mark_num,
       CASE WHEN status = 'ok' AND t = 'string' THEN w END AS mark_text
FROM k
"""
