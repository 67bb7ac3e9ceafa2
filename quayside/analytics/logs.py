"""Log analytics over the engine's log file, held as ``(line_no, line)`` rows.

An entry line is ``YYYY-MM-DD HH:MM:SS | LEVEL(padded) | logger | message``;
other non-blank lines (tracebacks) belong to the entry before them.

Attaching continuation lines to their entry is an as-of lookup in file order.
It is done per bucket of consecutive line numbers: a window inside each bucket
finds the latest entry line so far, and a small per-bucket table carries the
last entry of earlier buckets forward.  No step sees the whole log at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.columns import is_blank, strip_ws
from quayside.functions.earlier import add_earlier
from quayside.sources.files import read_table

ENTRY_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} \| "
SEVERITIES = ("ERROR", "WARNING", "INFO")
FAILURE_LEVELS = ("ERROR", "CRITICAL")
BUCKET_LINES = 1 << 16


def level_counts(log: DataFrame) -> DataFrame:
    """Total lines and lines containing ERROR, WARNING and INFO (case-sensitive
    substrings, so a line may count under several)."""
    line = F.col("line")
    return log.agg(F.count(F.lit(1)).alias("total_lines"),
                   *[F.count_if(line.contains(s)).alias(f"{s.lower()}_lines") for s in SEVERITIES])


def severity(line: F.Column) -> F.Column:
    """ERROR, else WARNING, else INFO, else OTHER, by case-sensitive substring."""
    return (F.when(line.contains("ERROR"), "ERROR").when(line.contains("WARNING"), "WARNING")
            .when(line.contains("INFO"), "INFO").otherwise("OTHER"))


def classify(log: DataFrame) -> DataFrame:
    """One severity per non-blank line."""
    return log.where(~is_blank(F.col("line"))).select("line_no", severity(F.col("line")).alias("severity"))


def search(log: DataFrame, level: str = "ERROR", term: str = "Schema", limit: int = 100) -> DataFrame:
    """The last ``limit`` lines (by position) containing ``level`` exactly and
    ``term`` ignoring case; ``ALL`` or an empty term drops that test."""
    cond = F.lit(True)
    if level and level != "ALL":
        cond = cond & F.col("line").contains(level)
    if term:
        cond = cond & F.lower(F.col("line")).contains(term.lower())
    top = log.where(cond).orderBy(F.col("line_no").desc()).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(F.col("line_no").desc())).cast("int").alias("recency"),
                      "line_no", "line")


def _entry_fields(line: F.Column) -> dict[str, F.Column]:
    parts = F.split(line, r" \| ", 4)
    return {
        "ts": F.substring(line, 1, 19).try_cast("timestamp_ntz"),
        "level": F.rtrim(F.get(parts, 1)),
        "logger": F.get(parts, 2),
        "message": F.get(parts, 3),
    }


# Stands for the number of the entry line that the first lines of a log lack.
NO_ENTRY = -1


def parse_entries(log: DataFrame, bucket_lines: int = BUCKET_LINES) -> DataFrame:
    """Entries with ts, level, logger and message; following non-entry lines are
    appended to the message, one per line, and counted in ``extra_lines``."""
    lines = (log.where(~is_blank(F.col("line")))
             .select("line_no", "line", F.col("line").rlike(ENTRY_PATTERN).alias("is_entry"),
                     F.floor(F.col("line_no") / bucket_lines).alias("bucket")))
    entry_no = F.when(F.col("is_entry"), F.col("line_no"))
    in_bucket = F.max(entry_no).over(Window.partitionBy("bucket").orderBy("line_no")
                                     .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    per_bucket = lines.groupBy("bucket").agg(F.max(entry_no).alias("last_entry"))
    carry = per_bucket.select("bucket", F.max("last_entry").over(
        Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)).alias("carry"))
    # ``in_bucket`` must see entry lines too, so compute it before dropping them.
    owned = (lines.withColumn("local", in_bucket).where(~F.col("is_entry"))
             .join(carry, "bucket", "left")
             .select("line_no", "line", F.coalesce("local", "carry", F.lit(NO_ENTRY)).alias("owner")))
    tails = owned.groupBy("owner").agg(
        F.min("line_no").alias("first_no"),
        F.count(F.lit(1)).cast("int").alias("n"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))),
                                 lambda x: x["line"]), "\n").alias("text"))
    fields = _entry_fields(F.col("line"))
    entries = lines.where(F.col("is_entry")).select(F.col("line_no").alias("entry_no"),
                                                    *[c.alias(n) for n, c in fields.items()])
    # Lines before the first entry line belong to a stand-in entry, so a left join
    # finds every tail and Spark may broadcast the tails when they are few.
    stand_in = log.sparkSession.range(1).select(F.lit(NO_ENTRY).alias("entry_no"))
    joined = entries.unionByName(stand_in, allowMissingColumns=True).join(tails, F.col("entry_no") == F.col("owner"), "left")
    orphan = F.col("entry_no") == NO_ENTRY
    has_tail = F.col("n").isNotNull()
    joined = joined.where(~orphan | has_tail)
    return joined.select(
        F.when(orphan, F.col("first_no")).otherwise(F.col("entry_no")).alias("line_no"),
        F.when(~orphan, F.col("ts")).alias("ts"),
        F.when(~orphan, F.col("level")).alias("level"),
        F.when(~orphan, F.col("logger")).alias("logger"),
        F.when(orphan, F.col("text"))
        .when(has_tail, F.concat(F.coalesce(F.col("message"), F.lit("")), F.lit("\n"), F.col("text")))
        .otherwise(F.col("message")).alias("message"),
        F.when(orphan, F.col("n") - 1).otherwise(F.coalesce(F.col("n"), F.lit(0))).cast("int").alias("extra_lines"))


def failure_summary(log: DataFrame) -> DataFrame:
    """ERROR and CRITICAL entries per pipeline (the first single-quoted name in
    the message): count, first and last time, and how many are directly
    followed by a traceback line."""
    line = F.col("line")
    fields = _entry_fields(line)
    entries = (log.where(line.rlike(ENTRY_PATTERN))
               .select("line_no", fields["ts"].alias("ts"), strip_ws(F.get(F.split(line, r" \| ", 4), 1)).alias("level"),
                       fields["message"].alias("message")))
    failures = (entries.where(F.col("level").isin(*FAILURE_LEVELS) & F.col("message").rlike("'[^']*'"))
                .select("line_no", "ts", F.regexp_extract("message", "'([^']*)'", 1).alias("pipeline")))
    tracebacks = (log.where(line.startswith("Traceback"))
                  .select((F.col("line_no") - 1).alias("line_no"), F.lit(1).alias("tb")))
    return (failures.join(tracebacks, "line_no", "left")
            .groupBy("pipeline").agg(F.count(F.lit(1)).alias("failures"), F.min("ts").alias("first_ts"),
                                     F.max("ts").alias("last_ts"),
                                     F.coalesce(F.sum("tb"), F.lit(0)).cast("bigint").alias("with_traceback")))


RUN_STARTED = r"(?s)^Load '([^']*)' started\z"
RUN_DONE = r"(?s)^Load '([^']*)' done: ([0-9]+) rows in ([0-9]+(?:\.[0-9]+)?)s\z"
RUN_ABORTED = r"(?s)^Load '([^']*)' aborted:"
SOURCE_REFUSED = r"(?s)^Connection to source failed for '([^']*)'"


def logged_runs(log: DataFrame, bucket_lines: int = BUCKET_LINES) -> DataFrame:
    """One row per load that the log saw start, with its ending, if it has one.

    A run ends with the next entry about the same pipeline that reports success,
    an abort or a refused connection.  If the pipeline starts again before that,
    or the log stops, the run is ``unfinished``.  Only the order of lines counts,
    since their times may go backwards.  A name ends at the next single quote.
    """
    fields, message, done = _entry_fields(F.col("line")), F.col("message"), F.col("event") == "done"
    patterns = {RUN_STARTED: "started", RUN_DONE: "done", RUN_ABORTED: "failed", SOURCE_REFUSED: "failed"}
    event = F.coalesce(*[F.when(message.rlike(pattern), F.struct(F.lit(kind).alias("event"), F.regexp_extract(message, pattern, 1).alias("pipeline")))
                         for pattern, kind in patterns.items()])
    events = (log.where(F.col("line").rlike(ENTRY_PATTERN)).select("line_no", fields["ts"].alias("ts"), fields["message"].alias("message"))
              .withColumn("found", event).where("found is not null").select("line_no", "ts", "message", "found.*")
              .select("pipeline", "line_no", "ts", "event",
                      F.when(done, F.regexp_extract(message, RUN_DONE, 2).try_cast("bigint")).alias("rows"),
                      F.when(done, F.regexp_extract(message, RUN_DONE, 3).try_cast("double")).alias("duration_s")))
    following = add_earlier(events, ["pipeline"], "line_no", F.struct("event", "line_no", "ts", "rows", "duration_s"), "next", later=True,
                            day=F.floor(F.col("line_no") / bucket_lines))
    ended = F.col("next.event") != "started"
    return following.where("event = 'started'").select(
        "pipeline", F.col("line_no").alias("start_line"), F.col("ts").alias("started_at"),
        F.when(ended, F.col("next.event")).otherwise("unfinished").alias("outcome"),
        *[F.when(ended, F.col(f"next.{field}")).alias(column)
          for field, column in (("line_no", "end_line"), ("ts", "ended_at"), ("rows", "rows"), ("duration_s", "duration_s"))])


def log_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count all log lines and those containing ERROR, WARNING and INFO."""
    return level_counts(read_table(spark, tables_dir, "app_log"))


def log_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last 100 ERROR lines mentioning 'schema' (any case), newest first."""
    return search(read_table(spark, tables_dir, "app_log"), "ERROR", "Schema", 100)


def log_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One severity per non-blank log line."""
    return classify(read_table(spark, tables_dir, "app_log"))


def log_parse_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw log split into entries, traceback lines attached."""
    return parse_entries(read_table(spark, tables_dir, "app_log"))


def load_failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure entries per pipeline with first and last occurrence."""
    return failure_summary(read_table(spark, tables_dir, "app_log"))


def run_history_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run that the log saw start, also failed ones and those that never ended."""
    return logged_runs(read_table(spark, tables_dir, "app_log"))


# Expected results in DuckDB SQL over the same tables (used by the tests).
LEVEL_COUNTS_SQL = """
SELECT count(*) AS total_lines,
       count(*) FILTER (WHERE contains(line, 'ERROR')) AS error_lines,
       count(*) FILTER (WHERE contains(line, 'WARNING')) AS warning_lines,
       count(*) FILTER (WHERE contains(line, 'INFO')) AS info_lines
FROM app_log
"""

SEARCH_SQL = """
SELECT CAST(row_number() OVER (ORDER BY line_no DESC) AS INTEGER) AS recency, line_no, line
FROM app_log
WHERE contains(line, 'ERROR') AND contains(lower(line), 'schema')
ORDER BY line_no DESC
LIMIT 100
"""

CLASSIFY_SQL = """
SELECT line_no,
       CASE WHEN contains(line, 'ERROR') THEN 'ERROR' WHEN contains(line, 'WARNING') THEN 'WARNING'
            WHEN contains(line, 'INFO') THEN 'INFO' ELSE 'OTHER' END AS severity
FROM app_log
WHERE NOT regexp_full_match(line, '\\s*')
"""

PARSE_ENTRIES_SQL = """
WITH l AS (
  SELECT line_no, line, regexp_matches(line, '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2} \\| ') AS is_entry
  FROM app_log WHERE NOT regexp_full_match(line, '\\s*')),
o AS (
  SELECT *, max(CASE WHEN is_entry THEN line_no END) OVER (ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS owner
  FROM l),
e AS (
  SELECT line_no, TRY_CAST(substr(line, 1, 19) AS TIMESTAMP) AS ts,
         rtrim(regexp_extract(line, '^.{19} \\| (.*?) \\| (.*?) \\| (.*)$', 1)) AS level,
         regexp_extract(line, '^.{19} \\| (.*?) \\| (.*?) \\| (.*)$', 2) AS logger,
         regexp_extract(line, '^.{19} \\| (.*?) \\| (.*?) \\| (.*)$', 3) AS message
  FROM o WHERE is_entry),
c AS (
  SELECT owner, min(line_no) AS first_no, count(*) AS n, string_agg(line, chr(10) ORDER BY line_no) AS txt
  FROM o WHERE NOT is_entry GROUP BY owner)
SELECT e.line_no, e.ts, e.level, e.logger,
       CASE WHEN c.n IS NULL THEN e.message ELSE e.message || chr(10) || c.txt END AS message,
       CAST(coalesce(c.n, 0) AS INTEGER) AS extra_lines
FROM e LEFT JOIN c ON c.owner = e.line_no
UNION ALL
SELECT first_no, NULL, NULL, NULL, txt, CAST(n - 1 AS INTEGER) FROM c WHERE owner IS NULL
"""

FAILURE_SUMMARY_SQL = """
WITH e AS (
  SELECT line_no, TRY_CAST(substr(line, 1, 19) AS TIMESTAMP) AS ts,
         trim(regexp_extract(line, '^.{19} \\| (.*?) \\| ', 1)) AS level,
         regexp_extract(line, '^.{19} \\| .*? \\| .*? \\| (.*)$', 1) AS message
  FROM app_log WHERE regexp_matches(line, '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2} \\| ')),
f AS (
  SELECT line_no, ts, regexp_extract(message, '''([^'']*)''', 1) AS pipeline
  FROM e WHERE level IN ('ERROR', 'CRITICAL') AND regexp_matches(message, '''[^'']*'''))
SELECT pipeline, count(*) AS failures, min(ts) AS first_ts, max(ts) AS last_ts,
       count(t.line_no) AS with_traceback
FROM f LEFT JOIN (SELECT line_no FROM app_log WHERE starts_with(line, 'Traceback')) t ON t.line_no = f.line_no + 1
GROUP BY pipeline
"""

LOGGED_RUNS_SQL = r"""
WITH entries AS (
  SELECT line_no, TRY_CAST(substr(line, 1, 19) AS TIMESTAMP) AS ts, regexp_extract(line, '^.{19} \| .*? \| .*? \| (.*)$', 1) AS message
  FROM app_log WHERE regexp_matches(line, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} \| ')),
events AS (
  SELECT line_no, ts, message, split_part(message, '''', 2) AS pipeline,
         CASE WHEN regexp_full_match(message, 'Load ''[^'']*'' started') THEN 'started'
              WHEN regexp_full_match(message, 'Load ''[^'']*'' done: \d+ rows in \d+(\.\d+)?s') THEN 'done'
              WHEN regexp_matches(message, '^(Load ''[^'']*'' aborted:|Connection to source failed for ''[^'']*'')') THEN 'failed' END AS event
  FROM entries),
following AS (
  SELECT *, lead(event) OVER w AS next_event, lead(line_no) OVER w AS next_line, lead(ts) OVER w AS next_ts, lead(message) OVER w AS next_message
  FROM events WHERE event IS NOT NULL WINDOW w AS (PARTITION BY pipeline ORDER BY line_no))
SELECT pipeline, line_no AS start_line, ts AS started_at,
       CASE WHEN next_event IN ('done', 'failed') THEN next_event ELSE 'unfinished' END AS outcome,
       CASE WHEN next_event <> 'started' THEN next_line END AS end_line,
       CASE WHEN next_event <> 'started' THEN next_ts END AS ended_at,
       CASE WHEN next_event = 'done' THEN CAST(regexp_extract(next_message, 'done: (\d+) rows', 1) AS BIGINT) END AS rows,
       CASE WHEN next_event = 'done' THEN CAST(regexp_extract(next_message, ' in ([0-9.]+)s$', 1) AS DOUBLE) END AS duration_s
FROM following WHERE event = 'started'
"""
