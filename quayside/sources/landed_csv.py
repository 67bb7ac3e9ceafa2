"""CSV files held as text, one row per landed file: split into typed records.

Each file body is parsed with Spark expressions, so files are spread over the
executors and nothing is parsed in Python:

* A leading byte-order mark is dropped.  The header is the first record; the
  delimiter is the first of comma, semicolon, tab or ``|`` it contains.
* Records are runs of quoted sections (``"..."`` with doubled quotes, which may
  hold delimiters and line ends) and other characters up to LF or CR LF; a CR
  alone is part of its field.  Empty lines produce no record.  Records are numbered from 1 after the header.
* Fields split on the delimiter outside quotes.  An empty unquoted field is
  NULL, ``""`` is the empty string, and other text is kept exactly.
* Columns are matched to header names, in any order; a missing column is NULL.

The patterns use possessive quantifiers, so even a field of many kilobytes is
matched without backtracking.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The subscriber columns a landed file may carry, in target order.
SUBSCRIBER_COLUMNS = ("customer_id", "updated_at", "gender", "senior_citizen", "tenure", "service_type",
                      "contract", "monthly_charges", "total_charges", "payment_method", "churn", "notes")
OPTIONAL_COLUMNS = ("streaming_tv",)
DELIMITERS = (",", ";", "\t", "|")
BIGINT_COLUMNS = ("senior_citizen", "tenure")
DOUBLE_COLUMNS = ("monthly_charges", "total_charges")
TIME_COLUMNS = ("updated_at",)

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
RECORD_PATTERN = rf'(?:{_QUOTED}|[^"\r\n]++|\r(?!\n)|")++'
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _field_pattern(delimiter: str) -> str:
    d = {"\t": r"\t", "|": r"\|"}.get(delimiter, delimiter)
    return rf'({_QUOTED}|(?!")[^{d}]*+){d}'


def _without_bom(body: Column) -> Column:
    return F.regexp_replace(body, "^﻿", "")


def _delimiter(header: Column) -> Column:
    """The first candidate the header contains; comma for a one-column header."""
    out = F.lit(",")
    for d in reversed(DELIMITERS):
        out = F.when(header.contains(d), F.lit(d)).otherwise(out)
    return out


def _split(record: Column, delimiter: Column) -> Column:
    """Raw field texts of a record (quotes still on)."""
    out = F.lit(None).cast("array<string>")
    for d in DELIMITERS:
        out = F.when(delimiter == d, F.regexp_extract_all(F.concat(record, F.lit(d)), F.lit(_field_pattern(d)), 1)
                     ).otherwise(out)
    return out


def _decode(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return (F.when(quoted, F.regexp_replace(inner, '""', '"'))
            .when(field == "", F.lit(None).cast("string")).otherwise(field))


def header_line(body: Column) -> Column:
    """The first line of a body, without byte-order mark or trailing CR."""
    first = F.get(F.split(_without_bom(body), "\n", 2), 0)
    return F.regexp_replace(first, "\r$", "")


def header_names(header: Column, delimiter: Column) -> Column:
    return F.transform(_split(header, delimiter), _decode)


def read_folder(spark: SparkSession, folder: str, listing: DataFrame) -> DataFrame:
    """The files below ``folder`` as (file_id, path, body).

    ``listing`` gives the ``file_id`` of each ``path``, relative to the folder;
    files it does not name have not landed yet and are left out.
    """
    root = re.sub(r"^[a-z0-9]+:/+", "/", folder.rstrip("/")) + "/"
    found = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    place = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    relative = F.substring(place, F.locate(root, place) + len(root), F.length(place))
    return found.select(relative.alias("path"), F.col("value").alias("body")).join(
        listing.select("file_id", "path"), "path").select("file_id", "path", "body")


def _with_header(files: DataFrame) -> DataFrame:
    """One row per file: its delimiter, header names and the raw records after the header."""
    body = _without_bom(F.col("body"))
    split = files.select("file_id", F.regexp_extract_all(body, F.lit(RECORD_PATTERN), 0).alias("recs"))
    with_header = split.select(
        "file_id", F.get(F.col("recs"), 0).alias("header_text"),
        F.slice(F.col("recs"), 2, F.greatest(F.size("recs") - 1, F.lit(0))).alias("rest"))
    with_header = with_header.select("file_id", "rest", _delimiter(F.col("header_text")).alias("delimiter"),
                                     "header_text")
    return with_header.select("file_id", "rest", "delimiter",
                              header_names(F.col("header_text"), F.col("delimiter")).alias("header"))


def records(files: DataFrame) -> DataFrame:
    """One row per record: ``file_id``, ``record_no`` (1-based after the header),
    ``record`` (raw text), ``fields`` (decoded, NULL for empty unquoted),
    ``header`` (names) and ``delimiter``."""
    exploded = _with_header(files).select("file_id", "delimiter", "header", F.posexplode("rest").alias("pos", "record"))
    return exploded.select("file_id", (F.col("pos") + 1).cast("int").alias("record_no"), "record",
                           F.transform(_split(F.col("record"), F.col("delimiter")), _decode).alias("fields"),
                           "header", "delimiter")


def new_columns(files: DataFrame) -> list[str]:
    """Header names beyond the subscriber columns, sorted.

    Blank names, and names that a column of the parsed records or an earlier new
    name already takes (in any case), are left out.
    """
    header = header_line(F.col("body"))
    names = files.select(F.explode(header_names(header, _delimiter(header))).alias("name")).distinct()
    taken, new = {*SUBSCRIBER_COLUMNS, "file_id", "record_no", "record", "header", "reasons"}, []
    for name in sorted(row["name"] for row in names.where(F.trim("name") != "").collect()):
        if name.lower() not in taken:
            taken.add(name.lower())
            new.append(name)
    return new


def by_name(fields: Column, header: Column, name: str) -> Column:
    """The field under header ``name``, NULL when the file lacks the column."""
    pos = F.array_position(header, name)
    return F.when(pos > 0, F.try_element_at(fields, pos.cast("int")))


def _bad_number(raw: Column, pattern: str, cast: str) -> Column:
    return raw.isNotNull() & (~raw.rlike(pattern) | raw.try_cast(cast).isNull())


def typed_records(files: DataFrame, columns=SUBSCRIBER_COLUMNS + OPTIONAL_COLUMNS) -> DataFrame:
    """Records with one column per subscriber field (typed) and ``reasons``.

    Reasons: ``field_count`` when the field count differs from the header's
    (no other test then), ``bad_number``, ``bad_time`` and ``negative_tenure``.
    """
    recs = records(files)
    fields, header = F.col("fields"), F.col("header")
    raw = {c: by_name(fields, header, c) for c in columns}
    typed = {}
    for c in BIGINT_COLUMNS + DOUBLE_COLUMNS + TIME_COLUMNS:
        raw[c] = F.nullif(raw[c], F.lit(""))  # a quoted empty field holds no number or time
    for c in columns:
        if c in BIGINT_COLUMNS:
            typed[c] = F.when(raw[c].rlike(INTEGER_TEXT), raw[c].try_cast("bigint"))
        elif c in DOUBLE_COLUMNS:
            typed[c] = F.when(raw[c].rlike(DECIMAL_TEXT), raw[c].try_cast("double"))
        elif c in TIME_COLUMNS:
            typed[c] = F.when(raw[c].rlike(TIME_TEXT), raw[c].try_cast("timestamp_ntz"))
        else:
            typed[c] = raw[c]
    count_ok = F.size(fields) == F.size(header)
    bad_number = F.lit(False)
    for c in BIGINT_COLUMNS:
        bad_number = bad_number | _bad_number(raw[c], INTEGER_TEXT, "bigint")
    for c in DOUBLE_COLUMNS:
        bad_number = bad_number | _bad_number(raw[c], DECIMAL_TEXT, "double")
    bad_time = F.lit(False)
    for c in TIME_COLUMNS:
        bad_time = bad_time | (raw[c].isNotNull() & typed[c].isNull())
    negative = F.coalesce(typed["tenure"] < 0, F.lit(False))
    reasons = F.when(~count_ok, F.array(F.lit("field_count"))).otherwise(
        F.array_sort(F.filter(F.array(F.when(bad_number, F.lit("bad_number")), F.when(bad_time, F.lit("bad_time")),
                                      F.when(negative, F.lit("negative_tenure"))), lambda x: x.isNotNull())))
    return recs.select("file_id", "record_no", "record", "header",
                       *[typed[c].alias(c) for c in columns], reasons.alias("reasons"))


def field_types(files: DataFrame) -> DataFrame:
    """The type that fits all values of each column, with the counts that decide it.

    One row per header name: the files that have it, its values (set fields; a
    quoted empty one counts), those that read as bigint, double and timestamp,
    and the first of these types that all values fit, else string.  Records of
    another length than their header are left out.  The counts are plain sums,
    so neither the order of files and records nor that of columns matters.
    """
    raw = _with_header(files).select("delimiter", "header", F.posexplode_outer("rest").alias("pos", "record"))
    fields = F.transform(_split(F.col("record"), F.col("delimiter")), _decode)
    split = raw.select("header", F.coalesce(F.col("pos") == 0, F.lit(True)).alias("opens_file"), fields.alias("fields"))
    # A file's first row also stands for its header, so it is kept whatever its length.
    fitting = F.when(F.size("fields") == F.size("header"), F.col("fields"))
    cells = split.select("header", "opens_file", fitting.alias("fields")).where("opens_file OR fields IS NOT NULL").select(
        "header", "opens_file", "fields", F.posexplode("header").alias("at", "column_name"))
    values = cells.select("column_name", F.get("fields", F.col("at")).alias("value"),
                          (F.col("opens_file") & (F.array_position("header", F.col("column_name")) == F.col("at") + 1)).alias("in_file"))
    value = F.col("value")
    counts = values.groupBy("column_name").agg(
        F.count_if("in_file").alias("files"), F.count("value").alias("values"),
        F.count_if(value.rlike(r"^-?[0-9]+\z") & value.try_cast("bigint").isNotNull()).alias("fits_bigint"),
        F.count_if(value.rlike(r"^-?[0-9]+(\.[0-9]+)?\z")).alias("fits_double"),
        F.count_if(value.rlike(TIME_TEXT) & value.try_cast("timestamp_ntz").isNotNull()).alias("fits_timestamp"))
    inferred = F.when(F.col("values") == 0, "string")
    for name in ("bigint", "double", "timestamp"):
        inferred = inferred.when(F.col(f"fits_{name}") == F.col("values"), name)
    return counts.select("*", inferred.otherwise("string").alias("inferred_type"))


def good_records(typed: DataFrame, columns=SUBSCRIBER_COLUMNS + OPTIONAL_COLUMNS) -> DataFrame:
    """Records without a fault, with their file and their place in it."""
    return typed.where(F.size("reasons") == 0).select("file_id", "record_no", *columns)


def bad_records(typed: DataFrame) -> DataFrame:
    return typed.where(F.size("reasons") > 0).select("file_id", "record_no", "reasons", "record")


def record_counts(files: DataFrame, typed: DataFrame) -> DataFrame:
    """Good and bad records per file; files with a header only count zero."""
    counts = typed.groupBy("file_id").agg(F.count_if(F.size("reasons") == 0).alias("good"),
                                          F.count_if(F.size("reasons") > 0).alias("bad"))
    return files.select("file_id").join(counts, "file_id", "left").select(
        "file_id", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("bad", F.lit(0)).alias("bad"))


def header_drift(files: DataFrame, expected=SUBSCRIBER_COLUMNS) -> DataFrame:
    """Per file: delimiter, header names, names added and missing against the
    expected columns, and whether the shared names are reordered."""
    header = header_line(F.col("body"))
    delim = _delimiter(header)
    exp = F.array(*[F.lit(c) for c in expected])
    with_names = files.select("file_id", delim.alias("delimiter"), F.split(header, F.when(delim == "|", F.lit(r"\|"))
                                                                          .otherwise(delim)).alias("header"))
    h = F.col("header")
    shared_file = F.filter(h, lambda x: F.array_contains(exp, x))
    shared_expected = F.filter(exp, lambda x: F.array_contains(h, x))
    return with_names.select("file_id", "delimiter", "header",
                             F.filter(h, lambda x: ~F.array_contains(exp, x)).alias("added"),
                             F.filter(exp, lambda x: ~F.array_contains(h, x)).alias("missing"),
                             (shared_file != shared_expected).alias("reordered"))
