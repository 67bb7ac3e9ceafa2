"""Landed CSV parsing, CSV round trips, log entries, profiles and ordering,
checked against brute-force Python versions on small rows built here."""

import csv
import io
import math

from pyspark.sql import functions as F

from quayside.analytics.logs import parse_entries
from quayside.functions.ordering import sorted_positions
from quayside.operators.profile import profile_exact
from quayside.operators.reconcile import multiset_diff
from quayside.sinks import csv as csv_sink
from quayside.sources import landed_csv as lc

# Made-up file bodies exercising quoting, CR LF, a byte-order mark, blank
# lines, short records and bad numbers.
BODIES = [
    (1, "customer_id,updated_at,tenure,notes\r\nSUB-0000000001,2024-01-01 00:00:00,5,\"a, \"\"b\"\"\r\nc\"\r\n"
        "SUB-0000000002,,-3,\r\n\r\nSUB-0000000003,2024-01-02 00:00:00,x,\"\"\r\nSUB-4,2024-01-01 00:00:00\r\n"),
    (2, "﻿notes;tenure;customer_id\n;7;SUB-0000000009\n\"semi;colon\";8;SUB-0000000010"),
    (3, "customer_id|tenure\n"),
    (4, "customer_id\ttenure\tupdated_at\nSUB-1\t 4\t2024-02-30 00:00:00\n"),
]


def _python_records(body):
    if body.startswith("﻿"):
        body = body[1:]
    first = body.split("\n", 1)[0].rstrip("\r")
    delim = next(d for d in (",", ";", "\t", "|") if d in first)
    rows = [r for r in csv.reader(io.StringIO(body, newline=""), delimiter=delim, quoting=csv.QUOTE_NOTNULL) if r]
    return rows[0], rows[1:]


def test_landed_records_match_python_csv(spark):
    files = spark.createDataFrame(BODIES, "file_id bigint, body string")
    got = {(r.file_id, r.record_no): (list(r.header), list(r.fields)) for r in lc.records(files).collect()}
    want = {}
    for fid, body in BODIES:
        header, rows = _python_records(body)
        for no, row in enumerate(rows, start=1):
            want[(fid, no)] = (header, row)
    assert got == want


def test_bad_record_reasons(spark):
    files = spark.createDataFrame(BODIES, "file_id bigint, body string")
    bad = {(r.file_id, r.record_no): list(r.reasons) for r in lc.bad_records(lc.typed_records(files)).collect()}
    assert bad == {(1, 2): ["negative_tenure"], (1, 3): ["bad_number"], (1, 4): ["field_count"],
                   (4, 1): ["bad_number", "bad_time"]}
    good = {r.customer_id: r for r in lc.good_records(lc.typed_records(files)).collect()}
    assert good["SUB-0000000001"].notes == 'a, "b"\r\nc'
    assert good["SUB-0000000009"].notes is None and good["SUB-0000000010"].notes == "semi;colon"


def test_header_drift(spark):
    files = spark.createDataFrame(BODIES, "file_id bigint, body string")
    got = {r.file_id: r for r in lc.header_drift(files, ["customer_id", "updated_at", "tenure"]).collect()}
    assert got[2].delimiter == ";" and got[2].header == ["notes", "tenure", "customer_id"]
    assert got[2].added == ["notes"] and got[2].missing == ["updated_at"] and got[2].reordered
    assert not got[1].reordered and got[3].delimiter == "|"


def test_csv_round_trip_keeps_null_empty_and_awkward_text(spark, ws):
    # Made-up values with quotes, delimiters, line breaks and look-alikes of NULL.
    rows = [(1, None, None, [1, None]), (2, "", -0.0, []), (3, "  pad ", float("nan"), None),
            (4, 'q"u,o\r\nx', float("inf"), [3]), (5, "\\N", 1e-300, [4]), (6, "NULL", 0.1 + 0.2, None)]
    df = spark.createDataFrame(rows, "id bigint, s string, f double, a array<int>")
    csv_sink.write_csv(df, ws.path("c"))
    back = csv_sink.read_csv(spark, ws.path("c"), csv_sink.csv_schema(df.schema))
    expect = csv_sink.encode_for_csv(df)
    assert multiset_diff(expect, back).first()["missing_rows"] == 0


def test_parse_entries_carries_owner_across_buckets(spark):
    lines = ["orphan one", "orphan two", "2024-01-01 00:00:00 | ERROR    | x | failed 'p'",
             "Traceback (most recent call last):", "  line", "   ", "2024-01-01 00:00:01 | INFO     | y | ok | extra"]
    lines += [f"  more {i}" for i in range(9)]
    df = spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string")
    got = {r.line_no: r for r in parse_entries(df, bucket_lines=3).collect()}
    assert got[0].message == "orphan one\norphan two" and got[0].extra_lines == 1 and got[0].ts is None
    assert got[2].level == "ERROR" and got[2].extra_lines == 2
    assert got[2].message == "failed 'p'\nTraceback (most recent call last):\n  line"
    assert got[6].message.startswith("ok | extra\n  more 0") and got[6].extra_lines == 9


def test_profile_exact_matches_brute_force(spark):
    vals = [1.5, float("nan"), -0.0, 0.0, None, float("inf"), 2.0]
    df = spark.createDataFrame([(i, v, [1, 2] if i % 2 else None) for i, v in enumerate(vals)],
                               "id bigint, f double, a array<int>")
    got = {r.column_name: r for r in profile_exact(df).collect()}
    assert got["f"].nulls == 1 and got["f"].distinct == 5 and got["f"].max == "NaN"
    assert got["f"].min == "-0.0" or got["f"].min == "0.0"
    assert math.isnan(got["f"].avg)
    assert got["a"].distinct == 1 and got["a"].min is None
    assert got["id"].avg == sum(range(len(vals))) / len(vals)
    keyed = {r.column_name: r for r in profile_exact(df, keys=("id",)).collect()}
    assert keyed["id"].distinct == len(vals) and keyed["id"].min is None and keyed["id"].avg is None


def test_sorted_positions_match_python_sort(spark):
    names = ["b", "a", "c", "a", "B", "é", "z", "a b"] * 3
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = sorted((r.position, r.name) for r in sorted_positions(df, ["name"], partitions=3).collect())
    assert got == list(enumerate(sorted(names, key=lambda s: s.encode("utf-8")), start=1))


def test_partitioned_read_filters_prune(spark, ws):
    df = spark.range(40).select(F.col("id"), (F.col("id") % 4).cast("int").alias("year"))
    df.write.partitionBy("year").parquet(ws.path("p"))
    from quayside.sources.files import read_partitioned
    back = read_partitioned(spark, ws.path("p"), ["year"])
    assert back.where(F.col("year") == 2).count() == 10
    assert "PartitionFilters: [isnotnull(year" in back.where(F.col("year") == 2)._jdf.queryExecution() \
        .executedPlan().toString()


def test_csv_source_finds_the_delimiter(spark, ws):
    from quayside.sources.csv_files import read_csv, sniff_delimiter
    path = ws.path("semi.csv")
    fs_text = "a;b;c\n1;\"x;y\";3\n4;5;6\n"
    from quayside.sinks import fs
    fs.write_text(spark, path, fs_text)
    assert sniff_delimiter(spark, path) == ";"
    rows = sorted(tuple(r) for r in read_csv(spark, path, schema=None).collect())
    assert rows == [(1, "x;y", 3), (4, "5", 6)]
