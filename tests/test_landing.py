"""Landed CSV files: good records to the target, bad ones to the quarantine, counts per file."""

import datetime as dt
import os
import re

from quayside.plans.landing import land_files, screen_files, upsert_files
from quayside.plans.runner import Source, Target, run_load
from quayside.plans.workspace import Workspace
from quayside.sinks.csv import read_csv
from quayside.sources import csv_files
from quayside.sources.landed_csv import field_types, read_folder, records

# Made up for the tests; the second file has another delimiter, order and one more column.
FILES = [
    (1, "customer_id,tenure,updated_at\nSUB-1,5,2024-01-02 03:04:05\nSUB-2,x,2024-01-02 03:04:05\n"),
    (2, "tenure;customer_id;region\n7;SUB-3;north\n-1;SUB-4;south\n8;SUB-5\n"),
    (3, "customer_id,tenure\n"),
]


def _files(spark):
    return spark.createDataFrame(FILES, "file_id long, body string")


def test_new_column_reaches_the_target(spark):
    ws = Workspace.fresh(spark, "landing-test")
    land_files(spark, _files(spark), ws)
    rows = {(r.file_id, r.customer_id, r.tenure, r.region) for r in ws.read("target").collect()}
    assert rows == {(1, "SUB-1", 5, None), (2, "SUB-3", 7, "north")}


def test_bad_records_and_counts_are_written(spark):
    ws = Workspace.fresh(spark, "landing-test")
    screen_files(spark, _files(spark), ws)
    bad = {(r.file_id, r.record_no, r.record, tuple(r.reasons)) for r in ws.read("quarantine").collect()}
    assert bad == {(1, 2, "SUB-2,x,2024-01-02 03:04:05", ("bad_number",)), (2, 2, "-1;SUB-4;south", ("negative_tenure",)),
                   (2, 3, "8;SUB-5", ("field_count",))}
    assert {tuple(r) for r in ws.read("file_counts").collect()} == {(1, 1, 1), (2, 1, 2), (3, 0, 0)}


def test_lone_carriage_return_stays_in_its_field(spark):
    files = spark.createDataFrame([(1, "a,b\r\nx\ry,1\r\n\r\n\"p\rq\",2\r\n")], "file_id long, body string")
    assert [r.fields for r in records(files).orderBy("record_no").collect()] == [["x\ry", "1"], ["p\rq", "2"]]


def test_quoted_empty_field_of_a_csv_source_is_empty_text(spark, tmp_path):
    (tmp_path / "a.csv").write_text('k,v\n1,""\n2,\n3,x\n')
    for schema in (None, "k int, v string"):
        schema = schema and spark.createDataFrame([], schema).schema
        assert sorted(tuple(r) for r in csv_files.read_csv(spark, str(tmp_path), schema).collect()) == [(1, ""), (2, None), (3, "x")]


def _land(folder, bodies):
    """Write made-up files as they land; (file_id, path) of each."""
    for path, body in bodies.values():
        os.makedirs(os.path.dirname(folder / path), exist_ok=True)
        (folder / path).write_bytes(body.encode())
    return [(file_id, path) for file_id, (path, _) in bodies.items()]


def test_landed_files_upsert_into_a_csv_target(spark, tmp_path):
    bodies = {
        2: ("in/day=01/b.csv", "\ufeffcustomer_id;notes;updated_at;tenure\r\nSUB-1;\"two\r\nlines; \"\"q\"\" \";2024-01-02 00:00:00;5\r\nSUB-2;\"\";;6\r\n"),
        1: ("in/day=02/a + b%.csv", "tenure,customer_id,updated_at,notes,region\n7,SUB-1,2024-01-02 00:00:00,older file,n\n8,SUB-2,,,n\n9,SUB-3,2024-01-01 00:00:00, padded ,n\n-1,SUB-4,,,n\n"),
        3: ("in/day=02/empty.csv", "customer_id,tenure\n"),
    }
    listing = spark.createDataFrame(_land(tmp_path, bodies), "file_id long, path string")
    old = spark.createDataFrame([("SUB-1", 1, "a", dt.datetime(2025, 1, 1)), ("SUB-9", 2, "", None)],
                                "customer_id string, tenure int, segment string, updated_at timestamp_ntz")
    target = Target("csv", path=str(tmp_path / "target"))
    first = Workspace.fresh(spark, "csv-upsert")
    run_load(spark, "seed", Source("frame", frame=old), Target("csv", path=target.path, mode="overwrite"), first.state, first.history)
    for ws in (first, Workspace.fresh(spark, "csv-upsert")):  # the second run changes nothing
        upsert_files(spark, read_folder(spark, str(tmp_path), listing), target, ws)
        table = read_csv(spark, target.path)
        assert table.columns[:5] == ["customer_id", "tenure", "segment", "updated_at", "gender"] and table.schema["tenure"].dataType.simpleString() == "int"
        assert {tuple(r) for r in table.select("customer_id", "tenure", "segment", "updated_at", "notes", "region").collect()} == {
            ("SUB-1", 5, None, dt.datetime(2024, 1, 2), 'two\r\nlines; "q" ', None), ("SUB-2", 6, None, None, "", None),
            ("SUB-3", 9, None, dt.datetime(2024, 1, 1), " padded ", "n"), ("SUB-9", 2, "", None, None, None)}
        assert [r.record for r in ws.read("quarantine").collect()] == ["-1,SUB-4,,,n"]


def test_inferred_types_match_a_plain_count(spark):
    # Made-up files: one with a header only, one with a record cut short, one with a name given twice.
    tables = [(["n", "x", "t"], [["1", "1.5", "2024-02-29 01:02:03"], ["-2", "7", None], ["3"]]),
              (["t", "n", "s"], [["2024-02-30 00:00:00", "9223372036854775808", ""], [None, "+1", " 1"]]),
              (["x", "e"], []), (["d", "d"], [["1", "2"]]), (["u"], [["2024-01-01 00:00:00"]])]

    def line(row):
        return ";".join("" if v is None else f'"{v}"' if v == "" else v for v in row)

    files = [(i, "\n".join(line(row) for row in [header, *rows])) for i, (header, rows) in enumerate(tables)]
    want = {}
    for header, rows in tables:
        for name in set(header):
            want.setdefault(name, [0, []])[0] += 1
        for row in rows:
            if len(row) == len(header):
                for name, value in zip(header, row):
                    want[name][1] += [value] if value is not None else []

    def is_time(value):
        try:
            return bool(re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", value) and dt.datetime.fromisoformat(value))
        except ValueError:
            return False

    expected = set()
    for name, (held, values) in want.items():
        fits = [sum(bool(re.fullmatch("-?[0-9]+", v)) and -2**63 <= int(v) < 2**63 for v in values),
                sum(bool(re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v)) for v in values), sum(map(is_time, values))]
        kinds = [kind for kind, n in zip(("bigint", "double", "timestamp"), fits) if values and n == len(values)]
        expected.add((name, held, len(values), *fits, (kinds + ["string"])[0]))
    got = field_types(spark.createDataFrame(files, "file_id long, body string"))
    assert {tuple(r) for r in got.collect()} == expected
