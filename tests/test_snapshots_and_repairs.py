"""Targets brought in line with their source: by full snapshots, by days that differ; runs read from the log."""

import datetime as dt
import random

import pytest

from quayside.analytics.logs import logged_runs
from quayside.plans.order_lines import complete_lines, load_lines
from quayside.plans.repairs import by_day, repair_days
from quayside.plans.snapshots import sync_snapshot
from quayside.sinks import parquet as pq
from quayside.sinks.parquet import PublishHooks

NAN = float("nan")


def test_snapshot_marks_deleted_rows_and_keeps_equal_ones(spark, ws):
    columns = "id string, price double, note string, is_deleted boolean, changed_run int"
    path = ws.seed_target("t", spark.createDataFrame([
        ("equal", NAN, "own", False, 0), ("zero", -0.0, "own", False, 0), ("other", 1.0, "own", False, 0), ("gone", 2.0, "own", False, 0),
        ("back", 3.0, "own", True, 0), ("null", None, "own", False, 0)], columns))
    snapshot = spark.createDataFrame([("equal", NAN, 1), ("zero", 0.0, 1), ("other", NAN, 1), ("back", 3.0, 1), ("null", None, 1), ("new", 5.0, 1)],
                                     "id string, price double, only_in_source int")
    found = sync_snapshot(spark, "s", snapshot, path, "id", 1, ws.history)
    assert found == {"inserted": 1, "updated": 2, "unchanged": 3, "deleted": 1}

    def rows():
        return sorted((r.id, str(r.price), r.note, r.is_deleted, r.changed_run) for r in ws.read("t").collect())

    after = rows()
    assert after == [("back", "3.0", "own", False, 1), ("equal", "nan", "own", False, 0), ("gone", "2.0", "own", True, 1), ("new", "5.0", None, False, 1),
                     ("null", "None", "own", False, 0), ("other", "nan", None, False, 1), ("zero", "-0.0", "own", False, 0)]
    assert sync_snapshot(spark, "s", snapshot, path, "id", 2, ws.history)["unchanged"] == 7
    assert rows() == after
    assert sorted(r.rows for r in ws.history.frame().collect()) == ["0", "4"]


def test_repair_replaces_only_days_that_differ(spark, ws):
    def at(day, hour=0):
        return dt.datetime(2024, 1, day, hour)

    # Day 1 is equal, day 2 lacks one of two repeats, day 3 holds a row too much, day 4 is missing, the last row has no day.
    # In the rows of day 5 the same values stand in different columns.
    source = [(at(1), "a", None), (at(2), "b", None), (at(2), "b", None), (at(3, 5), "c", None), (at(4), "d", None), (at(5), None, "e"), (None, "f", None)]
    stored = [(at(1), "a", None), (at(2), "b", None), (at(3, 5), "c", None), (at(3, 6), "x", None), (at(5), "e", None), (None, "f", None)]
    schema = "ts timestamp_ntz, v string, w string"
    source, path = spark.createDataFrame(source, schema), ws.path("t")
    pq.write_overwrite(by_day(spark.createDataFrame(stored, schema), "ts"), path, partition_by=["day"])
    before = pq.read_manifest(spark, path).folders

    def die(_path):
        raise RuntimeError("died before publishing")

    with pytest.raises(RuntimeError):
        repair_days(spark, "r", source, path, "ts", ws.history, PublishHooks(before_publish=die))
    assert pq.read_manifest(spark, path).folders == before
    report = repair_days(spark, "r", source, path, "ts", ws.history)
    assert sorted(map(tuple, report.collect())) == [(dt.date(2024, 1, 2), 1, 0), (dt.date(2024, 1, 3), 0, 1), (dt.date(2024, 1, 4), 1, 0), (dt.date(2024, 1, 5), 1, 1)]
    assert sorted(map(str, ws.read("t").drop("day").collect())) == sorted(map(str, source.collect()))
    after = pq.read_manifest(spark, path).folders
    assert {f for f in before if f.endswith(("2024-01-01", "__HIVE_DEFAULT_PARTITION__"))} == set(before) & set(after)
    assert repair_days(spark, "r", source, path, "ts", ws.history).count() == 0
    assert pq.read_manifest(spark, path).folders == after


def test_rows_without_a_day_are_repaired_together(spark, ws):
    source = spark.createDataFrame([(None, "a"), (None, "b")], "ts timestamp_ntz, v string")
    pq.write_overwrite(by_day(source.where("v = 'a'"), "ts"), ws.path("t"), partition_by=["day"])
    assert [tuple(r) for r in repair_days(spark, "r", source, ws.path("t"), "ts").collect()] == [(None, 1, 0)]
    assert sorted(r.v for r in ws.read("t").collect()) == ["a", "b"]


def test_logged_runs_end_with_the_next_event_of_their_pipeline(spark):
    # Log lines made up for the test.
    chance, lines = random.Random(3), []
    texts = ["Load '{}' started", "Load '{}' done: 12 rows in 3.5s", "Load '{}' done: many rows in 3s", "Load '{}' aborted: Load 'b' started",
             "Connection to source failed for '{}' (host x)", "Load '{}' started again"]
    for _ in range(300):
        message = chance.choice(texts).format(chance.choice("abc"))
        lines.append(chance.choice(["2024-01-01 00:00:00 | INFO     | x | ", "", "2024-01-01 00:00:00 | INFO     | x | "]) + message)
    want = {}
    running = {}
    for number, line in enumerate(lines):
        message = line.rpartition("| x | ")[2] if line.startswith("2024") else ""
        name = message.split("'")[1] if message else None
        if message == f"Load '{name}' started":
            running[name], want[number] = number, (name, "unfinished", None, None)
        elif name in running and message == f"Load '{name}' done: 12 rows in 3.5s":
            want[running.pop(name)] = (name, "done", number, 12)
        elif name in running and (message.startswith(f"Load '{name}' aborted:") or message.startswith("Connection")):
            want[running.pop(name)] = (name, "failed", number, None)
    log = spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string")
    got = {r.start_line: (r.pipeline, r.outcome, r.end_line, r.rows) for r in logged_runs(log, bucket_lines=16).collect()}
    assert got == want and {outcome for _, outcome, *_ in want.values()} == {"done", "failed", "unfinished"}


def test_lines_wait_for_their_order_and_only_they_are_rewritten(spark, ws):
    def table(rows, schema):
        return spark.createDataFrame(rows, schema)

    tables = {
        "customer": table([(1, "ann", "auto", 7), (2, "bob", "ship", None)], "c_custkey long, c_name string, c_mktsegment string, c_nationkey long"),
        "part": table([(1, "bolt", "b1")], "p_partkey long, p_name string, p_brand string"),
        "supplier": table([(1, "sue", 7)], "s_suppkey long, s_name string, s_nationkey long"),
        "nation": table([(7, "PERU")], "n_nationkey long, n_name string")}
    orders = [(10, 1, "O", None), (20, 2, "F", dt.datetime(2001, 1, 1)), (None, 1, "O", None)]
    schema = "o_orderkey long, o_custkey long, o_orderstatus string, o_orderdate timestamp_ntz"
    lines = table([(10, 1, 1), (20, 1, None), (20, 1, None), (30, 9, 1), (None, None, None)], "l_orderkey long, l_partkey long, l_suppkey long")
    path = ws.path("t")
    assert load_lines(spark, "lines", lines, tables | {"orders": table(orders[:1], schema)}, path, ws.history) == 4
    complete = [f for f in pq.read_manifest(spark, path).folders if f.endswith("waiting=0")]
    all_orders = tables | {"orders": table(orders, schema)}
    assert complete_lines(spark, "lines", all_orders, path, ws.history) == 2
    folders = pq.read_manifest(spark, path).folders
    assert set(complete) < set(folders)
    got = sorted(str((r.l_orderkey, r.c_name, r.customer_nation, r.p_name, r.s_name, r.supplier_nation)) for r in ws.read("t").collect())
    assert got == sorted(map(str, [(10, "ann", "PERU", "bolt", "sue", "PERU"), (20, "bob", None, "bolt", None, None), (20, "bob", None, "bolt", None, None),
                                   (30, None, None, None, "sue", "PERU"), (None, None, None, None, None, None)]))
    assert complete_lines(spark, "lines", all_orders, path, ws.history) == 2
    assert pq.read_manifest(spark, path).folders == folders
    assert sorted((r.rows, r.status) for r in ws.history.frame().collect()) == [("0", "SUCCESS"), ("2", "SUCCESS"), ("5", "SUCCESS")]
