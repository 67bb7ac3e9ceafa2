"""Loads that run again: after a success, after a death half-way, over an unchanged source."""

import datetime as dt
from decimal import Decimal

import pytest

from quayside.plans.runner import RunOptions, Source, Target, key_buckets, run_load
from quayside.sinks import fs
from quayside.sources.csv_files import read_csv


class ProcessDeath(BaseException):
    """Stands for a killed process: no error handler of the library sees it."""


def test_appends_without_a_key_add_all_rows_each_time(spark, ws):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string")
    for _ in range(2):
        run_load(spark, "twice", Source("frame", frame=rows), Target("parquet", path=ws.path("t"), mode="append", schema_evolution="evolve"), ws.state, ws.history)
    assert ws.read("t").count() == 4


@pytest.mark.parametrize("partition_by", [None, key_buckets(["id"], 4)])
@pytest.mark.parametrize("dies_at", [1, 2, 3, 4])
def test_upsert_killed_among_its_renames_loses_nothing(spark, ws, monkeypatch, partition_by, dies_at):
    old = spark.createDataFrame([(i, 0) for i in range(20)], "id int, version int")
    new = spark.createDataFrame([(i, 1) for i in (3, 7, 25)], "id int, version int")
    target = Target("parquet", path=ws.path("t"), mode="upsert", unique_key="id", rank_by=["version"],
                    schema_evolution="evolve", partition_by=partition_by)
    run_load(spark, "upsert", Source("frame", frame=old), target, ws.state, ws.history)
    real, calls = fs.rename, []

    def dying(*args):
        calls.append(args)
        if len(calls) == dies_at:
            raise ProcessDeath
        real(*args)

    with monkeypatch.context() as patch:
        patch.setattr(fs, "rename", dying)
        try:
            run_load(spark, "upsert", Source("frame", frame=new), target, ws.state, ws.history)
        except ProcessDeath:
            pass
    expected = {i: int(i in (3, 7, 25)) for i in [*range(20), 25]}
    assert {r.id: r.version for r in ws.read("t").collect()} == expected
    run_load(spark, "upsert", Source("frame", frame=new), target, ws.state, ws.history)
    rows = ws.read("t").collect()
    assert {r.id: r.version for r in rows} == expected and len(rows) == 21


def test_upsert_with_null_key_parts_moves_between_partitions(spark, ws):
    target = Target("parquet", path=ws.path("t"), mode="upsert", unique_key="id,region", rank_by=["month"], schema_evolution="evolve",
                    partition_by={"part": lambda df: df["month"]})
    for month in (1, 2):
        rows = spark.createDataFrame([(1, None, month), (2, "x", month)], "id int, region string, month int")
        run_load(spark, "move", Source("frame", frame=rows), target, ws.state, ws.history)
    assert sorted((r.id, r.region, r.month) for r in ws.read("t").collect()) == [(1, None, 2), (2, "x", 2)]


@pytest.mark.parametrize("value, kind", [
    (Decimal("1.123456789012"), "decimal(20,12)"), (0.1234567890123456, "double"), (7, "bigint"), ("k9", "string"),
    (dt.date(2024, 2, 29), "date"), (dt.datetime(2024, 1, 1, 12, 0, 0, 5), "timestamp"),
    (dt.datetime(2024, 1, 1, 12, 0, 0, 5), "timestamp_ntz")])
def test_second_run_over_an_unchanged_source_loads_nothing(spark, ws, monkeypatch, value, kind):
    import time
    rows = spark.createDataFrame([(1, value)], f"id int, at {kind}")
    source, target = Source("frame", frame=rows, incremental_key="at"), Target("parquet", path=ws.path("t"), mode="append", schema_evolution="evolve")
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        assert run_load(spark, "same", source, target, ws.state, ws.history).rows == 1
        assert run_load(spark, "same", source, target, ws.state, ws.history).rows == 0
    finally:
        monkeypatch.undo()
        time.tzset()


def test_csv_files_of_one_folder_may_differ_in_delimiter_and_order(spark, ws):
    for name, text in {"a": "x,y\n1,2\n3,4\n", "b": "y,x\n6,5\n", "c": "x;y\n7;8\n9;10\n"}.items():
        fs.write_text(spark, f"{ws.path('in')}/{name}.csv", text)
    rows = read_csv(spark, ws.path("in")).select("x", "y").collect()
    assert sorted(map(tuple, rows)) == [(1, 2), (3, 4), (5, 6), (7, 8), (9, 10)]


def test_preview_is_optional(spark, ws):
    rows = spark.createDataFrame([(1,)], "id int")
    result = run_load(spark, "bare", Source("frame", frame=rows), Target("parquet", path=ws.path("t"), mode="overwrite"), ws.state, ws.history,
                      RunOptions(sample_rows=None))
    assert result.preview is None and result.rows == 1
