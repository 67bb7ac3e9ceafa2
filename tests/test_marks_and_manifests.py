"""Fallen marks against a plain comparison, and tables that readers always find complete."""

import datetime as dt
import random
import re
from decimal import Decimal

import pytest

from quayside.analytics.marks import fallen_marks
from quayside.plans.runner import FILES, Source, Target, run_load
from quayside.sinks import parquet as pq
from quayside.sinks.csv import read_csv
from quayside.sinks.parquet import PublishHooks
from quayside.sources.files import read_table
from oracle import tables_dir


def plain_value(text, kind):
    """(family, value) of a readable mark, else None."""
    text = text or ""
    try:
        if kind == "timestamp" and re.fullmatch(r"[0-9-]{10}[ T][0-9:]{8}([.][0-9]{1,6})?", text):
            return "time", dt.datetime.fromisoformat(text)
        if kind == "date" and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            return "time", dt.datetime.fromisoformat(text)
        if kind == "bigint" and re.fullmatch("[+-]?[0-9]+", text) or kind == "decimal" and re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", text):
            return "number", Decimal(text)
    except ValueError:
        return None
    return ("text", text.encode()) if kind == "string" and text else None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fallen_marks_equal_a_plain_comparison(spark, scale):
    saves = read_table(spark, tables_dir(scale), "mark_history").select("pipeline", "saved_at", "watermark", "watermark_type")
    rows = [(tuple(row), value) for row in {tuple(row) for row in saves.collect()} if (value := plain_value(row[2], row[3]))]
    expected = set()
    for row, value in rows:
        earlier = [(other, v) for other, v in rows if other[0] == row[0] and v[0] == value[0] and other[1] < row[1] and v[1] > value[1]]
        if earlier:
            top = max(v[1] for _, v in earlier)
            saved_at, text = min((other[1], other[2]) for other, v in earlier if v[1] == top)
            expected.add((*row, text, saved_at))
    assert expected and {tuple(row) for row in fallen_marks(saves).collect()} == expected


class Killed(BaseException):
    """Stands for the death of the process: no handler of the library catches it."""


def rows_of(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("mode", ["overwrite", "append", "upsert"])
@pytest.mark.parametrize("kind", ["parquet", "csv"])
def test_a_killed_load_leaves_the_last_finished_state(spark, ws, mode, kind):
    files = FILES[kind]
    first, second = (spark.createDataFrame(rows, "id int, name string") for rows in ([(1, "a"), (2, "")], [(2, "b"), (3, None)]))
    path = ws.path("t")
    run_load(spark, "first", Source("frame", frame=first), Target(kind, path=path, mode="overwrite"), ws.state, ws.history)
    target = Target(kind, path=path, mode=mode, unique_key="id")

    def die(_):
        raise Killed()

    before = rows_of(pq.read_table(spark, path, files))
    with pytest.raises(Killed):
        run_load(spark, "second", Source("frame", frame=second), target, ws.state, ws.history, hooks=PublishHooks(before_publish=die))
    assert rows_of(pq.read_table(spark, path, files)) == before == rows_of(first)
    assert len(pq.unused_folders(spark, path)) == 1
    run_load(spark, "second", Source("frame", frame=second), target, ws.state, ws.history)
    expected = {"overwrite": [(2, "b"), (3, None)], "append": [(1, "a"), (2, ""), (2, "b"), (3, None)], "upsert": [(1, "a"), (2, "b"), (3, None)]}[mode]
    assert sorted(map(tuple, pq.read_table(spark, path, files).collect()), key=repr) == sorted(expected, key=repr)


def test_rows_of_all_types_appended_to_a_csv_target_come_back(spark, ws):
    rows = read_table(spark, tables_dir("sf0.001"), "typed_rows")
    for mode in ("overwrite", "append"):
        run_load(spark, "typed", Source("frame", frame=rows), Target("csv", path=ws.path("t"), mode=mode), ws.state, ws.history)
    back = read_csv(spark, ws.path("t"))
    assert back.dtypes == rows.dtypes
    assert rows_of(back) == sorted(2 * rows_of(rows))


def test_compaction_keeps_rows_and_runs_once(spark, ws):
    rng = random.Random(1)
    for i in range(4):
        rows = spark.createDataFrame([(rng.randint(0, 9), rng.choice([None, 1, 2])) for _ in range(50)], "id int, day int").repartition(2)
        pq.write_append(rows, ws.path("t"), partition_by=["day"])
    pq.write_append(spark.createDataFrame([(1, 7)], "id int, day int").coalesce(1), ws.path("t"), partition_by=["day"])
    before = rows_of(pq.read_table(spark, ws.path("t")))
    single = [folder for folder in pq.read_manifest(spark, ws.path("t")).folders if folder.endswith("day=7")]
    report = {row["partition"]: (row["files"], row["files_after"]) for row in pq.compact(spark, ws.path("t")).collect()}
    assert set(report) == {"1", "2", "__HIVE_DEFAULT_PARTITION__"} and all(after == 1 < files for files, after in report.values())
    assert rows_of(pq.read_table(spark, ws.path("t"))) == before
    folders = pq.read_manifest(spark, ws.path("t")).folders
    assert set(single) < set(folders) and len(folders) == 4
    assert pq.compact(spark, ws.path("t")).count() == 0 and pq.read_manifest(spark, ws.path("t")).folders == folders
