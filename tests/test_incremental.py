"""Incremental loads: marks, filters, state and history."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from quayside.functions.marks import mark_text, parse_mark
from quayside.operators.incremental import incremental_filter, never_loaded
from quayside.plans.feed import quarantine_feed
from quayside.plans.runner import LoadError, RunOptions, Source, Target, run_load
from quayside.sinks import parquet as pq
from quayside.state.watermarks import StateError


def _run(spark, ws, rows, schema="id int, val string, updated_at int", **opts):
    df = spark.createDataFrame(rows, schema)
    return run_load(spark, "orders_incremental", Source("frame", frame=df, incremental_key="updated_at"),
                    Target("parquet", path=ws.path("target"), mode="append", schema_evolution="evolve"),
                    ws.state, ws.history, RunOptions(**opts))


def test_three_runs_load_2_0_1_and_target_keeps_all(spark, ws):
    first = [(1, "a", 100), (2, "b", 200)]
    assert _run(spark, ws, first).rows == 2
    assert ws.state.read("orders_incremental").text == "200"
    assert _run(spark, ws, first).rows == 0
    assert ws.state.read("orders_incremental").text == "200"
    assert _run(spark, ws, first + [(3, "c", 300)]).rows == 1
    assert ws.state.read("orders_incremental").text == "300"
    assert sorted(r.id for r in ws.read("target").collect()) == [1, 2, 3]
    statuses = [r.status for r in ws.history.frame().collect()]
    assert statuses == ["SUCCESS"] * 3


def test_null_keys_load_only_without_mark_and_equal_keys_are_skipped(spark, ws):
    rows = [(1, "a", None), (2, "b", 5)]
    assert _run(spark, ws, rows).rows == 2
    # A late row equal to the mark and another NULL key: both skipped now.
    assert _run(spark, ws, rows + [(3, "c", 5), (4, "d", None)]).rows == 0


def test_empty_batch_leaves_mark_and_state_of_others(spark, ws):
    ws.state.save("other", "2024-01-01", "date", 1.0)
    _run(spark, ws, [(1, "a", 7)])
    before = {r.pipeline: r.watermark for r in ws.state.frame().collect()}
    _run(spark, ws, [(1, "a", 7)])
    after = {r.pipeline: r.watermark for r in ws.state.frame().collect()}
    assert before == after == {"other": "2024-01-01", "orders_incremental": "7"}


def test_saves_at_the_same_time_keep_each_others_marks(spark, ws, monkeypatch):
    from quayside.sinks import fs
    from quayside.state import watermarks
    ws.state.save("a", "1", "bigint", 1.0)
    real, others = fs.replace_text, [("b", "2"), ("a", "5")]

    def racing(session, path, text):
        # Other pipelines save just before this one's record is replaced.
        while others:
            watermarks.WatermarkStore(spark, ws.state.path).save(*others.pop(), "bigint", 2.0)
        real(session, path, text)

    monkeypatch.setattr(fs, "replace_text", racing)
    ws.state.save("c", "3", "bigint", 3.0)
    assert {r.pipeline: r.watermark for r in ws.state.frame().collect()} == {"a": "5", "b": "2", "c": "3"}


def test_unreadable_mark_fails_the_run_and_is_recorded(spark, ws):
    ws.state.save("orders_incremental", "not a number", "bigint", 1.0)
    with pytest.raises(StateError):
        _run(spark, ws, [(1, "a", 7)])
    assert [r.status for r in ws.history.frame().collect()] == ["FAILED"]


def test_timestamp_marks_keep_microseconds(spark, ws):
    df = spark.createDataFrame([(1, dt.datetime(2024, 1, 1, 0, 0, 0, 123456))], "id int, ts timestamp_ntz")
    run_load(spark, "ts_load", Source("frame", frame=df, incremental_key="ts"),
             Target("parquet", path=ws.path("t"), mode="append", schema_evolution="evolve"), ws.state, ws.history)
    assert ws.state.read("ts_load").text == "2024-01-01 00:00:00.123456"
    assert ws.state.read("ts_load").mark_type == "timestamp"


def test_mark_text_and_parse_rules(spark):
    assert mark_text(dt.datetime(2024, 6, 30, 23, 59, 59, 999999)) == "2024-06-30 23:59:59.999999"
    assert mark_text(dt.date(2024, 11, 30)) == "2024-11-30"
    assert mark_text(decimal.Decimal("9500.5000")) == "9500.5000"
    rows = [("a", "2024-12-01T08:30:00", "timestamp"), ("b", "", "timestamp"), ("c", None, None),
            ("d", "9.5E+3", "decimal"), ("e", "'2024-05-05'", "string"), ("f", "300", None),
            ("g", "2024-13-01", "date"), ("h", "12", "bigint"), ("i", "x", "double")]
    df = spark.createDataFrame(rows, "p string, w string, t string")
    parsed = parse_mark(F.col("w"), F.col("t"))
    got = {r.p: r for r in df.select("p", *[c.alias(n) for n, c in parsed.items()]).collect()}
    assert got["a"].status == "ok" and got["a"].mark_ts == dt.datetime(2024, 12, 1, 8, 30)
    assert got["b"].status == "missing" and got["c"].status == "missing"
    assert got["d"].mark_num == decimal.Decimal("9500")
    assert got["e"].mark_text == "'2024-05-05'"
    assert got["f"].status == "unreadable" and got["g"].status == "unreadable" and got["i"].status == "unreadable"
    assert got["h"].mark_num == 12


def test_incremental_filter_reaches_the_parquet_scan(spark, ws):
    path = ws.path("src")
    spark.createDataFrame([(i, i * 10) for i in range(20)], "id int, k int").write.parquet(path)
    plan = incremental_filter(spark.read.parquet(path), "k", F.lit(50)) \
        ._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(k), GreaterThan(k,50)]" in plan


def test_loaded_rows_plus_audited_misses_make_the_whole_feed(spark, ws):
    # Rows arrive in three waves; some late rows carry keys below the mark.
    rows = [(i, str(i), (i * 7) % 23, i // 10) for i in range(30)] + [(99, "dup", 5, 2), (99, "dup", 5, 2)]
    feed = spark.createDataFrame(rows, "id int, val string, updated_at int, arrived int")
    for wave in (0, 1, 2):
        _run(spark, ws, [r[:3] for r in rows if r[3] <= wave])
    loaded = [tuple(r) for r in ws.read("target").collect()]
    missed = [(r.id, r.val, r.updated_at) for r in never_loaded(feed, "updated_at", "arrived", [0, 1, None]).collect()]
    assert sorted(loaded + missed) == sorted(r[:3] for r in rows)
    assert missed, "the waves were built to leave late rows behind"


def test_full_refresh_with_append_warns(spark, ws):
    _run(spark, ws, [(1, "a", 1)])
    result = _run(spark, ws, [(1, "a", 1)], full_refresh=True)
    assert result.rows == 1 and any("full refresh" in w for w in result.warnings)
    assert ws.read("target").count() == 2


def test_incremental_load_needs_a_name(spark, ws):
    df = spark.createDataFrame([(1, 1)], "id int, updated_at int")
    with pytest.raises(LoadError):
        run_load(spark, "", Source("frame", frame=df, incremental_key="updated_at"),
                 Target("parquet", path=ws.path("t")), ws.state, ws.history)


def test_counting_off_reports_na_and_summary_profiles_the_batch(spark, ws):
    result = _run(spark, ws, [(1, "a", 1), (2, None, 2)], compute_counts=False, compute_summary=True, sample_rows=1)
    assert result.rows == "N/A"
    assert [r.rows for r in ws.history.frame().collect()] == ["N/A"]
    assert result.preview.count() == 1
    summary = {r.column_name: r for r in result.summary.collect()}
    assert summary["val"].null_percentage == 50.0 and summary["updated_at"].max == "2"
    assert result.timings["total_s"] >= result.timings["write_s"] > 0


def test_sample_rows_bounds(spark, ws):
    with pytest.raises(LoadError):
        _run(spark, ws, [(1, "a", 1)], sample_rows=0)
    assert not pq.target_exists(spark, ws.path("target"))


def test_quarantined_feed_rows_are_written_with_their_counts(spark, ws):
    # Made-up feed rows: a good one, one that breaks two rules, given twice, and one dated after its arrival.
    rows = [("SUB-0000000001", "2024-01-01", "2024-01-02"), ("sub-1", None, "2024-01-02"), ("sub-1", None, "2024-01-02"),
            ("SUB-0000000002", "2024-01-03", "2024-01-02")]
    feed = spark.createDataFrame(rows, "customer_id string, updated_at string, landed_at string").selectExpr(
        "customer_id", "CAST(updated_at AS timestamp_ntz) updated_at", "CAST(landed_at AS timestamp_ntz) landed_at")
    quarantine_feed(feed, ws)
    assert sorted((r.customer_id, r.reasons) for r in ws.read("quarantine").collect()) == [
        ("SUB-0000000002", ["future_change"]), ("sub-1", ["bad_key", "null_key"]), ("sub-1", ["bad_key", "null_key"])]
    assert {tuple(r) for r in ws.read("rule_counts").collect()} == {("bad_key", 2), ("null_key", 2), ("future_change", 1)}
