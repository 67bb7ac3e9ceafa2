"""Backups of a target with its mark: restored together or not at all."""

import pytest
from pyspark.sql import functions as F

from quayside.plans import backups
from quayside.plans.runner import Source, Target, run_load
from quayside.plans.workspace import Workspace
from quayside.sinks.parquet import PublishHooks

NAME = "numbers"


def _load(spark, ws, upto, hooks=None):
    rows = spark.range(upto).select("id", (F.col("id") % 2).alias("part"))
    target = Target("parquet", path=ws.path("t"), mode="append", schema_evolution="evolve", partition_by={"odd": lambda df: df["part"].cast("string")})
    return run_load(spark, NAME, Source("frame", frame=rows, incremental_key="id"), target, ws.state, ws.history, hooks=hooks)


def _ids(ws):
    return sorted(r.id for r in ws.read("t").collect())


def _fail(_):
    raise RuntimeError("made up for the test")


def test_restored_target_resumes_where_its_backup_stood(spark, ws):
    _load(spark, ws, 5)
    _load(spark, ws, 5)  # a load without rows
    assert backups.back_up(spark, ws.path("t"), NAME, ws.state, ws.path("b"), "2024-01-01", ws.history) == 5
    _load(spark, ws, 8)
    backups.back_up(spark, ws.path("t"), NAME, ws.state, ws.path("b"), "2024-01-02", ws.history)
    for place in (ws, Workspace.fresh(spark, "restored")):  # over the target as it is, and after a total loss
        assert backups.restore(spark, ws.path("b"), "2024-01-01", place.path("t"), NAME, place.state, place.history) == 5
        assert _ids(place) == list(range(5)) and place.state.read(NAME).text == "4"
        assert _load(spark, place, 9).rows == 4 and _ids(place) == list(range(9))
    assert backups.complete_backups(spark, ws.path("b")) == ["2024-01-01", "2024-01-02"]
    assert {r.pipeline for r in ws.history.frame().collect()} == {NAME, f"{NAME}:backup", f"{NAME}:restore"}


def test_backup_between_publish_and_mark_repeats_no_row(spark, ws):
    _load(spark, ws, 3)
    with pytest.raises(RuntimeError):
        _load(spark, ws, 6, PublishHooks(after_publish=_fail))
    backups.back_up(spark, ws.path("t"), NAME, ws.state, ws.path("b"), "d")
    lost = Workspace.fresh(spark, "restored")
    backups.restore(spark, ws.path("b"), "d", lost.path("t"), NAME, lost.state)
    _load(spark, lost, 7)
    assert _ids(lost) == list(range(7))


def test_backup_cut_short_is_never_restored(spark, ws, monkeypatch):
    _load(spark, ws, 3)
    with monkeypatch.context() as patch:
        patch.setattr(backups.pq, "publish", lambda *args: _fail(args))
        with pytest.raises(RuntimeError):
            backups.back_up(spark, ws.path("t"), NAME, ws.state, ws.path("b"), "d", ws.history)
    with pytest.raises(backups.BackupError, match="no complete backup"):
        backups.restore(spark, ws.path("b"), "d", ws.path("t"), NAME, ws.state)
    assert _ids(ws) == [0, 1, 2] and ws.state.read(NAME).text == "2"


def test_restore_that_dies_halfway_stops_loads_until_it_is_repeated(spark, ws, monkeypatch):
    _load(spark, ws, 3)
    backups.back_up(spark, ws.path("t"), NAME, ws.state, ws.path("b"), "d")
    with monkeypatch.context() as patch:
        patch.setattr(backups.pq, "publish", lambda *args: _fail(args))
        with pytest.raises(RuntimeError):
            backups.restore(spark, ws.path("b"), "d", ws.path("t"), NAME, ws.state)
    with pytest.raises(Exception, match="cannot be read"):
        _load(spark, ws, 5)
    backups.restore(spark, ws.path("b"), "d", ws.path("t"), NAME, ws.state)
    _load(spark, ws, 5)
    assert _ids(ws) == list(range(5))
