"""Properties of loads over small generated feeds (rows with NULL and repeated
keys included): upserting a batch twice equals once, and successive
incremental appends plus the rows they skip make the whole feed."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quayside.operators.incremental import never_loaded
from quayside.operators.schema import SchemaMismatchError
from quayside.plans.runner import RunOptions, Source, Target, run_load
from quayside.plans.workspace import Workspace
from quayside.sinks import parquet as pq

ROW = st.tuples(st.sampled_from(["a", "b", "c", None]), st.one_of(st.none(), st.integers(0, 9)),
                st.integers(0, 3), st.sampled_from(["x", "y", None]))
FEEDS = st.lists(ROW, min_size=1, max_size=25)
SCHEMA = "k string, ts int, arrived int, v string"
SLOW = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(FEEDS)
def test_upsert_twice_equals_once(spark, rows):
    ws = Workspace.fresh(spark, "prop-upsert")
    batch = spark.createDataFrame(rows, SCHEMA)
    target = Target("parquet", path=ws.path("t"), mode="upsert", unique_key="k", schema_evolution="evolve",
                    rank_by=["ts", "arrived"])
    run_load(spark, "p", Source("frame", frame=batch), target, ws.state, ws.history)
    once = sorted(map(repr, pq.read_table(spark, ws.path("t")).collect()))
    run_load(spark, "p", Source("frame", frame=batch), target, ws.state, ws.history)
    twice = sorted(map(repr, pq.read_table(spark, ws.path("t")).collect()))
    assert once == twice
    assert len(once) == len({r[0] for r in rows})


@SLOW
@given(FEEDS)
def test_incremental_runs_plus_skipped_rows_make_the_feed(spark, rows):
    ws = Workspace.fresh(spark, "prop-incremental")
    feed = spark.createDataFrame(rows, SCHEMA)
    target = Target("parquet", path=ws.path("t"), mode="append", schema_evolution="evolve")
    for wave in range(4):
        snapshot = feed.where(f"arrived <= {wave}")
        run_load(spark, "p", Source("frame", frame=snapshot, incremental_key="ts"), target, ws.state, ws.history)
    loaded = [tuple(r) for r in pq.read_table(spark, ws.path("t")).collect()] \
        if pq.target_exists(spark, ws.path("t")) else []
    skipped = [tuple(r)[:4] for r in never_loaded(feed, "ts", "arrived", [0, 1, 2, None]).collect()]
    assert sorted(loaded + skipped, key=repr) == sorted(rows, key=repr)


def test_call_time_override_beats_target_setting(spark, ws):
    path = ws.seed_target("t", spark.createDataFrame([(1,)], "id int"))
    batch = spark.createDataFrame([(2, "new")], "id int, extra string")
    target = Target("parquet", path=path, mode="append", schema_evolution="evolve")
    with pytest.raises(SchemaMismatchError):
        run_load(spark, "o", Source("frame", frame=batch), target, ws.state, ws.history,
                 RunOptions(schema_evolution="fail"))
    run_load(spark, "o", Source("frame", frame=batch), target, ws.state, ws.history)
    assert pq.read_table(spark, path).columns == ["id", "extra"]
