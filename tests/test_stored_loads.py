"""Stored load definitions are checked as they run: with the call's overrides applied."""

import pytest

from quayside.plans.runner import LoadError
from quayside.plans.stored import run_stored
from quayside.sinks import parquet as pq

DEFINITION = ("pipeline string, source_type string, source_path string, source_object string, source_query string, "
              "incremental_key string, lookback_window string, target_type string, target_path string, "
              "target_table string, mode string, compression string, unique_key string, schema_evolution string, "
              "sample_rows bigint, compute_summary boolean")


@pytest.fixture()
def load(spark, ws):
    spark.createDataFrame([(1, 10), (2, 20)], "id int, ts int").write.parquet(ws.path("landing/orders"))

    def run(overrides=None, mode="append", compression="zstd", sample_rows=5):
        defs = spark.createDataFrame([("orders", "parquet", "landing/orders", None, None, "ts", None, "parquet", "lake/orders",
                                       None, mode, compression, None, "evolve", sample_rows, False)], DEFINITION)
        return run_stored(spark, defs, "orders", ws.root, ws.state, ws.history, overrides)
    return run


@pytest.mark.parametrize("stored, override", [
    ({"sample_rows": 0}, {"sample_rows": 1}),
    ({"compression": "lz4"}, {"compression": "snappy"}),
    ({"mode": "upsert"}, {"mode": "append"}),
])
def test_an_override_mends_the_stored_option_it_replaces(spark, ws, load, stored, override):
    with pytest.raises(LoadError, match="breaks rules"):
        load(**stored)
    assert not pq.target_exists(spark, ws.path("lake/orders"))
    assert load(override, **stored).rows == 2
    assert sorted(map(tuple, pq.read_table(spark, ws.path("lake/orders")).collect())) == [(1, 10), (2, 20)]
    assert [r["status"] for r in ws.history.frame().orderBy("timestamp").collect()] == ["FAILED", "SUCCESS"]


@pytest.mark.parametrize("override", [{"sample_rows": 0}, {"sample_rows": "many"}, {"mode": "merge"}, {"compression": "lz4"}])
def test_a_bad_override_is_refused_before_anything_runs(spark, ws, load, override):
    with pytest.raises(LoadError, match="breaks rules"):
        load(override)
    assert not pq.target_exists(spark, ws.path("lake/orders"))


def test_overrides_without_a_value_leave_the_stored_options(load):
    assert load({"sample_rows": None, "mode": None, "compression": "", "full_refresh": True}).rows == 2
