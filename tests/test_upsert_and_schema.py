"""Upserts, per-key ranking, schema drift handling and staged publishing."""

import pytest
from pyspark.sql import functions as F

from quayside.functions.ranking import top_per_key
from quayside.operators.merge import merge_into, parse_key_list
from quayside.operators.schema import MissingTargetError, SchemaMismatchError, plan_schema
from quayside.plans.runner import Source, Target, run_load
from quayside.sinks import parquet as pq
from quayside.sinks.parquet import PublishHooks, UnknownCodecError


def test_top_per_key_ranks_nulls_lowest_and_breaks_ties_by_other_columns(spark):
    rows = [("k", None, 1, "z"), ("k", 5, 1, "a"), ("k", 5, 1, "b"), ("k", 5, None, "c"),
            ("j", None, None, None), (None, 1, 1, "n1"), (None, 2, 0, "n2"), ("k", 5, 1, "b")]
    df = spark.createDataFrame(rows, "key string, changed int, arrived int, other string")
    got = {r.key: tuple(r) for r in top_per_key(df, ["key"], ["changed", "arrived"]).collect()}
    assert got["k"] == ("k", 5, 1, "b")
    assert got["j"] == ("j", None, None, None)
    assert got[None] == (None, 2, 0, "n2")


def test_merge_replaces_whole_rows_inserts_and_keeps_untouched(spark):
    target = spark.createDataFrame([("a", 1, "old", "seg"), ("b", 2, "keep", "seg")],
                                   "id string, v int, note string, segment string")
    batch = spark.createDataFrame([("a", 9, "new", "x"), ("c", 3, "ins", "y")], "id string, v bigint, note string, extra string")
    plan = plan_schema(batch.schema, target.schema, "upsert", "evolve")
    out = {r.id: tuple(r) for r in merge_into(target, batch, ["id"], plan.out_schema).collect()}
    assert out == {"a": ("a", 9, "new", None, "x"), "b": ("b", 2, "keep", "seg", None), "c": ("c", 3, "ins", None, "y")}
    assert [f.dataType.simpleString() for f in plan.out_schema.fields][:2] == ["string", "int"]


def test_composite_keys_match_null_safe(spark):
    target = spark.createDataFrame([("a", None, 1), ("a", 1, 2)], "k1 string, k2 int, v int")
    batch = spark.createDataFrame([("a", None, 10)], "k1 string, k2 int, v int")
    out = sorted((tuple(r) for r in merge_into(target, batch, parse_key_list("k1, k2"), target.schema).collect()),
                 key=repr)
    assert out == sorted([("a", None, 10), ("a", 1, 2)], key=repr)


def test_upsert_twice_equals_once(spark, ws):
    target_path = ws.seed_target("t", spark.createDataFrame([("a", 1, 1), ("b", 2, 2)], "id string, v int, ts int"))
    batch = spark.createDataFrame([("a", 5, 3), ("a", 6, 4), ("c", 7, 1)], "id string, v int, ts int")
    tgt = Target("parquet", path=target_path, mode="upsert", unique_key="id", schema_evolution="evolve", rank_by=["ts"])
    run_load(spark, "u", Source("frame", frame=batch), tgt, ws.state, ws.history)
    once = sorted(tuple(r) for r in pq.read_table(spark, target_path).collect())
    run_load(spark, "u", Source("frame", frame=batch), tgt, ws.state, ws.history)
    twice = sorted(tuple(r) for r in pq.read_table(spark, target_path).collect())
    assert once == twice == [("a", 6, 4), ("b", 2, 2), ("c", 7, 1)]


def test_schema_settings(spark):
    src = spark.createDataFrame([], "id int, name string, new_col string").schema
    tgt = spark.createDataFrame([], "id int, name string").schema
    with pytest.raises(SchemaMismatchError) as err:
        plan_schema(src, tgt, "append", "fail")
    assert [c.name for c in err.value.columns] == ["new_col"]
    assert plan_schema(src, tgt, "append", "evolve").out_schema.names == ["id", "name", "new_col"]
    ignored = plan_schema(src, tgt, "append", "ignore")
    assert ignored.out_schema.names == ["id", "name"] and ignored.dropped == ["new_col"]
    assert plan_schema(src, tgt, "overwrite", "fail").out_schema.names == ["id", "name", "new_col"]
    with pytest.raises(MissingTargetError):
        plan_schema(src, None, "upsert", "fail")


def test_append_matches_columns_by_name_and_keeps_target_types(spark, ws):
    path = ws.seed_target("t", spark.createDataFrame([(1, "a")], "id int, name string"))
    batch = spark.createDataFrame([("b", 2)], "name string, id bigint")
    run_load(spark, "by_name", Source("frame", frame=batch), Target("parquet", path=path, mode="append",
                                                                   schema_evolution="fail"), ws.state, ws.history)
    out = pq.read_table(spark, path)
    assert out.schema.simpleString() == "struct<id:int,name:string>"
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a"), (2, "b")]


def test_evolved_append_reads_null_for_old_rows(spark, ws):
    path = ws.seed_target("t", spark.createDataFrame([(1, "a")], "id int, name string"))
    batch = spark.createDataFrame([(2, "b", "x")], "id int, name string, extra string")
    run_load(spark, "evolve", Source("frame", frame=batch), Target("parquet", path=path, mode="append",
                                                                  schema_evolution="evolve"), ws.state, ws.history)
    out = pq.read_table(spark, path)
    assert out.columns == ["id", "name", "extra"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a", None), (2, "b", "x")]


def test_stored_schema_is_widened_on_append_and_used_for_reads(spark, ws):
    from quayside.sinks import fs
    path = ws.path("t")
    pq.write_overwrite(spark.createDataFrame([(1, "a")], "id int, name string"), path)
    assert pq.stored_schema(spark, path).names == ["id", "name"]
    pq.write_append(spark.createDataFrame([(2, "b", 7)], "id int, name string, extra bigint"), path,
                    batch_name="second")
    assert pq.stored_schema(spark, path).names == ["id", "name", "extra"]
    assert sorted(tuple(r) for r in pq.read_table(spark, path).collect()) == [(1, "a", None), (2, "b", 7)]
    # A folder written without a stored schema is read by merging file schemas.
    legacy = ws.path("legacy")
    spark.createDataFrame([(1,)], "id int").write.parquet(legacy)
    spark.createDataFrame([(2, "x")], "id int, s string").write.mode("append").parquet(legacy)
    assert not fs.exists(spark, f"{legacy}/_schema.json")
    assert sorted(pq.read_table(spark, legacy).columns) == ["id", "s"]


def test_failure_before_publish_leaves_target_and_is_recorded(spark, ws):
    path = ws.seed_target("t", spark.createDataFrame([(1,)], "id int"))

    def crash(_):
        raise RuntimeError("made-up failure between staging and publish")

    with pytest.raises(RuntimeError):
        run_load(spark, "swap", Source("frame", frame=spark.range(5).select(F.col("id").cast("int"))),
                 Target("parquet", path=path, mode="overwrite"), ws.state, ws.history,
                 hooks=PublishHooks(before_publish=crash))
    assert [r.id for r in pq.read_table(spark, path).collect()] == [1]
    assert [r.status for r in ws.history.frame().collect()] == ["FAILED"]


def test_replayed_append_batch_replaces_itself(spark, ws):
    df = spark.createDataFrame([(1,), (2,)], "id int")
    pq.write_append(df, ws.path("t"), batch_name="run|mark-1")
    pq.write_append(df, ws.path("t"), batch_name="run|mark-1")
    pq.write_append(df, ws.path("t"), batch_name="run|mark-2")
    assert pq.read_table(spark, ws.path("t")).count() == 4


def test_unknown_codec_fails_before_writing(spark, ws):
    with pytest.raises(UnknownCodecError):
        pq.write_overwrite(spark.range(1), ws.path("t"), "lz4")
    assert not pq.target_exists(spark, ws.path("t"))


def test_partitioned_upsert_moves_keys_between_partitions(spark, ws):
    parts = {"p": lambda df: F.col("ts") % 2}
    tgt = Target("parquet", path=ws.path("t"), mode="upsert", unique_key="id", schema_evolution="evolve",
                 rank_by=["ts"], partition_by=parts)
    first = spark.createDataFrame([("a", 1), ("b", 2), ("c", 4)], "id string, ts int")
    run_load(spark, "pu", Source("frame", frame=first), tgt, ws.state, ws.history)
    run_load(spark, "pu", Source("frame", frame=spark.createDataFrame([("b", 3)], "id string, ts int")), tgt,
             ws.state, ws.history)
    out = sorted(tuple(r) for r in pq.read_table(spark, ws.path("t")).collect())
    assert out == [("a", 1, 1), ("b", 3, 1), ("c", 4, 0)]


def test_newer_stored_rows_stay_where_the_target_lacks_a_column(spark):
    target = spark.createDataFrame([(1, 20, "new"), (2, 5, "old")], "id int, changed int, name string")
    batch = spark.createDataFrame([(1, 10, "older", "x"), (2, 10, "newer", "x")], "id int, changed int, name string, extra string")
    order = ["changed", "name", "extra"]
    merged = merge_into(target, batch, ["id"], target.schema, keep_higher=order, rank_by=["changed"])
    assert sorted(map(tuple, merged.collect())) == [(1, 20, "new"), (2, 10, "newer")]
    with pytest.raises(ValueError, match="changed"):
        merge_into(target.drop("changed"), batch, ["id"], target.drop("changed").schema, keep_higher=order, rank_by=["changed"])
