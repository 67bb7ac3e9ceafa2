"""JDBC staging and merge on an in-process Derby database, and streaming loads
that survive restarts and replays."""

import traceback
import uuid

import pytest
from pyspark.sql import functions as F

from quayside.functions.marks import mark_literal
from quayside.operators.incremental import incremental_filter
from quayside.operators.schema import plan_schema
from quayside.plans.runner import Source, Target, run_load
from quayside.sinks import fs
from quayside.sinks import jdbc as jdbc_sink
from quayside.sinks import parquet as pq
from quayside.sinks.parquet import PublishHooks
from quayside.sources.jdbc import ConnectionFailedError, read_jdbc, user_tables
from quayside.streaming.loads import Trigger, stream_append, stream_level_counts, stream_upsert


def _url():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"


def test_overwrite_append_by_name_and_merge(spark):
    url = _url()
    base = spark.createDataFrame([("a", 1, None), ("b", 2, "x")], "id string, v int, note string")
    jdbc_sink.write_table(base, url, "t", "overwrite", keys=["id"])
    batch = spark.createDataFrame([("y", 3, "c", "new")], "note string, v int, id string, extra string")
    existing = jdbc_sink.table_schema(spark, url, "t")
    plan = plan_schema(batch.schema, existing, "upsert", "evolve")
    from quayside.functions.columns import align_to_schema
    jdbc_sink.write_table(align_to_schema(batch, plan.out_schema), url, "t", "append", plan)
    got = sorted(tuple(r) for r in jdbc_sink.read_table(spark, url, "t").collect())
    assert got == [("a", 1, None, None), ("b", 2, "x", None), ("c", 3, "y", "new")]
    upd = spark.createDataFrame([("a", 9, "z", None)], "id string, v int, note string, extra string")
    jdbc_sink.write_table(upd, url, "t", "upsert", plan, keys=["id"])
    got = {r.id: tuple(r) for r in jdbc_sink.read_table(spark, url, "t").collect()}
    assert got["a"] == ("a", 9, "z", None) and len(got) == 3


def test_an_append_that_died_after_its_commit_is_not_repeated(spark, ws):
    url, rows = _url(), spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, s string")
    more = rows.union(spark.createDataFrame([(3, "c"), (3, "c")], rows.schema))
    jdbc_sink.write_table(rows.limit(0), url, "t", "overwrite")

    def load(frame, name="p", hooks=None):
        return run_load(spark, name, Source("frame", frame=frame, incremental_key="k"), Target("jdbc", url=url, table="t"), ws.state, ws.history, hooks=hooks)

    def die(_):
        raise RuntimeError("died")

    for hooks in (PublishHooks(before_publish=die), PublishHooks(after_publish=die)):
        with pytest.raises(RuntimeError, match="died"):
            load(rows, hooks=hooks)
    assert load(more).rows == 2 and load(more).rows == 0  # only what came since the commit
    assert sorted(r.k for r in jdbc_sink.read_table(spark, url, "t").collect()) == [1, 2, 3, 3]
    assert load(rows, name="other").rows == 2  # each pipeline has its own marks


def test_two_streams_of_one_name_both_append_all_rows(spark, ws):
    rows = spark.range(5)
    rows.write.parquet(ws.path("in"))
    for checkpoint in ("c1", "c2"):
        stream_append(spark, "s", ws.path("in"), rows.schema, ws.path("t"), ws.path(checkpoint))
    assert pq.read_table(spark, ws.path("t")).count() == 10


def _floats(spark, url):
    return {r.id: str(r.f) for r in jdbc_sink.read_table(spark, url, "f").collect()}


def test_special_floats_come_back_from_a_database_without_them(spark):
    url, schema = _url(), "id bigint, f double"
    values = {1: "nan", 2: "inf", 3: "-inf", 4: "-0.0", 5: "0.0", 6: "1.5", 7: "None"}
    rows = spark.createDataFrame([(k, None if v == "None" else float(v)) for k, v in values.items()], schema)
    jdbc_sink.write_table(rows, url, "f", "overwrite", keys=["id"])
    assert _floats(spark, url) == values
    assert jdbc_sink.table_schema(spark, url, "f").names == ["id", "f"]
    # A plain number replaces a special one, and the other way round.
    changes = spark.createDataFrame([(1, 2.5)], schema)
    jdbc_sink.write_table(changes, url, "f", "upsert", keys=["id"])
    jdbc_sink.write_table(spark.createDataFrame([(6, float("nan")), (8, 3.0)], schema), url, "f", "upsert", keys=["id"])
    assert _floats(spark, url) == values | {1: "2.5", 6: "nan", 8: "3.0"}


def test_first_special_float_of_a_table_adds_its_column(spark):
    url, schema = _url(), "id bigint, f double"
    jdbc_sink.write_table(spark.createDataFrame([(1, 1.0)], schema), url, "f", "overwrite")
    jdbc_sink.write_table(spark.createDataFrame([(2, float("inf"))], schema), url, "f", "append")
    assert _floats(spark, url) == {1: "1.0", 2: "inf"}


def _guarded_database(spark, user, password):
    """A database that only lets in the given user."""
    url = _url()
    conn = spark._jvm.java.sql.DriverManager.getConnection(url, user, password)
    conn.createStatement().execute(f"CALL SYSCS_UTIL.SYSCS_CREATE_USER('{user}', '{password}')")
    conn.close()
    with pytest.raises(Exception):  # how this database reports that it has closed
        spark._jvm.java.sql.DriverManager.getConnection(url.replace("create=true", "shutdown=true"), user, password)
    return url


def test_refused_login_changes_nothing_and_hides_the_password(spark, ws, caplog):
    # User and passwords are made up for the test.
    login, other = {"user": "loader", "password": "right-horse"}, "wrong-horse"
    url = _guarded_database(spark, **login)
    rows = spark.createDataFrame([(1, 10), (2, 20), (3, None)], "k bigint, v bigint")
    jdbc_sink.write_table(rows, url, "t", "overwrite", **login)
    target = Target("parquet", path=ws.path("t"), mode="append", schema_evolution="evolve")

    def load(**login):
        options = {"partition_column": "k", "num_partitions": 2, **login}
        return run_load(spark, "guarded", Source("jdbc", url=url, table="t", incremental_key="v", options=options), target, ws.state, ws.history)

    assert load(**login).rows == 3
    jdbc_sink.write_table(spark.createDataFrame([(4, 30)], rows.schema), url, "t", "append", **login)
    with pytest.raises(ConnectionFailedError, match="refused the login of loader") as refused:
        load(user="loader", password=other)
    assert "horse" not in "".join(traceback.format_exception(refused.value)) + caplog.text + str(ws.history.frame().collect())
    assert ws.read("t").count() == 3 and ws.state.read("guarded").text == "20"
    assert load(**login).rows == 1 and load(**login).rows == 0
    with pytest.raises(ConnectionFailedError):  # not taken for a missing table
        jdbc_sink.table_schema(spark, url, "t", "loader", other)


def test_mark_is_applied_inside_the_database(spark):
    url = _url()
    rows = spark.sql("SELECT id AS k, TIMESTAMP_NTZ'2024-01-01 00:00:00.5' + make_dt_interval(id) AS at FROM range(10)")
    jdbc_sink.write_table(rows, url, "t", "overwrite")
    later = incremental_filter(read_jdbc(spark, url, "t", partition_column="k", num_partitions=3), "at", mark_literal("2024-01-07 00:00:00.5", "timestamp", rows.schema["at"].dataType))
    plan = later._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [*IsNotNull(at), *GreaterThan(at" in plan
    assert sorted(r.k for r in later.collect()) == [7, 8, 9]


def test_parallel_range_read_keeps_rows_outside_bounds(spark):
    url = _url()
    df = spark.createDataFrame([(i, f"r{i}") for i in [-5, 0, 1, 2, 3, 50, 1000]] + [(None, "null")],
                               "id bigint, s string")
    jdbc_sink.write_table(df, url, "r", "overwrite")
    back = read_jdbc(spark, url, table="r", partition_column="id", num_partitions=3, lower_bound=0, upper_bound=10)
    assert back.rdd.getNumPartitions() == 3
    assert sorted(r.s for r in back.collect()) == sorted(r.s for r in df.collect())


def test_user_tables_skip_system_schemas_exactly(spark):
    rows = [("c", "information_schema", "t", "VIEW"), ("c", "Information_Schema", "t", "VIEW"),
            ("c", "pg_catalog", "p", "BASE TABLE"), ("c", "public", "b", "BASE TABLE"),
            ("d", "public", "b", "BASE TABLE"), ("c", "public", "my table", "VIEW")]
    df = spark.createDataFrame(rows, "table_catalog string, table_schema string, table_name string, table_type string")
    got = sorted(tuple(r) for r in user_tables(df).collect())
    assert got == [(1, "Information_Schema.t"), (2, "public.b"), (3, "public.b"), (4, "public.my table")]


def test_jdbc_append_reports_count_and_mark_of_the_whole_batch(spark, ws):
    from quayside.plans.runner import Source, Target, run_load
    url = _url()
    jdbc_sink.write_table(spark.createDataFrame([("a", 1, 0.5)], "id string, ts int, f double"), url, "t", "overwrite")
    batch = spark.createDataFrame([(f"k{i}", i, float(i)) for i in range(50)], "id string, ts int, f double") \
        .repartition(5)
    result = run_load(spark, "j", Source("frame", frame=batch, incremental_key="ts"),
                      Target("jdbc", url=url, table="t", mode="append", schema_evolution="fail"), ws.state, ws.history)
    assert result.rows == 50 and result.new_mark == 49
    assert ws.state.read("j").text == "49"
    assert jdbc_sink.read_table(spark, url, "t").count() == 51


def test_list_tables_of_a_database(spark):
    from quayside.sources.jdbc import list_tables
    url = _url()
    jdbc_sink.write_table(spark.createDataFrame([(1,)], "id int"), url, "zeta", "overwrite")
    jdbc_sink.write_table(spark.createDataFrame([(1,)], "id int"), url, "alpha", "overwrite")
    got = [tuple(r) for r in list_tables(spark, url).orderBy("position").collect()]
    assert got == [(1, "APP.alpha"), (2, "APP.zeta")]


def _land(spark, df, ws, parts):
    staged = ws.path("arrivals")
    df.repartition(parts).write.parquet(staged)
    names = [n for n in fs.list_names(spark, staged) if n.endswith(".parquet")]
    fs.mkdirs(spark, ws.path("landing"))
    return staged, names


def _move(spark, ws, staged, names):
    for n in names:
        fs.rename(spark, f"{staged}/{n}", f"{ws.path('landing')}/{n}")


def test_stream_append_is_exactly_once_across_restart_and_replay(spark, ws):
    df = spark.createDataFrame([(i % 7, i) for i in range(40)] + [(1, 1)], "k int, v int")
    staged, names = _land(spark, df, ws, 4)
    trigger = Trigger(max_files_per_trigger=1)
    _move(spark, ws, staged, names[:2])
    stream_append(spark, "s", ws.path("landing"), df.schema, ws.path("t"), ws.path("ck"), trigger=trigger)
    commits = [n for n in fs.list_names(spark, ws.path("ck/commits")) if n.isdigit()]
    fs.delete(spark, ws.path(f"ck/commits/{max(commits, key=int)}"))
    _move(spark, ws, staged, names[2:])
    stream_append(spark, "s", ws.path("landing"), df.schema, ws.path("t"), ws.path("ck"), trigger=trigger)
    assert sorted(tuple(r) for r in pq.read_table(spark, ws.path("t")).collect()) == sorted(tuple(r) for r in df.collect())


def test_scheduled_stream_keeps_running_until_stopped(spark, ws):
    df = spark.createDataFrame([(i, i) for i in range(12)], "k int, v int")
    staged, names = _land(spark, df, ws, 3)
    _move(spark, ws, staged, names)
    query = stream_append(spark, "sched", ws.path("landing"), df.schema, ws.path("t"), ws.path("ck"),
                          trigger=Trigger(available_now=False, interval="1 second"))
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert pq.read_table(spark, ws.path("t")).count() == 12


def test_stream_upsert_does_not_depend_on_batching(spark, ws):
    df = spark.createDataFrame([(i % 5, i % 11, i) for i in range(60)], "k int, ts int, v int")
    staged, names = _land(spark, df, ws, 5)
    for chunk in (names[:1], names[1:]):
        _move(spark, ws, staged, chunk)
        stream_upsert(spark, "u", ws.path("landing"), df.schema, ws.path("t"), ws.path("ck"), ["k"], ["ts"],
                      trigger=Trigger(max_files_per_trigger=2))
    want = {r.k: (r.k, r.ts, r.v) for r in df.groupBy("k").agg(F.max(F.struct("ts", "v")).alias("m"))
            .select("k", "m.ts", "m.v").collect()}
    got = {r.k: tuple(r) for r in pq.read_table(spark, ws.path("t")).select("k", "ts", "v").collect()}
    assert got == want


def test_newest_rows_survive_merges_and_replays_and_write_only_their_batch(spark, ws, monkeypatch):
    monkeypatch.setattr(pq, "MERGE_LOADS", 4)
    path, newest = ws.seed_target("t", spark.createDataFrame([(0, 9, "plain"), (7, 1, "plain")], "k int, ts int, v string")), {0: (9, "plain"), 7: (1, "plain")}
    for load in range(11):
        rows = [(k, (k * 7 + load * 5) % 11, f"{load}") for k in range(load % 3, 6)]
        for k, ts, v in rows:
            newest[k] = max(newest.get(k, (ts, v)), (ts, v))
        before = set(pq.read_manifest(spark, path).folders)
        for _ in range(2 if load == 5 else 1):
            pq.write_newest(spark.createDataFrame(rows, "k int, ts int, v string"), path, ["k"], ["ts"])
        folders = pq.read_manifest(spark, path).folders
        assert len(folders) < 4 and (not load or before < set(folders) or len(folders) <= len(before))
        assert {r.k: (r.ts, r.v) for r in pq.read_table(spark, path).collect()} == newest
    more = spark.createDataFrame([(0, 99, "late", 1)], "k int, ts int, v string, extra int")
    pq.write_newest(more, path, ["k"], ["ts"])
    assert {(r.k, r.extra) for r in pq.read_table(spark, path).collect()} == {(k, 1 if k == 0 else None) for k in newest}


def test_stream_level_counts_resume(spark, ws):
    lines = ["a ERROR b", "WARNING", "INFO x", "plain", "   ", "ERROR WARNING"] * 5
    df = spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string")
    staged, names = _land(spark, df, ws, 3)
    for chunk in (names[:1], names[1:]):
        _move(spark, ws, staged, chunk)
        stream_level_counts(spark, ws.path("landing"), df.schema, ws.path("r"), ws.path("ck"))
    got = {r.severity: r.lines for r in pq.read_table(spark, ws.path("r")).collect()}
    assert got == {"ERROR": 10, "WARNING": 5, "INFO": 5, "OTHER": 5}


def test_warehouse_load_fails_before_touching_the_target(spark, ws):
    from quayside.plans.runner import Source, Target, run_load
    from quayside.sources.jdbc import MissingCredentialsError
    path = ws.seed_target("t", spark.createDataFrame([(1,)], "id int"))
    with pytest.raises(MissingCredentialsError):
        run_load(spark, "warehouse_dump", Source("jdbc", url="jdbc:snowflake://acct.example.invalid/", table="db.s.t"),
                 Target("parquet", path=path, mode="overwrite"), ws.state, ws.history)
    assert [r.id for r in pq.read_table(spark, path).collect()] == [1]
    assert [r.status for r in ws.history.frame().collect()] == ["FAILED"]


def test_hash_bucketed_upsert_rewrites_only_touched_buckets(spark, ws):
    from quayside.plans.runner import Source, Target, key_buckets, run_load
    tgt = Target("parquet", path=ws.path("t"), mode="upsert", unique_key="id", schema_evolution="evolve",
                 rank_by=["ts"], partition_by=key_buckets(["id"], 8))
    first = spark.createDataFrame([(f"k{i}", 1) for i in range(40)], "id string, ts int")
    run_load(spark, "b", Source("frame", frame=first), tgt, ws.state, ws.history)
    before = set(fs.list_names(spark, ws.path("t")))
    run_load(spark, "b", Source("frame", frame=spark.createDataFrame([("k3", 2)], "id string, ts int")), tgt,
             ws.state, ws.history)
    out = {r.id: r.ts for r in pq.read_table(spark, ws.path("t")).collect()}
    assert len(out) == 40 and out["k3"] == 2
    assert set(fs.list_names(spark, ws.path("t"))) == before
