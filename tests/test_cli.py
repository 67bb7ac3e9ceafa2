"""The command line runs a stored definition and reports it."""

import json

from quayside.__main__ import main
from quayside.sinks import parquet as pq


def test_run_check_and_history(spark, ws, capsys):
    defs = spark.createDataFrame(
        [("orders_load", "parquet", "landing/orders", None, None, "ts", None, "parquet", "lake/orders", None,
          "append", "zstd", None, "evolve", 5, False),
         ("broken", "sqlite", None, None, None, None, None, "parquet", None, None, "merge", "lz4", None, None, 0,
          False)],
        "pipeline string, source_type string, source_path string, source_object string, source_query string, "
        "incremental_key string, lookback_window string, target_type string, target_path string, "
        "target_table string, mode string, compression string, unique_key string, schema_evolution string, "
        "sample_rows bigint, compute_summary boolean")
    defs.write.parquet(ws.path("defs"))
    spark.createDataFrame([(1, 10), (2, 20)], "id int, ts int").write.parquet(ws.path("base/landing/orders"))
    args = ["run", "--configs", ws.path("defs"), "--name", "orders_load", "--base", ws.path("base"),
            "--state", ws.path("state"), "--history", ws.path("history"), "--set", "sample_rows=2"]
    assert main(args) == 0
    out = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert out["rows"] == 2 and out["new_mark"] == "20" and out["status"] == "SUCCESS"
    assert pq.read_table(spark, ws.path("base/lake/orders")).count() == 2
    assert main(["check", "--configs", ws.path("defs")]) == 0
    assert "bad_source_type" in capsys.readouterr().out
    assert main(["history", "--history", ws.path("history")]) == 0
    assert "orders_load" in capsys.readouterr().out


def test_check_lists_every_violation(spark, ws, capsys):
    columns = ("source_type source_path source_object source_query incremental_key lookback_window target_type target_path target_table "
               "mode compression unique_key schema_evolution").split()
    values = {"source_type": "sqlite", "target_type": "parquet", "mode": "append"}
    defs = spark.range(1100).selectExpr("concat('load', id) pipeline", *(f"cast({values.get(c)!r} as string) {c}" if c in values else
                                                                          f"cast(null as string) {c}" for c in columns),
                                        "5L sample_rows", "false compute_summary")
    defs.write.parquet(ws.path("many"))
    assert main(["check", "--configs", ws.path("many")]) == 0
    printed = capsys.readouterr().out
    assert all(f"load{i} " in printed for i in range(1100))
