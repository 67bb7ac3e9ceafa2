"""Sides that grow with the data are never sent to the executors by way of Spark's driver, small as they are here."""

import corpus_pipeline
from quayside.llm import near_duplicates
from quayside.llm.tables import join_spread

WORDS = " ".join(map(str, range(40)))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_groups_and_values_are_shuffled(spark):
    docs = spark.createDataFrame([(1, WORDS), (2, WORDS), (3, f"{WORDS} end"), (4, "other words stand here")], "doc_id long, text string")
    groups = near_duplicates.group_documents(docs)
    assert "BroadcastExchange" not in _plan(groups)
    assert {row["doc_id"]: row["component_id"] for row in groups.collect()} == {1: 1, 2: 1, 3: 1, 4: 4}
    rows, values = spark.range(5).selectExpr("id AS k", "id AS by"), spark.range(5).selectExpr("id AS k", "id * 2 AS v")
    assert "BroadcastExchange" not in _plan(join_spread(rows, values, "k", "by"))


def test_dropping_near_duplicates_shuffles_their_ids(spark):
    docs = spark.createDataFrame([(1, WORDS), (2, WORDS), (None, WORDS)], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert "BroadcastExchange" not in _plan(kept)
    assert {row["doc_id"] for row in kept.collect()} == {1, None}
