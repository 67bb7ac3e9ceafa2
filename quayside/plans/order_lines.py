"""A wide table of order lines, each with its order, customer, part and supplier.

Orders can arrive after their lines.  Such lines stay in the table and wait in a
partition of their own, so completing them reads and rewrites them alone,
however large the rest of the table has grown.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quayside.sinks import parquet as pq
from quayside.state.history import RunHistory, recorded

WAITING = "waiting"
FROM_ORDER = ["o_custkey", "o_orderstatus", "o_orderdate", "c_name", "c_mktsegment", "customer_nation"]


def _nations(tables: Mapping[str, DataFrame], name: str) -> DataFrame:
    return tables["nation"].select(F.col("n_nationkey").alias("nation"), F.col("n_name").alias(name))


def add_order(lines: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """``lines`` plus what their order and its customer bring, and ``waiting``: 1 where no order is known."""
    nations = _nations(tables, "customer_nation")
    customers = tables["customer"].join(nations, F.col("c_nationkey") == F.col("nation"), "left")
    orders = tables["orders"].join(customers, F.col("o_custkey") == F.col("c_custkey"), "left").select("o_orderkey", *FROM_ORDER)
    return (lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey"), "left")
            .withColumn(WAITING, F.col("o_orderkey").isNull().cast("int")).drop("o_orderkey"))


def add_part_and_supplier(lines: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    nations = _nations(tables, "supplier_nation")
    suppliers = tables["supplier"].join(nations, F.col("s_nationkey") == F.col("nation"), "left").select("s_suppkey", "s_name", "supplier_nation")
    return (lines.join(tables["part"].select("p_partkey", "p_name", "p_brand"), F.col("l_partkey") == F.col("p_partkey"), "left")
            .join(suppliers, F.col("l_suppkey") == F.col("s_suppkey"), "left").drop("p_partkey", "s_suppkey"))


def _counted(rows: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    seen = Observation(name)
    return rows.observe(seen, F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(WAITING), F.lit(0)).alias(WAITING)), seen


def load_lines(spark: SparkSession, name: str, lines: DataFrame, tables: Mapping[str, DataFrame], path: str, history: RunHistory | None = None) -> int:
    """Append lines, complete or not; how many of them wait for their order.

    ``tables`` holds ``orders``, ``customer``, ``part``, ``supplier`` and ``nation``.
    """
    with recorded(history, name) as run:
        wide, seen = _counted(add_order(add_part_and_supplier(lines, tables), tables), "added-lines")
        pq.write_append(wide, path, partition_by=[WAITING])
        run.rows = int(seen.get["rows"])
    return int(seen.get[WAITING])


def complete_lines(spark: SparkSession, name: str, tables: Mapping[str, DataFrame], path: str, history: RunHistory | None = None) -> int:
    """Complete the waiting lines whose order has arrived; how many still wait.  Without such lines nothing is written."""
    with recorded(history, name) as run:
        waiting = pq.read_table(spark, path).where(F.col(WAITING) == 1).drop(WAITING, *FROM_ORDER)
        if waiting.join(tables["orders"], F.col("l_orderkey") == F.col("o_orderkey"), "left_semi").isEmpty():
            return waiting.count()
        wide, seen = _counted(add_order(waiting, tables), "completed-lines")
        pq.write_partitions(wide, path, [WAITING], [(1,)])
        run.rows = int(seen.get["rows"]) - int(seen.get[WAITING])
    return int(seen.get[WAITING])
