"""Stable shards by jump consistent hashing, with DataFrame functions only.

A key's shard follows from the key and the number of shards alone; no table of
ranges or ring is kept.  A pseudo-random sequence seeded by the key says at
which shard counts the key moves, and always to the newest shard: going from n
to n + 1 shards moves about one row in n + 1, into the added shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.tables import free_name, materialize, read_table

SHARDS = 8
# Jumps evaluated for every key; the few keys that need more go on from there.
FIRST_JUMPS = 64


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards - 1``, of each key; a null key has a shard as well."""

    def next_jump(shard: Column, step: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, step), 33) + 1
        return F.floor((shard + 1) * F.lit(float(1 << 31)) / draw).cast("long")

    def jump(state: Column, step: Column) -> Column:
        moved = F.struct(state["next"].alias("shard"), next_jump(state["next"], step).alias("next"))
        return F.when(state["next"] < shards, moved).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("shard"), next_jump(F.lit(0), F.lit(0)).alias("next"))
    state = F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, FIRST_JUMPS))), start, jump)
    if shards > FIRST_JUMPS:  # each jump moves up by one shard at least
        rest = F.aggregate(F.sequence(F.lit(FIRST_JUMPS + 1), F.lit(shards)), state, jump)
        state = F.when(state["next"] < shards, rest).otherwise(state)
    return state["shard"].cast("int")


def number_slots(sharded: DataFrame) -> DataFrame:
    """``sharded`` plus ``slot``: 0, 1, 2 ... within each ``shard``, in input order.

    Rows are counted per shard and input partition first, so no task orders a
    whole shard.  The input is written once, so that both passes see one order.
    """
    part, row, rows, start, within = (free_name(sharded, name) for name in ("_part", "_row", "_rows", "_start", "_within"))
    placed = materialize(sharded.withColumn(part, F.spark_partition_id()).withColumn(row, F.monotonically_increasing_id()), "shards")
    piece = ["shard", part]
    before = Window.partitionBy("shard").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(*piece).agg(F.count(F.lit(1)).alias(rows)).select(
        *piece, F.coalesce(F.sum(rows).over(before), F.lit(0)).alias(start))
    return (placed.withColumn(within, F.row_number().over(Window.partitionBy(*piece).orderBy(row))).join(starts, piece)
            .withColumn("slot", F.col(start) + F.col(within) - 1).drop(part, row, within, start))


def write_shards(df: DataFrame, path: str, key_col: str, shards: int = SHARDS) -> None:
    """Write ``df`` as Parquet folders ``shard=0`` and so on; large shards take several files."""
    sharded = df.withColumn("shard", jump_shard(F.col(key_col), shards))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def shard_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard, its slot there and its shard if one more is added.

    ``size`` is the text's UTF-8 bytes plus 1; a null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), jump_shard(F.col("doc_id"), SHARDS).alias("shard"),
        jump_shard(F.col("doc_id"), SHARDS + 1).alias("grown_shard"))
    return number_slots(docs).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
