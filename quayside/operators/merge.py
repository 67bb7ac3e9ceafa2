"""Upsert: replace rows by key, insert new keys, keep the rest.

The merge is one full outer join of the target with the batch reduced to one
row per key.  Both sides then hold each key at most once, so the join has no
skew even when one key owns a large share of the feed.  Keys match NULL-safe.
A key present in the batch takes the batch row whole (columns the batch lacks
become NULL); other keys keep their target row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.functions.ranking import null_safe_keys, top_per_key

_IN_BATCH = "__in_batch"


def parse_key_list(unique_key: str | list[str] | None) -> list[str]:
    """``"a, b"`` -> ``["a", "b"]``; an upsert needs at least one key."""
    if unique_key is None:
        return []
    keys = unique_key if isinstance(unique_key, list) else unique_key.split(",")
    return [k.strip() for k in keys if k.strip()]


def merge_into(target: DataFrame | None, batch_top: DataFrame, keys: list[str],
               out_schema: StructType, keep_higher: list[str] | None = None,
               rank_by: list[str] | None = None) -> DataFrame:
    """The target after upserting ``batch_top`` (already one row per key).

    With ``keep_higher`` (a ranking column order), a stored row that was
    loaded from the same source - the last column of ``rank_by`` is set - and
    ranks above the batch row is kept; rows loaded from elsewhere are replaced.
    Re-reading an overlapping window of the source therefore never lets an
    older row displace a newer one.  Rows are compared on the ranking columns
    that both sides have; those of ``rank_by``, by default the first one, must
    be stored.
    """
    rank_by = rank_by or (keep_higher or [])[:1]
    if lost := [c for c in rank_by if c not in out_schema.names]:
        raise ValueError(f"cannot keep higher-ranked rows: the target does not store {', '.join(lost)}")
    if target is None:
        cols = [(F.col(f"`{f.name}`").cast(f.dataType) if f.name in batch_top.columns
                 else F.lit(None).cast(f.dataType)).alias(f.name) for f in out_schema.fields]
        return batch_top.select(*cols)
    b = batch_top.select(*[F.col(f"`{c}`") for c in batch_top.columns], F.lit(True).alias(_IN_BATCH)).alias("__b")
    if "__jk0" in batch_top.columns:
        # The batch was grouped on NULL-safe stand-in keys: join on the same
        # expressions so that side is already partitioned for the join.
        surrogate = null_safe_keys(target, keys)
        t = target.select("*", *[expr.alias(name) for name, expr in surrogate]).alias("__t")
        cond = reduce(lambda acc, c: acc & c,
                      [F.col(f"__t.{name}") == F.col(f"__b.{name}") for name, _ in surrogate])
    else:
        t = target.alias("__t")
        cond = reduce(lambda acc, k: acc & F.col(f"__t.`{k}`").eqNullSafe(F.col(f"__b.`{k}`")),
                      keys[1:], F.col(f"__t.`{keys[0]}`").eqNullSafe(F.col(f"__b.`{keys[0]}`")))
    joined = t.join(b, cond, "full_outer")
    in_batch = F.col(f"__b.{_IN_BATCH}").isNotNull()
    # Where the target gets its marker only now, all stored rows are from elsewhere.
    if keep_higher and rank_by[-1] in target.columns:
        keep_higher = [c for c in keep_higher if c in target.columns]
        t_rank = F.struct(*[F.col(f"__t.`{c}`").cast(batch_top.schema[c].dataType).alias(c) for c in keep_higher])
        b_rank = F.struct(*[F.col(f"__b.`{c}`").alias(c) for c in keep_higher])
        stored_wins = F.col(f"__t.`{rank_by[-1]}`").isNotNull() & (t_rank > b_rank)
        in_batch = in_batch & ~F.coalesce(stored_wins, F.lit(False))
    cols = []
    for f in out_schema.fields:
        from_batch = (F.col(f"__b.`{f.name}`").cast(f.dataType) if f.name in batch_top.columns
                      else F.lit(None).cast(f.dataType))
        from_target = (F.col(f"__t.`{f.name}`").cast(f.dataType) if f.name in target.columns
                       else F.lit(None).cast(f.dataType))
        cols.append(F.when(in_batch, from_batch).otherwise(from_target).alias(f.name))
    return joined.select(*cols)


def upsert(target: DataFrame | None, batch: DataFrame, keys: list[str], rank_by: list[str],
           out_schema: StructType | None = None) -> DataFrame:
    """Reduce ``batch`` to its top-ranked row per key, then merge it into ``target``."""
    top = top_per_key(batch, keys, rank_by)
    return merge_into(target, top, keys, out_schema or (target.schema if target is not None else batch.schema))
