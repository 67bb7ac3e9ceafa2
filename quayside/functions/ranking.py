"""Pick one row per key by a total ranking, without sorting whole groups.

A key's winner is the row with the greatest ranking struct: the ranking
columns first (for a change feed: change time, then arrival time), then every
remaining column in order as the tie-break.  Spark orders structs field by
field with NULL lowest, which is exactly "highest first, NULL lowest".

``max(struct)`` is a hash aggregate with a partial (map-side) step, so a hot
key holding a third of all rows is reduced to one row per task before the
shuffle; a ``row_number`` window would instead sort the whole hot group in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WIN = "__winner"


def rank_columns(df: DataFrame, keys: list[str], rank_by: list[str]) -> list[str]:
    """Ranking order: ``rank_by`` first, then all other non-key columns in order."""
    rest = [c for c in df.columns if c not in keys and c not in rank_by]
    return list(rank_by) + rest


def top_per_key(df: DataFrame, keys: list[str], rank_by: list[str],
                join_keys: bool = False) -> DataFrame:
    """One row per distinct key (NULL keys grouped together), the top-ranked one.

    Output columns are the input's, in the input's order.  With ``join_keys``
    the NULL-safe join keys of ``null_safe_keys`` are grouped on and kept, so a
    following join on them needs no second shuffle of this side.
    """
    order = rank_columns(df, keys, rank_by)
    ranked = F.struct(*[F.col(f"`{c}`") for c in order])
    if not join_keys:
        grouped = df.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(F.max(ranked).alias(_WIN))
        return grouped.select(*[F.col(f"`{k}`") for k in keys],
                              *[F.col(f"{_WIN}.`{c}`").alias(c) for c in order]).select(*df.columns)
    surrogate = null_safe_keys(df, keys)
    grouped = df.groupBy(*[expr.alias(name) for name, expr in surrogate]).agg(
        F.max(F.struct(*[F.col(f"`{k}`") for k in keys])).alias("__keys"), F.max(ranked).alias(_WIN))
    return grouped.select(*[F.col(f"__keys.`{k}`").alias(k) for k in keys],
                          *[F.col(f"{_WIN}.`{c}`").alias(c) for c in order],
                          *[F.col(name) for name, _ in surrogate]).select(*df.columns, *[n for n, _ in surrogate])


def _default(dtype):
    from pyspark.sql.types import (BinaryType, BooleanType, DateType, NumericType, StringType,
                                   TimestampNTZType, TimestampType)
    if isinstance(dtype, StringType):
        return F.lit("")
    if isinstance(dtype, NumericType):
        return F.lit(0).cast(dtype)
    if isinstance(dtype, BooleanType):
        return F.lit(False)
    if isinstance(dtype, (DateType, TimestampType, TimestampNTZType)):
        return F.lit(0).cast("timestamp").cast(dtype)
    if isinstance(dtype, BinaryType):
        return F.lit(b"")
    return None


def null_safe_keys(df: DataFrame, keys: list[str], prefix: str = "") -> list[tuple[str, F.Column]]:
    """Plain-equality stand-ins for NULL-safe key matching: per key, the value
    with NULL replaced by a default, and whether it was NULL."""
    out = []
    for i, k in enumerate(keys):
        col = F.col(f"`{prefix}{k}`") if not prefix else F.col(f"{prefix}`{k}`")
        default = _default(df.schema[k].dataType)
        out.append((f"__jk{i}", F.coalesce(col, default) if default is not None else col))
        out.append((f"__jn{i}", col.isNull()))
    return out
