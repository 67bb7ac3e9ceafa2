"""Incremental selection by high-water mark.

The batch of a run is every row whose key is strictly greater than the stored
mark (minus an optional look-back window).  Rows equal to the mark and rows
with a NULL key are skipped once a mark exists; with no mark every row is kept.
The mark literal is cast to the key's type, so the predicate is pushed into
the Parquet scan.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from quayside.functions.marks import value_literal

_LOOKBACK = re.compile(r"^\s*(\d+)\s*(microsecond|millisecond|second|minute|hour|day|week)s?\s*$", re.I)


def lookback_interval(text: str) -> Column:
    """An interval literal for a look-back window such as ``2 days``."""
    m = _LOOKBACK.match(text or "")
    if not m:
        raise ValueError(f"unreadable lookback window {text!r}")
    amount, unit = int(m.group(1)), m.group(2).lower()
    return F.expr(f"INTERVAL {amount} {unit.upper()}S" if unit != "week" else f"INTERVAL {amount * 7} DAYS")


def lower_bound(mark: Column, key_type, lookback: str | None) -> Column:
    """The exclusive lower bound of a batch: the mark, moved back by the window."""
    if not lookback:
        return mark
    if isinstance(key_type, (TimestampNTZType, TimestampType)):
        return mark - lookback_interval(lookback)
    if isinstance(key_type, DateType):
        return F.date_sub(mark, int(_LOOKBACK.match(lookback).group(1)))
    raise ValueError("a lookback window needs a timestamp or date key")


def incremental_filter(df: DataFrame, key: str | None, mark: Column | None,
                       lookback: str | None = None) -> DataFrame:
    """Rows past the mark; all rows when there is no key or no mark."""
    if not key or mark is None:
        return df
    bound = lower_bound(mark, df.schema[key].dataType, lookback)
    return df.where(F.col(f"`{key}`") > bound)


def arrival_snapshot(feed: DataFrame, arrival_col: str, cutoff) -> DataFrame:
    """The source as a run at ``cutoff`` sees it: rows arrived at or before it."""
    if cutoff is None:
        return feed
    return feed.where(F.col(arrival_col) <= F.lit(cutoff).cast(feed.schema[arrival_col].dataType))


def replay_marks(feed: DataFrame, key: str, arrival_col: str, cutoffs: list) -> list:
    """Marks in force at each run of an append schedule, from one aggregation.

    Run 1 has no mark.  A run loads every row it sees above its mark, so the
    mark after run k is the largest key among rows arrived by cutoff k.
    """
    exprs = []
    arrival_type = feed.schema[arrival_col].dataType
    for i, cutoff in enumerate(cutoffs[:-1]):
        seen = F.lit(True) if cutoff is None else F.col(arrival_col) <= F.lit(cutoff).cast(arrival_type)
        exprs.append(F.max(F.when(seen, F.col(key))).alias(f"m{i + 2}"))
    if not exprs:
        return [None]
    row = feed.agg(*exprs).first()
    return [None] + [row[f"m{i + 2}"] for i in range(len(exprs))]


def never_loaded(feed: DataFrame, key: str, arrival_col: str, cutoffs: list) -> DataFrame:
    """Rows an append schedule never loads, with the run that first saw them.

    A row first seen by run k is loaded then if run k has no mark or the row's
    key is above that mark; marks only grow, so otherwise it is never loaded.
    Output: the feed's columns plus ``first_seen_run`` and ``mark_then``.
    """
    marks = replay_marks(feed, key, arrival_col, cutoffs)
    arrival_type = feed.schema[arrival_col].dataType
    key_type = feed.schema[key].dataType
    first_seen = None
    mark_then = None
    for i in reversed(range(len(cutoffs))):
        cutoff = cutoffs[i]
        seen = F.lit(True) if cutoff is None else F.col(arrival_col) <= F.lit(cutoff).cast(arrival_type)
        run_no = F.lit(i + 1)
        mark_col = value_literal(marks[i], key_type)
        first_seen = F.when(seen, run_no) if first_seen is None else F.when(seen, run_no).otherwise(first_seen)
        mark_then = F.when(seen, mark_col) if mark_then is None else F.when(seen, mark_col).otherwise(mark_then)
    out = feed.select("*", first_seen.cast("int").alias("first_seen_run"), mark_then.alias("mark_then"))
    skipped = (F.col("first_seen_run").isNotNull() & F.col("mark_then").isNotNull()
               & (F.col(key).isNull() | (F.col(key) <= F.col("mark_then"))))
    return out.where(skipped)
