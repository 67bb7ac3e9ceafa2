"""A history table from a change feed: one row per version, with its period of validity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.earlier import add_earlier, add_heavy_day
from quayside.functions.ranking import top_per_key


def version_history(changes: DataFrame, key: str, changed_at: str, arrived_at: str) -> DataFrame:
    """(key, version, valid_from, valid_to, is_current, attributes...) of each key's versions.

    Attributes are all columns but the three named.  Of several changes at one time
    the one that arrived last counts, then the one of greater values.  A change that
    alters no attribute opens no version.  Periods neither overlap nor leave gaps.
    Rows without a change time have no place and are left out.
    """
    attributes = [c for c in changes.columns if c not in (key, changed_at, arrived_at)]
    # Rows are dealt once; every step below works on them where they are.
    dealt = add_heavy_day(changes.where(F.col(changed_at).isNotNull()), key, changed_at, "__cut")
    latest = top_per_key(dealt, [key, "__cut", changed_at], [arrived_at])
    values = F.struct(*attributes)

    def beside(df: DataFrame, value: Column, name: str, how: str = "last", later: bool = False) -> DataFrame:
        return add_earlier(df, [key], changed_at, value, name, how, later, F.col("__cut"), some_whole=True)

    opened = beside(latest, values, "__before").where(F.col("__before").isNull() | ~values.eqNullSafe(F.col("__before"))).drop("__before")
    numbered = beside(opened, F.lit(1).cast("long"), "__versions", "sum")
    ended = beside(numbered, F.col(changed_at), "valid_to", later=True)
    return ended.select(key, (F.coalesce("__versions", F.lit(0)) + 1).alias("version"), F.col(changed_at).alias("valid_from"), "valid_to",
                        F.col("valid_to").isNull().alias("is_current"), *attributes)
