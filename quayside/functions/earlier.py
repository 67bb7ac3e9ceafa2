"""Look at earlier or later rows of a key without sorting the whole key in one task.

A window over a key sorts all its rows in one task, which a key with a large part
of all rows makes too long.  Here each key is cut into days: a window looks back
within the day, and one small row per day carries on what the days before held.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Keys that hold more than one in HEAVY_KEYS rows, and more than HEAVY_ROWS, are too long for one task.
HEAVY_KEYS = 1000
HEAVY_ROWS = 1000


def add_heavy_day(df: DataFrame, key: str, at: str, name: str) -> DataFrame:
    """``df`` plus ``name``: the day of ``at`` for keys too long for one task, NULL for all others.

    Rows come dealt by key and that day, so windows over both move no rows again.
    There can be HEAVY_KEYS heavy keys at most, so their list is small at any size.
    """
    limit = max(df.count() / HEAVY_KEYS, HEAVY_ROWS)
    heavy = df.groupBy(key).agg(F.count(F.lit(1)).alias("__rows")).where(F.col("__rows") > limit)
    marked = df.join(F.broadcast(heavy), key, "left").withColumn(name, F.when(F.col("__rows").isNotNull(), F.to_date(at)))
    return marked.select(*df.columns, name).repartition(key, name)


def add_earlier(df: DataFrame, keys: list[str], at: str, value: Column, name: str, how: str = "last", later: bool = False,
                day: Column | None = None, some_whole: bool = False) -> DataFrame:
    """``df`` plus ``name``: ``value`` taken over all rows of the same keys with an earlier ``at``.

    ``how`` is ``last`` (the row just before), ``max`` or ``sum``; NULL without
    earlier rows.  With ``later`` the rows after count, and ``last`` is the one just
    after.  ``at`` must be set and differ between the rows of a key, and keys must be set.
    If ``at`` is no time, ``day`` says how to cut a key; it must never fall as ``at`` grows.
    With ``some_whole`` a key whose day is NULL is not cut, and nothing is carried for it.
    """
    df = df.withColumn("__day", F.to_date(at) if day is None else day).withColumn("__value", value)
    own_day = {"last": (F.min_by if later else F.max_by)("__value", at), "max": F.max("__value"), "sum": F.sum("__value")}[how]
    take = {"last": F.last, "max": F.max, "sum": F.sum}[how]

    def before(partition: list[str], order: str) -> Window:
        return Window.partitionBy(*partition).orderBy(F.desc(order) if later else F.asc(order)).rowsBetween(Window.unboundedPreceding, -1)

    cut = df.where(F.col("__day").isNotNull()) if some_whole else df
    days = cut.groupBy(*keys, "__day").agg(own_day.alias("__own")).select(*keys, "__day", take("__own").over(before(keys, "__day")).alias("__carried"))
    within, carried = F.col("__within"), F.col("__carried")
    found = {"last": F.coalesce(within, carried), "max": F.greatest(within, carried),
             "sum": F.when(within.isNull(), carried).otherwise(within + F.coalesce(carried, F.lit(0)))}[how]
    return (df.withColumn("__within", take("__value").over(before([*keys, "__day"], at))).join(days, [*keys, "__day"], "left" if some_whole else "inner")
            .withColumn(name, found).drop("__day", "__value", "__within", "__carried"))
