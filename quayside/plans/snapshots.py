"""Bring a target in line with full snapshots of its source.

An incremental load never learns that the source deleted a row.  A snapshot holds
every row the source has, so a key that it lacks is marked as deleted; the row
itself stays.  Rows whose values agree keep what only the target stores.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quayside.sinks import parquet as pq
from quayside.sinks.parquet import PublishHooks
from quayside.state.history import RunHistory, recorded

DELETED = "is_deleted"
CHANGED = "changed_run"
KINDS = ("inserted", "updated", "unchanged", "deleted")


def compare_snapshot(target: DataFrame, snapshot: DataFrame, key: str, run: int) -> DataFrame:
    """The target's rows after the snapshot, plus ``change``, one of ``KINDS``.

    Both sides hold each key once.  A row that returns after its deletion counts as
    updated, and one deleted before as unchanged.  Columns that the target lacks are
    left out; those that the snapshot lacks become NULL in rows it replaces.
    ``changed_run`` becomes ``run`` in every row but unchanged ones.
    """
    values = [f for f in target.schema.fields if f.name not in (key, DELETED, CHANGED)]
    shared = [f.name for f in values if f.name in snapshot.columns]
    old = target.withColumn("__old", F.lit(True)).alias("o")
    new = snapshot.select(f"`{key}`", *[f"`{c}`" for c in shared]).withColumn("__new", F.lit(True)).alias("n")
    joined = old.join(new, F.col(f"o.`{key}`").eqNullSafe(F.col(f"n.`{key}`")), "full_outer")
    stored, present = F.col("__old").isNotNull(), F.col("__new").isNotNull()
    agree = F.lit(True)
    for name in shared:
        agree = agree & F.col(f"o.`{name}`").eqNullSafe(F.col(f"n.`{name}`"))
    was_deleted = F.coalesce(F.col(f"o.{DELETED}"), F.lit(False))
    change = (F.when(~stored, "inserted").when(~present, F.when(was_deleted, "unchanged").otherwise("deleted"))
              .when(agree & ~was_deleted, "unchanged").otherwise("updated"))
    columns = {key: F.coalesce(F.col(f"o.`{key}`"), F.col(f"n.`{key}`")), DELETED: ~present,
               CHANGED: F.when(change == "unchanged", F.col(f"o.{CHANGED}")).otherwise(F.lit(run))}
    for f in values:
        arrived = F.col(f"n.`{f.name}`") if f.name in shared else F.lit(None)
        columns[f.name] = F.when(stored & (~present | agree), F.col(f"o.`{f.name}`")).otherwise(arrived.cast(f.dataType))
    return joined.select(*[columns[name].alias(name) for name in target.columns], change.alias("change"))


def sync_snapshot(spark: SparkSession, name: str, snapshot: DataFrame, path: str, key: str, run: int,
                  history: RunHistory | None = None, hooks: PublishHooks | None = None) -> dict[str, int]:
    """Replace the target at ``path`` by its state after ``snapshot``, in one step; the number of rows by kind of change.

    The target must exist and hold the columns ``is_deleted`` and ``changed_run``.
    A second run over the same snapshot changes nothing.
    """
    counts = Observation(f"snapshot-{uuid.uuid4().hex[:8]}")
    with recorded(history, name) as run_record:
        compared = compare_snapshot(pq.read_table(spark, path), snapshot, key, run)
        observed = compared.observe(counts, *[F.count_if(F.col("change") == kind).alias(kind) for kind in KINDS])
        pq.write_overwrite(observed.drop("change"), path, hooks=hooks)
        found = {kind: int(counts.get[kind]) for kind in KINDS}
        run_record.rows = sum(found.values()) - found["unchanged"]
    return found
