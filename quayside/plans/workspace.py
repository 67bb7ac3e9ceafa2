"""A job's work area: its own state table, run history and targets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quayside.session import new_work_dir
from quayside.sinks import parquet as pq
from quayside.state.history import RunHistory
from quayside.state.watermarks import WatermarkStore


@dataclass
class Workspace:
    spark: SparkSession
    root: str
    state: WatermarkStore
    history: RunHistory

    @classmethod
    def fresh(cls, spark: SparkSession, label: str, state: DataFrame | None = None) -> "Workspace":
        root = new_work_dir(spark, label)
        store = WatermarkStore.create(spark, f"{root}/state", state)
        return cls(spark, root, store, RunHistory(spark, f"{root}/history"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def seed_target(self, name: str, rows: DataFrame, compression: str = "zstd") -> str:
        """Place an existing table as a target of this work area (a copy, so the
        original is never changed)."""
        path = self.path(name)
        pq.write_overwrite(rows, path, compression)
        return path

    def read(self, name: str) -> DataFrame:
        return pq.read_table(self.spark, self.path(name))
