"""The watermark state table: one row per pipeline.

Columns: ``pipeline, watermark (text), watermark_type, last_run (epoch s)``.
A table may be given to start from.  Each save replaces one small record file of
its pipeline beside that table, and a record counts before the table's row, so
pipelines that save at the same time never touch each other's marks.
"""

from __future__ import annotations

import hashlib
import json
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.marks import parse_mark
from quayside.sinks import fs

STATE_SCHEMA = "pipeline string, watermark string, watermark_type string, last_run double"
RECORDS = "_marks"


class StateError(RuntimeError):
    pass


@dataclass
class StoredMark:
    pipeline: str
    text: str | None
    mark_type: str | None
    status: str

    @property
    def usable(self) -> bool:
        return self.status == "ok"


def read_marks(state: DataFrame) -> DataFrame:
    """Every stored mark read back as a typed value, with a status."""
    parsed = parse_mark(F.col("watermark"), F.col("watermark_type"))
    return state.select("pipeline", *[c.alias(n) for n, c in parsed.items()])


class WatermarkStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @classmethod
    def create(cls, spark: SparkSession, path: str, initial: DataFrame | None = None) -> "WatermarkStore":
        store = cls(spark, path)
        frame = initial if initial is not None else spark.createDataFrame([], STATE_SCHEMA)
        frame = frame.select(*[F.col(c) for c in ("pipeline", "watermark", "watermark_type", "last_run")])
        frame.coalesce(1).write.mode("overwrite").parquet(store.path)
        return store

    def _record(self, pipeline: str) -> str:
        return f"{self.path}/{RECORDS}/{hashlib.sha256(pipeline.encode('utf-8')).hexdigest()}.json"

    def frame(self) -> DataFrame:
        """The newest mark of every pipeline."""
        table = self.spark.createDataFrame([], STATE_SCHEMA)
        if fs.exists(self.spark, self.path) and (not fs.is_dir(self.spark, self.path) or fs.has_data_files(self.spark, self.path)):
            table = self.spark.read.parquet(self.path)
        if not fs.list_names(self.spark, f"{self.path}/{RECORDS}"):
            return table
        saved = self.spark.read.schema(STATE_SCHEMA).json(f"{self.path}/{RECORDS}/*.json")
        return table.join(saved.select("pipeline"), "pipeline", "left_anti").select(*saved.columns).unionByName(saved)

    def read(self, pipeline: str) -> StoredMark | None:
        """The stored mark of one pipeline (a single row reaches the driver)."""
        parsed = parse_mark(F.col("watermark"), F.col("watermark_type"))
        row = (self.frame().where(F.col("pipeline") == pipeline)
               .select("watermark", "watermark_type", parsed["status"].alias("status")).first())
        if row is None:
            return None
        return StoredMark(pipeline, row["watermark"], row["watermark_type"], row["status"])

    def save(self, pipeline: str, text: str, mark_type: str, last_run: float | None = None) -> None:
        """Replace one pipeline's record in one step; no other record is touched."""
        last_run = time.time() if last_run is None else last_run
        record = {"pipeline": pipeline, "watermark": text, "watermark_type": mark_type, "last_run": float(last_run)}
        try:
            fs.mkdirs(self.spark, f"{self.path}/{RECORDS}")
            fs.replace_text(self.spark, self._record(pipeline), json.dumps(record))
        except Exception as exc:
            raise StateError(f"could not save the mark of {pipeline!r}: {exc}") from exc
