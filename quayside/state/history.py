"""Run history: an append-only Parquet table with one row per run.

Columns: ``timestamp (timestamp_ntz), pipeline, rows (text), duration_s, status``.
``rows`` is text because a run with counting switched off reports ``N/A``.
Every run is recorded, failed ones included.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterator
from contextlib import contextmanager
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession

from quayside.sinks import fs

HISTORY_SCHEMA = "timestamp timestamp_ntz, pipeline string, rows string, duration_s double, status string"

SUCCESS = "SUCCESS"
FAILED = "FAILED"


class RunHistory:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def record(self, pipeline: str, rows, duration_s: float, status: str,
               at: dt.datetime | None = None) -> None:
        at = at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        text = "N/A" if rows is None else str(rows)
        row = self.spark.createDataFrame([(at, pipeline, text, float(duration_s), status)], HISTORY_SCHEMA)
        # One small file per run; the append commit makes it visible at once.
        row.coalesce(1).write.mode("append").parquet(self.path)

    def frame(self) -> DataFrame:
        if not fs.has_data_files(self.spark, self.path):
            return self.spark.createDataFrame([], HISTORY_SCHEMA)
        return self.spark.read.schema(HISTORY_SCHEMA).parquet(self.path)


@contextmanager
def recorded(history: RunHistory | None, pipeline: str) -> Iterator[SimpleNamespace]:
    """Record the enclosed work as one run, failed if it raises; it sets ``rows`` of what it is given."""
    run, start = SimpleNamespace(rows=0), time.perf_counter()
    status = FAILED
    try:
        yield run
        status = SUCCESS
    finally:
        if history is not None:
            history.record(pipeline, run.rows if status == SUCCESS else 0, time.perf_counter() - start, status)
