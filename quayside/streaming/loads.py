"""Streaming append, streaming upsert and running log counts.

``foreachBatch`` hands each micro-batch to the same writers as batch loads:

* append - files of a micro-batch are named after its epoch, so a batch that
  is replayed after a crash (written, but progress not yet recorded) finds its
  own earlier files and adds nothing already there: exactly once.
* upsert - a micro-batch writes only its own rows, and readers get each key's
  highest-ranked one.  The result is independent of batching, order and replays,
  and the cost of a trigger does not grow with the target.
* log counts - a stateful aggregation whose running counts live in the
  checkpoint; each trigger replaces the published result table.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from quayside.analytics.logs import severity
from quayside.functions.columns import is_blank
from quayside.sinks import fs
from quayside.sinks import parquet as pq
from quayside.state.history import SUCCESS, RunHistory

@dataclass
class Trigger:
    """``available_now`` processes what has arrived and stops; otherwise the
    query runs every ``interval`` (e.g. ``"5 minutes"``) until stopped."""
    available_now: bool = True
    interval: str | None = None
    max_files_per_trigger: int | None = None


def _start(stream: DataFrame, fn, checkpoint: str, trigger: Trigger, output_mode: str = "append") -> StreamingQuery:
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger.available_now else \
        writer.trigger(processingTime=trigger.interval or "1 minute")
    query = writer.start()
    if trigger.available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def _file_stream(spark: SparkSession, source_dir: str, schema: StructType, trigger: Trigger) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if trigger.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(trigger.max_files_per_trigger))
    return reader.parquet(source_dir)


def _record(history: RunHistory | None, name: str, rows, start: float) -> None:
    if history is not None:
        history.record(name, rows, time.perf_counter() - start, SUCCESS)


def _checkpoint_id(spark: SparkSession, checkpoint: str) -> str:
    """The id Spark gave the checkpoint; epochs count from 0 again in a new one."""
    return json.loads(fs.read_text(spark, f"{checkpoint.rstrip('/')}/metadata"))["id"]


def stream_append(spark: SparkSession, name: str, source_dir: str, schema: StructType, target: str,
                  checkpoint: str, history: RunHistory | None = None, trigger: Trigger | None = None,
                  compression: str = "zstd") -> StreamingQuery:
    """Append every new source row to a Parquet target, exactly once."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        start = time.perf_counter()
        obs = Observation(f"{name}-{epoch_id}-{uuid.uuid4().hex[:6]}")
        pq.write_append(batch.observe(obs, F.count(F.lit(1)).alias("rows")), target, compression,
                        batch_name=f"{name}|{_checkpoint_id(spark, checkpoint)}|epoch|{epoch_id}")
        _record(history, name, int(obs.get["rows"]), start)
    return _start(_file_stream(spark, source_dir, schema, trigger or Trigger()), write, checkpoint,
                  trigger or Trigger())


def stream_upsert(spark: SparkSession, name: str, source_dir: str, schema: StructType, target: str,
                  checkpoint: str, keys: list[str], rank_by: list[str],
                  history: RunHistory | None = None, trigger: Trigger | None = None,
                  compression: str = "zstd") -> StreamingQuery:
    """Keep one current row per key: a new row replaces the stored one only if it ranks higher."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        start = time.perf_counter()
        obs = Observation(f"{name}-{epoch_id}-{uuid.uuid4().hex[:6]}")
        pq.write_newest(batch.observe(obs, F.count(F.lit(1)).alias("rows")), target, keys, rank_by, compression)
        _record(history, name, int(obs.get["rows"]), start)
    return _start(_file_stream(spark, source_dir, schema, trigger or Trigger()), write, checkpoint,
                  trigger or Trigger())


def stream_level_counts(spark: SparkSession, source_dir: str, schema: StructType, result: str,
                        checkpoint: str, trigger: Trigger | None = None) -> StreamingQuery:
    """Running count of log lines per severity, republished on each trigger."""
    trigger = trigger or Trigger()
    lines = _file_stream(spark, source_dir, schema, trigger)
    counts = (lines.where(~is_blank(F.col("line"))).select(severity(F.col("line")).alias("severity"))
              .groupBy("severity").agg(F.count(F.lit(1)).alias("lines")))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        pq.write_overwrite(batch.select("severity", F.col("lines").cast("bigint").alias("lines")), result, "zstd")
    return _start(counts, publish, checkpoint, trigger, output_mode="complete")
