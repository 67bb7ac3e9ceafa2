"""Dated backups of a Parquet target together with the mark of the pipeline that fills it.

A backup is a copy of the table in a folder of its own below its date.  A small note
beside it, written last and only after the copied rows were counted, names that folder
and holds the mark.  Without the note there is no backup, so one that was cut short is
never restored, and a new attempt never touches an earlier one or another date.

Copies keep the names of the load batches they hold.  A load that had published its rows
but not saved its mark when the backup was taken is therefore replayed without
repeating a row, as on the original target.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.sinks import fs
from quayside.sinks import parquet as pq
from quayside.sources.object_store import is_object_store
from quayside.state.history import FAILED, SUCCESS, RunHistory
from quayside.state.watermarks import WatermarkStore

NOTE = "_backup.json"


class BackupError(RuntimeError):
    pass


def _rows(spark: SparkSession, path: str, manifest: pq.Manifest) -> DataFrame:
    """The table's rows with the name of the load each came in."""
    base = f"{path.rstrip('/')}/{pq.DATA}"
    return pq.ParquetFiles.read(spark, base, [f"{base}/{folder}" for folder in manifest.folders], manifest.schema)


def _copy(spark: SparkSession, source: str, manifest: pq.Manifest, target: str) -> tuple[pq.Manifest, int]:
    """Copy a table's files into new folders of ``target``, unpublished; what to publish, and the rows copied."""
    if not manifest.folders:
        return manifest, 0
    attempt, root = uuid.uuid4().hex[:8], f"{target.rstrip('/')}/{pq.DATA}"
    rows = _rows(spark, source, manifest)
    renamed = rows.withColumn("__load", F.regexp_replace("__load", "-[0-9a-f]+$", f"-{attempt}"))
    renamed.write.mode("append").option("compression", pq.DEFAULT_CODEC).partitionBy("__load", *manifest.partition_by).parquet(root)
    named = dict.fromkeys("/".join([folder.split("/")[0].rsplit("-", 1)[0] + f"-{attempt}", *folder.split("/")[1:]]) for folder in manifest.folders)
    copied = replace(manifest, folders=[folder for folder in named if fs.is_dir(spark, f"{root}/{folder}")])  # loads without rows leave none
    expected, found = rows.count(), _rows(spark, target, copied).count() if copied.folders else 0
    if expected != found:
        raise BackupError(f"the copy of {source} holds {found} of {expected} rows; nothing was published")
    return copied, found


def _recorded(history: RunHistory | None, name: str, work) -> int:
    """Run ``work``, which returns its number of rows, and record it in the run history."""
    start = time.perf_counter()
    try:
        rows = work()
    except Exception:
        if history is not None:
            history.record(name, 0, time.perf_counter() - start, FAILED)
        raise
    if history is not None:
        history.record(name, rows, time.perf_counter() - start, SUCCESS)
    return rows


def _snapshot(spark: SparkSession, path: str, pipeline: str, state: WatermarkStore) -> tuple[dict, pq.Manifest]:
    """The mark and the table as they were at one time, also while loads run."""
    while True:
        before, manifest, after = state.read(pipeline), pq.read_manifest(spark, path), state.read(pipeline)
        if manifest is None:
            raise BackupError(f"{path} holds no table written by a load")
        if before == after:
            return {"watermark": before.text if before else None, "watermark_type": before.mark_type if before else None}, manifest


def back_up(spark: SparkSession, path: str, pipeline: str, state: WatermarkStore, backups: str, date: str,
            history: RunHistory | None = None) -> int:
    """Copy the target at ``path`` and its pipeline's mark below ``backups`` under ``date``; the number of rows.

    A second backup of a date replaces the first once it is complete.
    """
    def work() -> int:
        mark, manifest = _snapshot(spark, path, pipeline, state)
        folder = uuid.uuid4().hex
        copied, rows = _copy(spark, path, manifest, f"{backups}/{date}/{folder}")
        fs.mkdirs(spark, f"{backups}/{date}/{folder}")
        pq.publish(spark, f"{backups}/{date}/{folder}", copied)
        write = fs.write_text if is_object_store(backups) else fs.replace_text
        write(spark, f"{backups}/{date}/{NOTE}", json.dumps({"folder": folder, "pipeline": pipeline, "rows": rows, **mark}))
        return rows

    return _recorded(history, f"{pipeline}:backup", work)


def complete_backups(spark: SparkSession, backups: str) -> list[str]:
    """The dates that can be restored, oldest first."""
    return [date for date in fs.list_names(spark, backups) if fs.exists(spark, f"{backups}/{date}/{NOTE}")]


def restore(spark: SparkSession, backups: str, date: str, path: str, pipeline: str, state: WatermarkStore,
            history: RunHistory | None = None) -> int:
    """Bring target and mark back to the backup of ``date``; the number of rows.

    While the two are replaced the mark is unreadable, so a restore that dies
    between them stops further loads until it is run again.
    """
    def work() -> int:
        text = fs.read_text(spark, f"{backups}/{date}/{NOTE}")
        if text is None:
            raise BackupError(f"no complete backup of {date}; there are {complete_backups(spark, backups)}")
        note = json.loads(text)
        if note["pipeline"] != pipeline:
            raise BackupError(f"the backup of {date} belongs to pipeline {note['pipeline']!r}, not {pipeline!r}")
        source = f"{backups}/{date}/{note['folder']}"
        copied, rows = _copy(spark, source, pq.read_manifest(spark, source), path)
        if rows != note["rows"]:
            raise BackupError(f"the backup of {date} holds {rows} rows instead of {note['rows']}; nothing was restored")
        state.save(pipeline, f"restoring {date}", "timestamp")
        fs.mkdirs(spark, path)
        pq.publish(spark, path, copied)
        state.save(pipeline, note["watermark"] or "", note["watermark_type"] or "string")
        return rows

    return _recorded(history, f"{pipeline}:restore", work)
