"""Versioned Parquet folders with a pointer, for stores without atomic rename.

Object stores cannot rename a folder atomically, so an overwrite writes a new
hidden version folder (``_v<time>-<id>``) and then replaces the small
``_CURRENT`` pointer object, which a single PUT makes visible all at once.
Readers follow the pointer, so they see the old version or the new one, never
a partial copy.  Superseded versions are left for a retention job.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from quayside.sinks import fs
from quayside.sinks.parquet import check_codec

POINTER = "_CURRENT"


def write_version(df: DataFrame, root: str, compression: str | None = "zstd") -> str:
    spark = df.sparkSession
    codec = check_codec(compression)
    root = root.rstrip("/")
    version = f"_v{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("overwrite").option("compression", codec).parquet(f"{root}/{version}")
    fs.write_text(spark, f"{root}/{POINTER}", version)
    return version


def current_version(spark: SparkSession, root: str) -> str | None:
    text = fs.read_text(spark, f"{root.rstrip('/')}/{POINTER}")
    return text.strip() if text else None


def read_version(spark: SparkSession, root: str) -> DataFrame:
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no published version under {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/{version}")
