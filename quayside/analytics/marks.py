"""Reports over the high-water marks that loads have saved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.earlier import add_earlier
from quayside.functions.marks import parse_mark
from quayside.sources.files import read_table


def fallen_marks(saves: DataFrame) -> DataFrame:
    """Saved marks below a mark saved earlier for the same pipeline, with the highest such mark.

    Marks compare by value: times with dates, whole numbers with decimals, texts
    with texts.  Marks that cannot be read are left out.  The highest earlier mark
    is given as it was first saved; of equal ones saved at that time, the smallest
    text.  Loading from a fallen mark repeats rows, so each row is worth a look.
    """
    columns = ["pipeline", "saved_at", "watermark", "watermark_type"]
    read = parse_mark(F.col("watermark"), F.col("watermark_type"))
    family = F.when(read["mark_ts"].isNotNull(), "time").when(read["mark_num"].isNotNull(), "number").otherwise("text")
    value = F.struct(read["mark_ts"].alias("ts"), read["mark_num"].alias("num"), read["mark_text"].alias("text"))
    marks = saves.select(*columns).distinct().where(read["status"] == "ok").select(*columns, family.alias("family"), value.alias("value"))

    save = ["pipeline", "family", "saved_at"]
    texts = marks.groupBy(*save, "value").agg(F.min("watermark").alias("text"))
    tops = texts.groupBy(*save).agg(F.max(F.struct("value", "text")).alias("top"))
    # Among equal values the earliest save is the greatest, counted in days and microseconds before a fixed day.
    age = F.timestamp_diff("MICROSECOND", F.col("saved_at"), F.lit("2100-01-01 00:00:00").cast("timestamp_ntz"))
    reached = F.struct(F.col("top.value").alias("value"), age.alias("age"), F.col("top.text").alias("text"), F.col("saved_at").alias("saved_at"))
    peaks = add_earlier(tops, ["pipeline", "family"], "saved_at", reached, "peak", "max")
    return marks.join(peaks.select(*save, "peak"), save).where(F.col("value") < F.col("peak.value")).select(
        *columns, F.col("peak.text").alias("highest_watermark"), F.col("peak.saved_at").alias("highest_saved_at"))


def mark_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Marks of ``mark_history`` that fell below an earlier one."""
    return fallen_marks(read_table(spark, tables_dir, "mark_history"))
