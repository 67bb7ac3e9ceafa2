"""From raw documents to token ids: the stages of a training corpus in order.

Each stage takes ``(spark, docs, tables_dir)`` and works on every row that the
stage before kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import decontamination, near_duplicates, personal_data, piece_models, quality_model
from quayside.llm.tables import free_name, materialize, read_table, shuffled


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, learnt from ``labels``, takes for junk."""
    model = quality_model.fit(docs, read_table(spark, tables_dir, "labels"))
    score = free_name(docs, "score")
    return quality_model.add_score(docs, model, score_col=score).where(F.col(score) >= quality_model.KEEP_FROM).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document of the smallest id in each group of near duplicates."""
    repeats = near_duplicates.group_documents(docs, shingle_words=5, min_percent=80).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(shuffled(repeats), "doc_id", "left_anti").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``."""
    leaks = free_name(docs, "leaks")
    found = decontamination.add_leaks(docs, read_table(spark, tables_dir, "benchmark"), leaks_col=leaks)
    return found.where(F.size(leaks) == 0).select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by the name of its kind."""
    return personal_data.mask_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The ids of every text under the SentencePiece model, with the checks made on them."""
    return piece_models.encode_documents(docs.select("doc_id", "text"), piece_models.default_model()).drop("text")


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("personal_data", mask_personal_data),
    ("piece_ids", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's rows are written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"stage-{name}")
    return docs
