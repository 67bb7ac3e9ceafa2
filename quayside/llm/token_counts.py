"""Exact token counts for every context limit from one length histogram.

Documents are reduced to their encoded length, lengths to counts, and suffix
sums over the counts answer, for each length taken as a context limit, how many
documents exceed it and how many tokens remain when longer ones are cut there.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.subwords import default_tokenizer, text_encoder
from quayside.llm.tables import materialize, read_table

# Lengths summed together first, so that no window holds all distinct lengths.
BLOCK = 256


def token_lengths(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """One row ``length`` (tokens) per document; a null or empty text has length 0."""

    def lengths(batches):
        encoder = text_encoder(tokenizer_file)
        for batch in batches:
            texts = (text or "" for text in batch.column(0).to_pylist())
            yield pa.RecordBatch.from_pydict({"length": pa.array((len(ids) for ids in encoder.encode(texts)), pa.int64())})

    return docs.select(F.col(text_col)).mapInArrow(lengths, "length long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Count of each ``length`` with its suffix sums.

    Columns: ``length``, ``n_docs`` (of that length), ``n_longer`` (longer ones),
    ``n_tokens`` (in documents up to that length), ``n_truncated_tokens`` (in all
    documents when each is cut to that length) and ``quantile`` (share of
    documents up to that length).  A limit C between two lengths leaves
    ``n_tokens + C * n_longer`` tokens, both taken at the next lower length.
    An empty input gives no rows.
    """
    counts = materialize(lengths.groupBy("length").agg(F.count(F.lit(1)).alias("n_docs"))
                         .withColumn("block", F.floor(F.col("length") / BLOCK)), "length-counts")
    tokens = F.col("length") * F.col("n_docs")
    blocks = counts.groupBy("block").agg(F.sum("n_docs").alias("docs"), F.sum(tokens).alias("tokens"))
    after = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    # A block holds BLOCK lengths, so these rows are bounded by the longest text.
    blocks = blocks.select("block", F.coalesce(F.sum("docs").over(after), F.lit(0)).alias("docs_after"),
                           F.coalesce(F.sum("tokens").over(after), F.lit(0)).alias("tokens_after"),
                           F.sum("docs").over(everything).alias("all_docs"),
                           F.sum("tokens").over(everything).alias("all_tokens"))
    longer = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    sums = counts.join(blocks, "block").select(
        "length", "n_docs", "all_docs", "all_tokens",
        (F.coalesce(F.sum("n_docs").over(longer), F.lit(0)) + F.col("docs_after")).alias("n_longer"),
        (F.coalesce(F.sum(tokens).over(longer), F.lit(0)) + F.col("tokens_after")).alias("longer_tokens"))
    upto = F.col("all_tokens") - F.col("longer_tokens")
    return sums.select("length", "n_docs", "n_longer", upto.alias("n_tokens"),
                       (upto + F.col("length") * F.col("n_longer")).alias("n_truncated_tokens"),
                       (1 - F.col("n_longer") / F.col("all_docs")).alias("quantile"))


def context_limit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length histogram and suffix sums of all documents."""
    docs = read_table(spark, tables_dir, "documents")
    return length_histogram(token_lengths(docs, default_tokenizer()))
