"""How far the sources of each language diverge in their words.

Term counts are taken once.  Comparing every source with every other over all
terms is then dealt over a cube: a task owns one cell of two blocks of sources
and one block of terms, gets the slices of both source blocks, and adds up the
divergence over its terms.  Sums of cells along the term axis give the result.
Cells have a bounded size, so neither many sources nor a large vocabulary ever
meet in one task.

Shares are whole numbers (parts of a billion), and all sums are exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.tables import limit_batches, materialize, read_table

MIN_DOCUMENTS = 10
TOP_TERMS = 10
WHOLE = 1_000_000_000
# Sources and terms along the sides of one cell.
SOURCES_AT_ONCE = 64
TERMS_AT_ONCE = 4096
# Counts that a task keeps before it passes them on.
COUNTS_AT_ONCE = 400_000

# ASCII letters in lower case and all bytes of other characters; anything else parts terms.
_LETTERS = bytes(i if i >= 128 or 97 <= i <= 122 else i + 32 if 65 <= i <= 90 else 32 for i in range(256))


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text: runs of ASCII letters and non-ASCII characters."""
    return text.translate(_LETTERS).split()


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, count, docs) for each group; ``docs`` is the number of its documents with the term."""
    limit_batches(docs.sparkSession)

    def count(batches):
        counts, with_term = defaultdict(Counter), defaultdict(Counter)

        def rows():
            for (lang, source), found in counts.items():
                n = len(found)
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * n, pa.string()), "source": pa.array([source] * n, pa.string()),
                    "term": pa.array(list(found), pa.binary()).cast(pa.string()), "count": pa.array(found.values(), pa.int64()),
                    "docs": pa.array(map(with_term[lang, source].__getitem__, found), pa.int64())})
            counts.clear()
            with_term.clear()

        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            for group, text in zip(zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist()), texts):
                found = terms(text)
                counts[group].update(found)
                with_term[group].update(set(found))
            if sum(map(len, counts.values())) > COUNTS_AT_ONCE:
                yield from rows()
        yield from rows()

    found = docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, count long, docs long")
    # Dealt by term once; the sums per group and over groups then need no further shuffle.
    return found.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def _share(count: Column, total: Column, n_terms: Column) -> Column:
    """1 + floor(WHOLE * (count + 2) / (total + 2 * n_terms)), exact for any count."""
    above = F.lit(WHOLE).cast("decimal(10,0)") * (count + 2).cast("decimal(20,0)")
    below = F.greatest(total + 2 * n_terms, F.lit(1)).cast("decimal(20,0)")
    return F.call_function("div", above, below).cast("long") + 1


def _cell_sums(key: tuple, cell: pa.Table) -> pa.Table:
    """Divergence of each pair of sources across the cell's two blocks, over the cell's terms.

    Each source has one row without a term: it holds its share for terms that it
    lacks and the number of terms in the cell.
    """
    lang, first_block, second_block = (x.as_py() for x in key[:3])
    sources = cell.column("source").combine_chunks().dictionary_encode()
    source, names = sources.indices.to_numpy(), sources.dictionary
    terms_seen = cell.column("term").combine_chunks().dictionary_encode()
    held = terms_seen.is_valid().to_numpy(zero_copy_only=False)
    share, block = cell.column("share").to_numpy(), cell.column("block").to_numpy()
    heads = ~held
    absent, block_of = np.empty(len(names), np.int64), np.empty(len(names), np.int64)
    absent[source[heads]], block_of[source[heads]] = share[heads], block[heads]
    n_seen = len(terms_seen.dictionary)
    # The last column stands for all terms of the cell that none of its sources has.
    shares = np.repeat(absent[:, None], n_seen + 1, axis=1)
    shares[source[held], terms_seen.indices.filter(terms_seen.is_valid()).to_numpy()] = share[held]
    weights = np.ones(n_seen + 1, np.int64)
    weights[-1] = cell.column("n_terms").to_numpy()[heads].max() - n_seen
    first, second, values = [], [], []
    for i in np.flatnonzero(block_of == first_block):
        others = np.flatnonzero(block_of == second_block)
        others = others[others > i] if first_block == second_block else others
        p, q = shares[i], shares[others]
        first += [i] * len(others)
        second += others.tolist()
        values += ((p - q) ** 2 // (p + q) @ weights).tolist()
    return pa.table({"lang": pa.array([lang] * len(first), pa.string()), "source": names.take(pa.array(first, pa.int64())),
                     "item": names.take(pa.array(second, pa.int64())), "value": pa.array(values, pa.int64())})


def pair_divergence(groups: DataFrame, kept: DataFrame) -> DataFrame:
    """(lang, source, item, value) for each pair of a language's sources, in both orders.

    ``groups`` has lang, source, total, n_terms (of the language) and n_sources;
    ``kept`` has lang, source, term and share, a row for each term a source has.
    """
    n_blocks, n_slices = F.ceil(F.col("n_sources") / SOURCES_AT_ONCE), F.greatest(F.ceil(F.col("n_terms") / TERMS_AT_ONCE), F.lit(1))
    placed = groups.select("*", n_blocks.alias("n_blocks"), n_slices.alias("n_slices"), F.pmod(F.xxhash64("source"), n_blocks).alias("block"))
    slice_of = F.pmod(F.xxhash64("term"), "n_slices").alias("slice")
    rows = kept.join(placed.select("lang", "source", "n_blocks", "n_slices", "block"), ["lang", "source"]).select(
        "lang", slice_of, "n_blocks", "block", "source", "term", "share", F.lit(0).cast("long").alias("n_terms"))
    slices = rows.groupBy("lang", "slice").agg(F.count_distinct("term").alias("n_terms"))
    heads = (placed.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_slices") - 1)).alias("slice"), "n_blocks", "block", "source",
                           F.lit(None).cast("string").alias("term"), _share(F.lit(0), F.col("total"), F.col("n_terms")).alias("share"))
             .join(slices, ["lang", "slice"], "left").withColumn("n_terms", F.coalesce("n_terms", F.lit(0))))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)).alias("other")
    dealt = rows.unionByName(heads).select("*", other).select(
        "lang", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), "slice", "block", "source", "term", "share", "n_terms")
    sums = dealt.groupBy("lang", "first", "second", "slice").applyInArrow(_cell_sums, "lang string, source string, item string, value long")
    # Cells may name the two sources of a pair in either order.
    pairs = sums.groupBy("lang", F.least("source", "item").alias("source"), F.greatest("source", "item").alias("item")).agg(F.sum("value").alias("value"))
    both = F.inline(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    return pairs.select("lang", both, "value")


def audit(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets the sources of a language apart.

    ``docs`` has columns text, lang and source; nulls count as empty.  Terms in
    fewer than ``min_documents`` documents of a language are left out of it.  Part
    ``pair`` gives a source's divergence from every other one, part ``term`` the
    ``top_terms`` terms that it uses more than its language does.  Equal values
    rank by item.  A source without terms is compared like any other.
    """
    docs = docs.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")])
    in_lang = Window.partitionBy("lang", "term")
    kept = materialize(term_counts(docs).select(
        "lang", "source", "term", "count", F.sum("docs").over(in_lang).alias("lang_docs"), F.sum("count").over(in_lang).alias("lang_count"),
        (F.col("source") == F.min("source").over(in_lang)).alias("first")).where(F.col("lang_docs") >= min_documents), "kept-terms")
    langs = kept.groupBy("lang").agg(F.sum("count").alias("lang_total"), F.count_if("first").alias("n_terms"))
    names = docs.select("lang", "source").distinct()
    groups = materialize(
        names.join(kept.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left")
        .join(names.groupBy("lang").agg(F.count(F.lit(1)).alias("n_sources")), "lang").join(langs, "lang", "left")
        .select("lang", "source", "n_sources", *[F.coalesce(name, F.lit(0)).alias(name) for name in ("total", "lang_total", "n_terms")]), "groups")
    shares = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", _share(F.col("count"), F.col("total"), F.col("n_terms")).alias("share"),
        _share(F.col("lang_count"), F.col("lang_total"), F.col("n_terms")).alias("lang_share"))

    p, q = F.col("share"), F.col("lang_share")
    typical = shares.where(p > q).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                         F.call_function("div", (p - q) * (p - q), p + q).alias("value"))
    pairs = pair_divergence(groups, shares.drop("lang_share")).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).union(typical.select("*", rank).where(F.col("rank") <= top_terms))


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit over all documents."""
    return audit(read_table(spark, tables_dir, "documents"))
