"""Near-duplicate documents by a multi-index join of MinHash signatures.

A document is the set of its shingles, runs of a few words; two are linked when
their sets reach a given Jaccard similarity.  Each set gets a signature of MinHash
values of 16 bits, cut into chunks of 6.  Each chunk is entered under six keys that
leave out one value each, so sets share a key if their signatures differ in at most
one value of some chunk.  The lower the least similarity, the more chunks there
are, so that hardly any pair at it shares no key.  Candidates that share one are
confirmed on their full sets.

Equal sets are joined first.  Then every set is compared with a few hubs, sets
that stand in for the others under a key.  That joins a large group of copies
by a number of comparisons in proportion to its size.

One of a key's hubs is its most typical set, to which most near copies are linked.

What is left are sets of different groups that share a key.  Two sets can only be
similar enough if they share one of their rarest shingles, and how many of these
count follows from both sizes.  Where many sets share a key, those that share no rare
shingle are ruled out without a comparison, so a crowd of almost similar copies costs
no more than its size.  The rest is compared in cells of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.tables import add_columns, join_spread, map_batches, materialize, read_table, shuffled

SHINGLE_WORDS = 3
MIN_PERCENT = 85
CHUNK_VALUES = 6
# Part of the pairs at the least similarity that may share no key.
MAX_MISSED = 3e-5
# Each shingle flips one of so many bits: two sketches differ in no more bits than
# their sets differ in shingles, so a greater difference rules a link out.
SKETCH_BITS = 2048
HUBS = 6
CELL_ROWS = 128
PAIRS_AT_ONCE = 50_000

# Shingles are counted in so many buckets to tell rare ones from common ones.
COUNT_BUCKETS = 1 << 18
# Each begins a class of set sizes, about one percent wide.
SIZE_CLASSES = np.unique(np.ceil(1.01 ** np.arange(3000)).astype(np.int64))

_SEED = 20_240_501
_BYTE_VALUES = np.random.default_rng(_SEED).integers(1, 2**63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15


def missed(similarity: float, chunks: int) -> float:
    """Part of the pairs of that similarity that share no key."""
    same = similarity**CHUNK_VALUES + CHUNK_VALUES * similarity ** (CHUNK_VALUES - 1) * (1 - similarity)
    return (1 - same) ** chunks


def chunks_for(min_percent: int) -> int:
    """The least number of chunks that misses at most MAX_MISSED of the pairs at the least similarity."""
    if not 0 < min_percent <= 100:
        raise ValueError(f"the least similarity must be over 0 and at most 100 percent, not {min_percent}")
    chunks = 1
    while missed(min_percent / 100, chunks) > MAX_MISSED:
        chunks += 1
    return chunks


@lru_cache(maxsize=8)
def _hash_functions(n: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng([_SEED, n])
    factors = random.integers(1, 2**31, n, np.uint64).astype(np.uint32) * np.uint32(2) + np.uint32(1)
    return factors, random.integers(0, 2**32, n, np.uint64).astype(np.uint32)


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = 1 << (n - 1).bit_length()
            powers = []
            for base in (_BASE, pow(_BASE, -1, 1 << 64)):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                powers.append(np.multiply.accumulate(factors))
            cls.up, cls.down = powers
        return cls.up, cls.down


def _mix(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return keys ^ (keys >> np.uint64(29))


def shingles(text: str | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit keys of a text's shingles.

    A-Z are lower-cased and words are runs of anything but ASCII white space.  A
    text of fewer words than a shingle has is one shingle; without words there is none.
    """
    joined = b" ".join((text or "").encode("utf-8", "surrogatepass").lower().split())
    if not joined:
        return np.zeros(0, np.uint64)
    chars = np.frombuffer(joined, np.uint8)
    up, down = _Powers.upto(len(chars) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[chars] * up[: len(chars)], dtype=np.uint64)])
    spaces = np.flatnonzero(chars == 32)
    starts = np.concatenate([[0], spaces + 1])
    ends = np.concatenate([spaces, [len(chars)]])
    width = min(shingle_words, len(starts))
    first, last = starts[: len(starts) - width + 1], ends[width - 1 :]
    return np.unique(_mix((sums[last] - sums[first]) * down[first]))


def signature(keys: np.ndarray, chunks: int) -> bytes:
    """MinHash values of 16 bits, CHUNK_VALUES for each chunk."""
    if not len(keys):
        return b""
    low = (keys >> np.uint64(32)).astype(np.uint32)
    factors, offsets = _hash_functions(chunks * CHUNK_VALUES)
    least = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for part in np.split(low, range(4096, len(low), 4096)):
        hashed = part[:, None] * factors + offsets
        hashed ^= hashed >> np.uint32(15)
        hashed *= np.uint32(0x85EBCA6B)
        np.minimum(least, hashed.min(axis=0), out=least)
    return (least ^ (least >> np.uint32(16))).astype("<u2").tobytes()


def sketch(keys: np.ndarray) -> bytes:
    """For SKETCH_BITS classes of shingles, whether their number is odd."""
    counts = np.bincount((keys % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits(counts.astype(np.uint8) & 1).tobytes()


def chunk_keys(signatures: np.ndarray) -> np.ndarray:
    """For each row of MinHash values, the keys of every chunk without one of its values."""
    n_values = signatures.shape[1]
    chunks = signatures.reshape(-1, n_values // CHUNK_VALUES, CHUNK_VALUES).astype(np.uint64)
    keys = np.empty(chunks.shape, np.uint64)
    for left_out in range(CHUNK_VALUES):
        key = np.arange(chunks.shape[1], dtype=np.uint64) * np.uint64(CHUNK_VALUES) + np.uint64(left_out + 1)
        key = np.broadcast_to(key, chunks.shape[:2])
        for i in range(CHUNK_VALUES):
            if i != left_out:
                key = _mix(key * np.uint64(_BASE) + chunks[:, :, i])
        keys[:, :, left_out] = key
    return keys.reshape(-1, n_values).view(np.int64)


def _rows_of(column: pa.Array, kind: str, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, width)


def _describe(texts: pa.Array, shingle_words: int, chunks: int) -> tuple[list, ...]:
    sets = [shingles(text, shingle_words) for text in texts.to_pylist()]
    return ([blake2b(keys.tobytes(), digest_size=16).digest() for keys in sets], [len(keys) for keys in sets],
            [signature(keys, chunks) for keys in sets], list(map(sketch, sets)))


def _keyed(sets: DataFrame, chunks: int) -> DataFrame:
    """(node, place, key) for each key of each set."""
    keys = add_columns(sets, ["signature"], lambda column: [list(chunk_keys(_rows_of(column, "<u2", chunks * CHUNK_VALUES)))],
                       "keys array<bigint>")
    return keys.select("node", F.posexplode("keys").alias("place", "key"))


def _shared_keys(sets: DataFrame, chunks: int) -> DataFrame:
    """Keys under which at least two sets stand, with those sets and their number ``n``."""
    keyed = _keyed(sets, chunks)
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return keyed.join(shuffled(shared), "key")


def _hub_pairs(members: DataFrame) -> DataFrame:
    """Each set with the hubs it shares most keys with.

    A key's hubs are its most typical set, the one that shares most keys with most
    others, and those of its sets that come first in random orders.
    """
    one_per_chunk = members.where(F.col("place") % CHUNK_VALUES == 0)
    one_per_chunk = one_per_chunk.join(shuffled(one_per_chunk.groupBy("node").agg(F.sum("n").alias("typical"))), "node")
    first = [F.max(F.struct("typical", "node"))["node"], *[F.min(F.struct(F.xxhash64("node", F.lit(i)), "node"))["node"] for i in range(1, HUBS)]]
    hubs = one_per_chunk.groupBy("key").agg(F.array_distinct(F.array(*first)).alias("hubs"))
    votes = (one_per_chunk.join(shuffled(hubs), "key").select("node", F.explode("hubs").alias("hub")).where("node != hub")
             .groupBy("node", "hub").agg(F.count(F.lit(1)).alias("votes")))
    best = F.slice(F.sort_array(F.collect_list(F.struct("votes", "hub")), False), 1, HUBS)  # HUBS entries for each chunk at most
    return votes.groupBy("node").agg(best.alias("best")).select(F.explode("best.hub").alias("a"), F.col("node").alias("b"))


def rare_keys(rarest_first: np.ndarray, counts: np.ndarray, min_percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys that two sets of at least that similarity share, and the side on which this set stands under each.

    ``counts`` says how many sets hold each shingle.  A set enters its rarest
    shingles once for every class of sizes that a partner can have.  Similar sets
    lack few of each other's shingles, so one of their rarest is common to both.  The
    side is 1 under keys for larger partners, 2 for smaller and 3 for equal classes.
    """
    size = len(rarest_first)
    least = -(-min_percent * size // 100)
    own, first, last = np.searchsorted(SIZE_CLASSES, [size, least, 100 * size // min_percent], "right") - 1
    keys, sides = [np.zeros(0, np.uint64)], [np.zeros(0, np.int8)]
    for other in range(first, last + 1):
        both = -(-min_percent * (size + max(least, int(SIZE_CLASSES[other]))) // (100 + min_percent))
        shared = rarest_first[: max(0, size - both + 1)][counts[: max(0, size - both + 1)] > 1]
        classes = int(min(own, other) * len(SIZE_CLASSES) + max(own, other) + 1) * _BASE % (1 << 64)
        keys.append(_mix(_mix(shared) + np.uint64(classes)))
        sides.append(np.full(len(shared), 3 if own == other else 1 if own < other else 2, np.int8))
    return np.concatenate(keys), np.concatenate(sides)


def _bucket(keys: np.ndarray) -> np.ndarray:
    return (keys % np.uint64(COUNT_BUCKETS)).astype(np.int64)


def _bucket_counts(full: DataFrame) -> np.ndarray:
    """For each bucket, how many of the sets' shingles fall into it; never less than the sets that hold one of them."""

    def count(batches):
        total = np.zeros(COUNT_BUCKETS, np.int64)
        for batch in batches:
            for keys in batch.column(0).to_pylist():
                np.add.at(total, _bucket(np.frombuffer(keys, np.uint64)), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    found = map_batches(full.select("shingles"), count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNT_BUCKETS, np.int64)
    counts[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return counts


def _part_crowds(members: DataFrame, groups: DataFrame, full: DataFrame, min_percent: int) -> DataFrame:
    """(key, node) of ``members``, with keys of rare shingles in the place of crowded ones.

    A key is crowded if it has more than CELL_ROWS sets, of several groups.
    """
    grouped = members.where(F.col("n") > CELL_ROWS).join(shuffled(groups), "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
    crowded = materialize(grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                          .where("low < high").select("key"), "crowded-keys")
    if crowded.isEmpty():
        return members.select("key", "node")
    inside = materialize(members.join(shuffled(crowded), "key", "left_semi").select("node").distinct(), "crowds")
    crowd = materialize(full.join(shuffled(inside), "node", "left_semi"), "crowded-sets")
    counts = _bucket_counts(crowd)

    def enter(sets):
        found = []
        for keys in sets.to_pylist():
            keys = np.frombuffer(keys, np.uint64)
            n = counts[_bucket(keys)]
            order = np.lexsort((keys, n))
            found.append(rare_keys(keys[order], n[order], min_percent))
        return [keys.view(np.int64) for keys, _ in found], [sides for _, sides in found]

    entered = add_columns(crowd, ["shingles"], enter, "keys array<bigint>, sides array<tinyint>").drop("shingles").join(shuffled(groups), "node", "left")
    entered = materialize(entered.select("node", F.coalesce("component", "node").alias("component"), F.inline(F.arrays_zip("keys", "sides")))
                          .toDF("node", "component", "key", "side"), "rare-keys")
    met = (entered.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.bit_or("side").alias("sides"))
           .where("low < high and sides = 3").select("key"))
    # Keys whose sets are all in the crowd are replaced; under the others its sets meet the rest as before.
    outside = members.join(shuffled(inside), "node", "left_anti").select("key").distinct()
    rest = members.join(shuffled(outside), "key", "left_semi").select("key", "node")
    return materialize(rest.union(entered.join(shuffled(met), "key", "left_semi").select("key", "node")), "parted-keys")


def _cells(members: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Sets to compare under each key, dealt into cells of about CELL_ROWS rows a side.

    Under a key whose sets belong to several groups, sets outside its largest
    group (side 0) meet all others (side 1).
    """
    grouped = members.join(shuffled(groups), "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
    sizes = grouped.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
    mixed = (sizes.groupBy("key").agg(F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("largest"))
             .where(F.col("n") > F.col("largest.n"))
             .select("key", F.col("largest.component").alias("largest"),
                     F.ceil((F.col("n") - F.col("largest.n")) / CELL_ROWS).alias("rows"), F.ceil(F.col("n") / CELL_ROWS).alias("columns")))
    rows = grouped.join(shuffled(mixed), "key")

    def dealt(side: int, own: str, other: str) -> DataFrame:
        place = F.pmod(F.xxhash64("node", F.lit(side)), own)
        others = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
        spread = rows.where("component != largest") if side == 0 else rows
        spread = spread.select("key", "node", "component", place.alias("own"), others.alias("other"))
        ends = ("own", "other") if side == 0 else ("other", "own")
        return spread.select(F.xxhash64("key", *ends).alias("cell"), F.lit(side).alias("side"), "node", "component")

    return dealt(0, "rows", "columns").union(dealt(1, "columns", "rows")).join(shuffled(sets.select("node", "n_shingles", "sketch")), "node")


def _near_pairs(batches: Iterator[pa.RecordBatch], min_percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs across the sides of each cell whose sketches allow a link; rows come sorted by cell."""
    rest = None

    def compare(table: pa.Table) -> Iterator[pa.RecordBatch]:
        cells, side, node, component, size = (table.column(name).to_numpy() for name in ("cell", "side", "node", "component", "n_shingles"))
        sketches = _rows_of(table.column("sketch"), "<u8", SKETCH_BITS // 64)
        left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        first = np.searchsorted(cells[right], cells[left], "left")
        counts = np.searchsorted(cells[right], cells[left], "right") - first
        upto = np.cumsum(counts)
        for part in np.split(np.arange(len(left)), np.flatnonzero(np.diff(upto // PAIRS_AT_ONCE)) + 1):
            n = counts[part]
            a = np.repeat(left[part], n)
            b = right[np.repeat(first[part] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            apart = component[a] != component[b]
            a, b = a[apart], b[apart]
            differ = np.bitwise_count(sketches[a] ^ sketches[b]).sum(1, dtype=np.int64)
            # At the least similarity, sets differ in this part of their sizes' sum.
            near = (100 + min_percent) * differ <= (100 - min_percent) * (size[a] + size[b])
            a, b = node[a[near]], node[b[near]]
            yield pa.RecordBatch.from_pydict({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        cells = table.column("cell").to_numpy()
        whole = int(np.searchsorted(cells, cells[-1])) if len(cells) else 0
        if whole:
            yield from compare(table.slice(0, whole))
        rest = table.slice(whole)
    if rest is not None and len(rest):
        yield from compare(rest)


def _confirm(pairs: DataFrame, full: DataFrame, min_percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""

    def similar(batches):
        for batch in batches:
            kept = []
            for a, b in zip(batch.column("set_a").to_pylist(), batch.column("set_b").to_pylist()):
                a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                both = len(a) + len(b) - len(np.union1d(a, b)) if 100 * min(len(a), len(b)) >= min_percent * max(len(a), len(b)) else 0
                kept.append(100 * both >= min_percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    # Many pairs can share their first set, as the hub of a large group does.
    rows = (join_spread(materialize(pairs, "pairs"), full.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a", "b")
            .join(shuffled(full.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))), "b"))
    return map_batches(rows.select("a", "b", "set_a", "set_b"), similar, "a long, b long")


def connected(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``; a component is named by its least node.

    ``links`` has columns ``a`` and ``b``.  Links are moved towards the least
    neighbour until nothing changes, which takes few rounds even for long chains.
    """
    links = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b")).distinct()
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("least"))
        large = join_spread(both.where("b > a"), least, "a", "b", state[0]).select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = materialize(large.distinct(), "links")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = join_spread(large, least, "a", "b", state[0]).select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                                                F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link"))
        links = materialize(small.select("link.*").where("a != b").distinct(), "links")


def group_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS,
                    min_percent: int = MIN_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs``.

    Documents are linked if their sets of ``shingle_words``-word shingles have a
    Jaccard similarity of ``min_percent`` percent or more.
    ``component_id`` is the smallest id reachable over links, and the row with
    that id is kept.  A document without words is linked with nothing.  Rows that
    share an id count as one document.  A row without an id takes no part and is
    kept, with a null component.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    chunks = chunks_for(min_percent)
    described = materialize(add_columns(texts, ["text"], lambda column: _describe(column, shingle_words, chunks),
                                        "set_key binary, n_shingles long, signature binary, sketch binary").drop("text"), "shingle-sets")
    sets = materialize(described.where("n_shingles > 0 and doc_id is not null").groupBy("set_key")
                       .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"),
                            F.first("sketch").alias("sketch")), "distinct-sets")
    copies = described.join(shuffled(sets.select("set_key", "node")), "set_key").where("doc_id != node").select(
        F.col("doc_id").alias("a"), F.col("node").alias("b"))

    members = materialize(_shared_keys(sets, chunks), "shared-keys")
    compared = members.select("node").distinct()
    full = materialize(add_columns(texts.join(shuffled(compared), texts["doc_id"] == compared["node"], "left_semi").withColumnRenamed("doc_id", "node"),
                                   ["text"], lambda column: [[shingles(text, shingle_words).tobytes() for text in column.to_pylist()]],
                                   "shingles binary").drop("text"), "full-sets")
    links = materialize(_confirm(_hub_pairs(members), full, min_percent), "hub-links")
    groups = connected(links)
    cells = _cells(_part_crowds(members, groups, full, min_percent), groups, sets)
    near = map_batches(cells.repartition("cell").sortWithinPartitions("cell"), lambda batches: _near_pairs(batches, min_percent),
                       "a long, b long").distinct()
    groups = connected(links.union(_confirm(near, full, min_percent)).union(copies))
    return (described.join(shuffled(groups), described["doc_id"] == groups["node"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return group_documents(read_table(spark, tables_dir, "documents"), shingle_words=3, min_percent=85)
