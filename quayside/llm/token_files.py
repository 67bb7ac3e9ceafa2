"""Binary token files with random access to any token, and their writer.

A file keeps its ids as directly addressable codes.  Each id is cut into chunks
of 8 bits.  Level 0 holds the lowest chunk of every id; a bitmap marks the ids
that go on, and level 1 holds the next chunk of just those, and so on.  A rank
directory holds the number of marks before every 512th bit, so the place of an
id's next chunk is one directory entry plus a count within 64 bytes.  Reading
token ``i`` therefore touches a few bytes on each level and decodes no block.

Layout, all integers little-endian: magic ``QSTK0001``; six 64-bit counts
(documents, tokens, then the ids on levels 0 to 3); document ids (64 bits each)
and one byte each that is 0 for a null id; document starts (64 bits, one more
than documents); then per level its chunks, its bitmap and its rank directory
(32 bits per entry).
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.subwords import default_tokenizer, text_encoder
from quayside.llm.tables import materialize, read_table
from quayside.session import new_work_dir

MAGIC = b"QSTK0001"
# Closes every document.
END_ID = 2
LEVELS = 4
RANK_BITS = 512
# A file is closed once it holds this many tokens; a document is never split.
FILE_TOKENS = 16_000_000


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a Spark path, and the path on it."""
    if uri.startswith("file:"):
        uri = uri.removeprefix("file:").replace("//", "", 1) if uri.startswith("file://") else uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def encode_level(ids: np.ndarray) -> tuple[bytes, bytes, bytes, np.ndarray]:
    """Chunks, bitmap and rank directory of one level, and what goes to the next."""
    more = ids > 0xFF
    marks = np.packbits(more, bitorder="little")
    per_block = np.add.reduceat(more, np.arange(0, len(ids), RANK_BITS), dtype=np.uint32) if len(ids) else np.zeros(0, np.uint32)
    ranks = (np.cumsum(per_block) - per_block).astype("<u4")
    return (ids & 0xFF).astype(np.uint8).tobytes(), marks.tobytes(), ranks.tobytes(), ids[more] >> 8


def write_token_file(path: str, doc_ids: list[int | None], docs: list[np.ndarray]) -> None:
    """Write documents' ids to ``path``; the file appears whole or not at all."""
    ids = np.concatenate(docs) if docs else np.zeros(0, np.uint32)
    starts = np.concatenate([[0], np.cumsum([len(x) for x in docs], dtype=np.int64)]) if docs else np.zeros(1)
    counts, body, level = [len(docs), len(ids)], [], ids
    for _ in range(LEVELS):
        counts.append(len(level))
        *parts, level = encode_level(level)
        body += parts
    store, path = file_system(path)
    with store.open_output_stream(part := f"{path}.{uuid.uuid4().hex}") as out:
        out.write(MAGIC + np.array(counts, "<i8").tobytes())
        out.write(np.array([x or 0 for x in doc_ids], "<i8").tobytes())
        out.write(np.array([x is not None for x in doc_ids], np.uint8).tobytes())
        out.write(starts.astype("<i8").tobytes())
        for piece in body:
            out.write(piece)
    store.move(part, path)


class TokenFile:
    """Reads a token file in place."""

    def __init__(self, path: str):
        store, path = file_system(path)
        self._file = store.open_input_file(path)
        if self._read(0, len(MAGIC)) != MAGIC:
            raise ValueError(f"{path} is not a token file")
        self.n_docs, self.n_tokens, *sizes = map(int, np.frombuffer(self._read(8, 48), "<i8"))
        at = 56 + 17 * self.n_docs + 8
        self._levels = []
        for size in sizes:
            marks = at + size
            ranks = marks + (size + 7) // 8
            self._levels.append((at, marks, ranks))
            at = ranks + 4 * ((size + RANK_BITS - 1) // RANK_BITS)

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def _read(self, at: int, size: int) -> bytes:
        return self._file.read_at(size, at)

    def doc_ids(self) -> list[int | None]:
        ids = np.frombuffer(self._read(56, 8 * self.n_docs), "<i8")
        there = self._read(56 + 8 * self.n_docs, self.n_docs)
        return [int(x) if ok else None for x, ok in zip(ids, there)]

    def starts(self) -> np.ndarray:
        """Where each document starts among the file's tokens, and the end of the last."""
        return np.frombuffer(self._read(56 + 9 * self.n_docs, 8 * self.n_docs + 8), "<i8")

    def _rank(self, level: int, i: int) -> int:
        """How many ids before the i-th of a level go on to the next one."""
        _, marks, ranks = self._levels[level]
        if not i:
            return 0
        block = (i - 1) // RANK_BITS
        before = int.from_bytes(self._read(ranks + 4 * block, 4), "little")
        first = block * RANK_BITS
        bits = int.from_bytes(self._read(marks + first // 8, (i - first + 7) // 8), "little")
        return before + (bits & ((1 << (i - first)) - 1)).bit_count()

    def token(self, i: int) -> int:
        """The i-th id of the file."""
        if not 0 <= i < self.n_tokens:
            raise IndexError(i)
        found = 0
        for level, (chunks, marks, _) in enumerate(self._levels):
            found |= self._read(chunks + i, 1)[0] << (8 * level)
            if not self._read(marks + i // 8, 1)[0] >> (i % 8) & 1:
                break
            i = self._rank(level, i)
        return found

    def tokens(self, start: int, end: int, level: int = 0) -> np.ndarray:
        """The ids from ``start`` up to ``end``, read as one slice of each level."""
        start, end = int(start), int(end)
        chunks, marks, _ = self._levels[level]
        ids = np.frombuffer(self._read(chunks + start, end - start), np.uint8).astype("<u4")
        first = start // 8
        bits = np.frombuffer(self._read(marks + first, (end + 7) // 8 - first), np.uint8)
        more = np.unpackbits(bits, bitorder="little")[start - 8 * first:][: end - start].astype(bool)
        if more.any():
            rank = self._rank(level, start)
            ids[more] |= self.tokens(rank, rank + int(more.sum()), level + 1) << 8
        return ids


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Encode every whole text into token files under ``folder``, in ascending id order.

    Each document ends with END_ID; a null or empty text is that id alone.  Null
    document ids come first, and rows that share an id follow each other in no
    set order.  Returns one row per file: ``path``, ``n_docs``, ``n_tokens`` and
    ``start``, the tokens in all files before it.  A task that runs again writes
    files of new names, and only the files of finished tasks are listed.
    """

    def write(batches):
        encoder = text_encoder(tokenizer_file)
        ids: list[int | None] = []
        found: list[np.ndarray] = []
        size = part = 0

        def close():
            path = f"{folder}/{uuid.uuid4().hex}.tokens"
            write_token_file(path, ids, found)
            return pa.RecordBatch.from_pylist([{"path": path, "first_id": ids[0], "part": part, "n_docs": len(ids),
                                                "n_tokens": size}], schema=listing)

        for batch in batches:
            keys = batch.column(0).to_pylist()
            texts = (text or "" for text in batch.column(1).to_pylist())
            for key, encoded in zip(keys, encoder.encode(texts)):
                ids.append(key)
                found.append(np.append(encoded, np.uint32(END_ID)))
                size += len(found[-1])
                if size >= file_tokens:
                    yield close()
                    ids, found, size, part = [], [], 0, part + 1
        if ids:
            yield close()

    listing = pa.schema({"path": pa.string(), "first_id": pa.int64(), "part": pa.int64(), "n_docs": pa.int64(),
                         "n_tokens": pa.int64()})
    store, path = file_system(folder)
    store.create_dir(path)
    files = (docs.select(F.col(id_col).cast("long"), F.col(text_col)).repartitionByRange(id_col).sortWithinPartitions(id_col)
             .mapInArrow(write, "path string, first_id long, part long, n_docs long, n_tokens long"))
    # Ranges do not overlap, so the first id orders the files; one row stands for millions of tokens.
    before = Window.orderBy(F.asc_nulls_first("first_id"), "part").rowsBetween(Window.unboundedPreceding, -1)
    return materialize(files, "token-files").withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_documents(files: DataFrame) -> DataFrame:
    """Per document in the listed files: its id, global start, length and checksum.

    ``ids_crc32`` is the checksum of the ids as little-endian 32-bit integers.
    """

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                with TokenFile(row["path"]) as file:
                    starts = file.starts()
                    sums = [zlib.crc32(file.tokens(a, b).tobytes()) for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(file.doc_ids(), pa.int64()), pa.array(row["start"] + starts[:-1]),
                         pa.array(np.diff(starts)), pa.array(sums, pa.int64())],
                        names=["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (files.select("path", "start").repartition(spread)
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and list every document as read back from them."""
    folder = new_work_dir(spark, "tokens")
    return read_documents(write_tokens(read_table(spark, tables_dir, "documents"), folder, default_tokenizer()))
