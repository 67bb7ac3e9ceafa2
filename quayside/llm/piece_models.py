"""SentencePiece models run by the tokenizers library.

The model file is a protocol buffer.  Its pieces, scores and normaliser are read
directly and rebuilt as a tokenizers pipeline: normalise, put the marker ``▁``
for each space and before the text, then unigram scores or pair merges, with
unknown characters spelt as bytes.  Since no piece holds a marker after another
character, texts are encoded piece by piece between markers, and each distinct
piece is compared with the sentencepiece library once.  Texts of models that trim
or replace characters are encoded and compared whole.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from quayside.llm.subwords import PieceEncoder, in_batches
from quayside.llm.tables import add_columns, read_table

MARKER = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2
# Pieces one worker remembers, about 70 MB.
MEMORY_PIECES = 300_000
_BETWEEN_MARKERS = re.compile(f"{MARKER}*[^{MARKER}]+|{MARKER}+")


def _fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """(field number, value) pairs of one protocol-buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 0x7F) << shift
            shift += 7
            if byte < 0x80:
                return value

    while at < len(message):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
            continue
        size = {1: 8, 5: 4}.get(kind) or varint()
        value = message[at : at + size]
        at += size
        yield number, struct.unpack("<f", value)[0] if kind == 5 else value


class PieceModel:
    """One SentencePiece model; raises ValueError for a kind that is neither unigram nor BPE."""

    def __init__(self, model_file: str, threads: int = 1):
        with open(model_file, "rb") as file:
            content = file.read()
        pieces, trainer, normaliser = [], {}, {}
        for number, value in _fields(content):
            if number == 1:
                pieces.append(dict(_fields(value)))
            elif number == 2:
                trainer = dict(_fields(value))
            elif number == 3:
                normaliser = dict(_fields(value))
        self.pieces = [piece[1].decode() for piece in pieces]
        self.kinds = [piece.get(3, NORMAL) for piece in pieces]
        self._scores = [piece.get(2, 0.0) for piece in pieces]
        self._kind = trainer.get(3, UNIGRAM)
        if self._kind not in (UNIGRAM, BPE):
            raise ValueError(f"{model_file}: only unigram and BPE models are supported")
        self._byte_fallback = bool(trainer.get(35, 0))
        self._charsmap = normaliser.get(2, b"")
        self._prefix = bool(normaliser.get(3, 1))
        self._trim = bool(normaliser.get(4, 1))
        os.environ["TOKENIZERS_PARALLELISM"] = "true" if threads > 1 else "false"
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        import sentencepiece

        self._reference = sentencepiece.SentencePieceProcessor(model_proto=content)
        self._tokenizer = self._build()
        self._apart = self._prefix and not self._charsmap and not self._trim and not any(
            MARKER in piece.lstrip(MARKER) for piece in self.pieces)
        self._by_piece = PieceEncoder(self._encode_new, MEMORY_PIECES)
        self._corrected: set[str] = set()
        self._bytes = [bytes([int(piece[1:-1], 16)]) if kind == BYTE else b"" if kind == CONTROL
                       else " ⁇ ".encode() if kind == UNKNOWN else piece.replace(MARKER, " ").encode()
                       for piece, kind in zip(self.pieces, self.kinds)]

    def _build(self):
        """The tokenizer for normalised text, in which markers stand for spaces."""
        from tokenizers import Tokenizer, models

        unknown = self.kinds.index(UNKNOWN)
        if self._kind == UNIGRAM:
            return Tokenizer(models.Unigram(list(zip(self.pieces, self._scores)), unknown, self._byte_fallback))
        ids = {piece: i for i, piece in enumerate(self.pieces)}
        usable = {piece for piece, kind in zip(self.pieces, self.kinds) if kind in (NORMAL, USER_DEFINED)}
        joined = sorted((piece for piece in usable if len(piece) > 1), key=lambda piece: (-self._scores[ids[piece]], ids[piece]))
        merges = [(piece[:cut], piece[cut:]) for piece in joined for cut in range(1, len(piece))
                  if piece[:cut] in usable and piece[cut:] in usable]
        return Tokenizer(models.BPE(ids, merges, unk_token=self.pieces[unknown], fuse_unk=True, byte_fallback=self._byte_fallback))

    def normalise(self, text: str) -> str:
        """The text as the model sees it, with markers for spaces."""
        if self._charsmap:
            from tokenizers import normalizers

            text = normalizers.Precompiled(self._charsmap).normalize_str(text)
        if self._trim:
            text = re.sub(" +", " ", text).strip(" ")
        return (MARKER if self._prefix and text else "") + text.replace(" ", MARKER)

    def _encode_new(self, pieces: list[str]) -> list[list[int]]:
        ids = [found.ids for found in self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        expected = self._reference.encode([piece[1:].replace(MARKER, " ") for piece in pieces], num_threads=1)
        for i, (piece, own, other) in enumerate(zip(pieces, ids, expected)):
            if own != other and len(piece) > 1:  # a marker alone would be an empty text to the reference
                ids[i] = other
                self._corrected.add(piece)
        return ids

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, int]]:
        """Per text its ids and a count of differences from the reference library.

        Where texts can be taken apart at markers, the count tells pieces that took
        the reference's ids; elsewhere it is 1 for a text whose ids differ from them.
        """
        for batch in in_batches(texts):
            if not self._apart:
                whole = self._tokenizer.encode_batch_fast([self.normalise(text) for text in batch], add_special_tokens=False)
                for found, expected in zip(whole, self._reference.encode(batch, num_threads=1)):
                    yield np.array(found.ids, np.uint32), int(found.ids != expected)
                continue
            split = [_BETWEEN_MARKERS.findall(self.normalise(text)) for text in batch]
            for pieces, ids in zip(split, self._by_piece.encode(split)):
                yield ids, sum(map(self._corrected.__contains__, pieces)) if self._corrected else 0

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; the space that encoding put before it is taken off."""
        text = b"".join(map(self._bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text.removeprefix(" ") if self._prefix else text

    def to_tokenizer_json(self) -> str:
        """The whole pipeline as a tokenizers file, with normaliser and decoder."""
        from tokenizers import Tokenizer, decoders, normalizers

        steps = [normalizers.Precompiled(self._charsmap)] if self._charsmap else []
        steps += [normalizers.Replace(" ", MARKER)] + [normalizers.Prepend(MARKER)] * self._prefix
        tokenizer = Tokenizer.from_str(self._tokenizer.to_str())
        tokenizer.normalizer = normalizers.Sequence(steps)
        tokenizer.decoder = decoders.Sequence([decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse(),
                                               decoders.Strip(" ", int(self._prefix), 0)])
        return tokenizer.to_str()


@lru_cache(maxsize=1)
def piece_model(model_file: str) -> PieceModel:
    """One model per worker process, with as many threads as the task has cores."""
    task = TaskContext.get()
    return PieceModel(model_file, task.cpus() if task else 1)


def default_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(docs: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` plus the ids of each whole text and checks on them.

    ``n_pieces`` and ``ids_crc32`` (over little-endian 32-bit ids) describe
    ``piece_ids``; ``round_trip`` tells whether decoding gives the text back and
    ``n_corrected`` how many pieces took the reference library's ids.  A model that
    normalises texts keeps its own ids, and there ``n_corrected`` is 1 for a text that
    the reference encodes differently.  A null text counts as empty and has no ids.
    """

    def encode(column):
        model = piece_model(model_file)
        texts = [text or "" for text in column.to_pylist()]
        found = list(model.encode(texts))
        same = [model.decode(ids) == text.replace(MARKER, " ") for text, (ids, _) in zip(texts, found)]
        return ([ids.astype(np.int32) for ids, _ in found], [len(ids) for ids, _ in found],
                [zlib.crc32(ids.astype("<u4").tobytes()) for ids, _ in found], same, [n for _, n in found])

    return add_columns(docs, [text_col], encode,
                       "piece_ids array<int>, n_pieces long, ids_crc32 long, round_trip boolean, n_corrected long")


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded by the SentencePiece model and decoded again."""
    return encode_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"), default_model()).drop("text")
