"""Encoding whole texts with a subword tokenizer, one lookup per distinct piece.

Subword merges never cross the borders at which a tokenizer splits its input,
so the ids of a text are the ids of its space-separated pieces in order.  Each
worker remembers the ids of pieces it has met and hands only new ones to the
tokenizers library.  Texts for which that would not be exact are encoded whole.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np

# Pieces one worker remembers, about 250 MB; later ones are encoded again each time.
MEMORY_PIECES = 1_000_000
# The library's result for a piece takes about 1 kB until its ids are copied.
NEW_PIECES_AT_ONCE = 10_000
BATCH_CHARS = 2_000_000
_PIECE = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
_OTHER_SPACE = re.compile(r"[^\S \n]")


class _Numbers(dict):
    """Piece to its number; a new piece takes the next number."""

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        return number


class PieceEncoder:
    """Encodes lists of pieces; ``encode_pieces`` maps new pieces to their id lists."""

    def __init__(self, encode_pieces: Callable[[list[str]], Iterable[list[int]]], memory: int = MEMORY_PIECES):
        self._encode_pieces = encode_pieces
        self._memory = memory
        self._numbers = _Numbers()
        self._ids = np.zeros(0, np.uint32)
        self._starts = np.zeros(1, np.int64)

    def encode(self, texts: list[list[str]]) -> list[np.ndarray]:
        known = len(self._numbers)
        numbered = [np.fromiter(map(self._numbers.__getitem__, pieces), np.int64, len(pieces)) for pieces in texts]
        if len(self._numbers) > known:
            new = list(islice(reversed(self._numbers), len(self._numbers) - known))[::-1]
            ids = [x for start in range(0, len(new), NEW_PIECES_AT_ONCE) for x in self._encode_pieces(new[start : start + NEW_PIECES_AT_ONCE])]
            self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum([len(x) for x in ids])])
            self._ids = np.concatenate([self._ids, np.fromiter((i for x in ids for i in x), np.uint32)])
        encoded = [self._gather(numbers) for numbers in numbered]
        while len(self._numbers) > self._memory:
            self._numbers.popitem()
        self._starts = self._starts[: len(self._numbers) + 1]
        self._ids = self._ids[: self._starts[-1]]
        return encoded

    def _gather(self, numbers: np.ndarray) -> np.ndarray:
        starts = self._starts[numbers]
        lengths = self._starts[numbers + 1] - starts
        ends = np.cumsum(lengths)
        return self._ids[np.repeat(starts - ends + lengths, lengths) + np.arange(int(lengths.sum()))]


class TextEncoder:
    """A tokenizer file applied to whole texts, without added special tokens.

    The special tokens' own strings in a text are encoded as the library does
    by default, as those tokens.
    """

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # the tasks already use every core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        parts = json.loads(self._tokenizer.to_str())
        splitter = parts["pre_tokenizer"] or {}
        # Such a splitter never joins what stands before a space or line end with what follows.
        self._in_pieces = (splitter.get("type") == "ByteLevel" and splitter["use_regex"]
                           and not splitter["add_prefix_space"] and not parts["normalizer"])
        self._special = [token["content"] for token in parts["added_tokens"]]
        self._pieces = PieceEncoder(self._encode_whole)

    def _encode_whole(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _pieces_of(self, text: str) -> list[str] | None:
        exact = self._in_pieces and not _OTHER_SPACE.search(text) and not any(x in text for x in self._special)
        return _PIECE.findall(text) if exact else None

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids of each text in order, as unsigned 32-bit integers."""
        for batch in in_batches(texts):
            split = [self._pieces_of(text) for text in batch]
            ids = iter(self._pieces.encode([pieces for pieces in split if pieces is not None]))
            for text, pieces in zip(batch, split):
                yield np.array(self._encode_whole([text])[0], np.uint32) if pieces is None else next(ids)


def in_batches(texts: Iterable[str]) -> Iterator[list[str]]:
    """Lists of whole texts of about BATCH_CHARS characters together, one text at least."""
    batch: list[str] = []
    size = 0
    for text in texts:
        batch.append(text)
        size += len(text)
        if size >= BATCH_CHARS:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


@lru_cache(maxsize=1)
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """One encoder per worker process and file, kept over its tasks."""
    return TextEncoder(tokenizer_file)


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
