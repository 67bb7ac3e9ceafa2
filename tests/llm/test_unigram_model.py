"""A unigram model with byte fallback, written by hand, on both libraries."""

import random
import struct

import numpy as np
import pytest
import sentencepiece

from quayside.llm.piece_models import BYTE, CONTROL, MARKER, NORMAL, UNIGRAM, UNKNOWN, PieceModel, encode_documents


def _varint(n: int) -> bytes:
    return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + _varint(n >> 7)


def _field(number: int, value: int | float | bytes) -> bytes:
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value) if isinstance(value, int) else _varint(number << 3 | 2) + _varint(len(value)) + value


def _write_model(path: str, trim: int) -> str:
    pieces = [("<unk>", 0.0, UNKNOWN), ("<s>", 0.0, CONTROL), ("</s>", 0.0, CONTROL)] + [(f"<0x{b:02X}>", 0.0, BYTE) for b in range(256)]
    words = [MARKER, *"abcdehlnort", "th", "he", "the", f"{MARKER}the", f"{MARKER}a", "an", "and", f"{MARKER}and", "hello", "lo", "or", "tor", "é"]
    pieces += [(word, -9.0 + len(word) + 0.01 * i, NORMAL) for i, word in enumerate(words)]
    content = b"".join(_field(1, _field(1, piece.encode()) + _field(2, score) + _field(3, kind)) for piece, score, kind in pieces)
    content += _field(2, _field(3, UNIGRAM) + _field(35, 1)) + _field(3, _field(1, b"identity") + _field(3, 1) + _field(4, trim) + _field(5, 1))
    with open(path, "wb") as file:
        file.write(content)
    return path


@pytest.mark.parametrize("trim", [0, 1])
def test_unigram_ids_equal_those_of_the_reference_library(spark, tmp_path, trim):
    path = _write_model(str(tmp_path / "unigram.model"), trim)
    chance = random.Random(5)
    parts = ["the", "hello", "and", "a", "tor", "é", "漢字", "😀", "  ", " ", "xyz", "\n", "theand"]
    texts = ["", "the", " the  and ", *("".join(chance.choices(parts, k=chance.randrange(1, 40))) for _ in range(300))]
    model, reference = PieceModel(path), sentencepiece.SentencePieceProcessor(model_file=path)
    found = list(model.encode(texts))
    assert [ids.tolist() for ids, _ in found] == reference.encode(texts)
    assert sum(differ for _, differ in found) == 0
    for text, (ids, _) in zip(texts, found):
        assert model.decode(np.array(ids)) == (" ".join(part for part in text.split(" ") if part) if trim else text)
    rows = encode_documents(spark.createDataFrame([(1, "the and é"), (2, None)], "doc_id long, text string"), path).collect()
    assert {r.doc_id: r.piece_ids for r in rows} == {1: reference.encode("the and é"), 2: []}
