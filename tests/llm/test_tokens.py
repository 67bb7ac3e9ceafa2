import zlib

import numpy as np
import pytest

from quayside.llm import piece_models, subwords, token_counts, token_files

# Made-up texts around spaces, special tokens and rare characters.
TEXTS = ["a  b\n\n c", "x\t  y", " ", "", "it's <|endoftext|> a", "a  b", "<s> </s> ▁▁ x", "aaaa漢 😀", "\x00 ''... 12 34", "The cat, the hat."]


def test_piecewise_encoding_equals_the_library():
    from tokenizers import Tokenizer
    encoder, library = subwords.TextEncoder(subwords.default_tokenizer()), Tokenizer.from_file(subwords.default_tokenizer())
    for _ in range(2):  # the second time from memory
        assert [x.tolist() for x in encoder.encode(TEXTS)] == [library.encode(t, add_special_tokens=False).ids for t in TEXTS]


def test_small_memory_changes_nothing():
    encoder = subwords.PieceEncoder(lambda pieces: [list(map(ord, piece)) for piece in pieces], memory=2)
    for texts in ([["ab", "c"], []], [["d", "ab", "d"]], [["c"]]):
        assert [x.tolist() for x in encoder.encode(texts)] == [list(map(ord, "".join(pieces))) for pieces in texts]


def test_piece_model_equals_sentencepiece_and_decodes():
    import sentencepiece
    model = piece_models.PieceModel(piece_models.default_model())
    reference = sentencepiece.SentencePieceProcessor(model_file=piece_models.default_model())
    for text, (ids, corrected) in zip(TEXTS, model.encode(TEXTS)):
        assert ids.tolist() == reference.encode(text) and not corrected
        assert model.decode(ids) == text.replace("▁", " ")


@pytest.mark.parametrize("top", [3, 200, 70_000, 2**32 - 1])
def test_token_file_gives_every_token(tmp_path, top):
    docs = [np.random.default_rng(n).integers(0, top, n).astype(np.uint32) for n in (700, 1, 0, 1536, 513)]
    path = f"{tmp_path}/x.tokens"
    token_files.write_token_file(path, [4, None, 6, 7, 8], docs)
    with token_files.TokenFile(path) as file:
        starts = file.starts()
        assert file.doc_ids() == [4, None, 6, 7, 8]
        assert all((file.tokens(a, b) == doc).all() for a, b, doc in zip(starts[:-1], starts[1:], docs))
        assert [file.token(i) for i in range(file.n_tokens)] == np.concatenate(docs).tolist()
        with pytest.raises(IndexError):
            file.token(file.n_tokens)


def test_written_documents_follow_each_other_by_id(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i} " * (i % 5)) for i in range(40, 0, -1)], "doc_id long, text string")
    files = token_files.write_tokens(docs, f"{tmp_path}/tokens", subwords.default_tokenizer(), file_tokens=50)
    rows = sorted(map(tuple, token_files.read_documents(files).collect()))
    encoder, start = subwords.TextEncoder(subwords.default_tokenizer()), 0
    for (doc_id, at, n, checksum), ids in zip(rows, encoder.encode(f"text {i} " * (i % 5) for i in range(1, 41))):
        ids = np.append(ids, 2).astype("<u4")
        assert (at, n, checksum) == (start, len(ids), zlib.crc32(ids.tobytes())), doc_id
        start += n


def test_histogram_answers_every_limit(spark):
    lengths = [0, 3, 3, 300, 5000, 7]
    table = token_counts.length_histogram(spark.createDataFrame([(n,) for n in lengths], "length long")).collect()
    assert sorted(row["length"] for row in table) == sorted(set(lengths))
    for row in table:
        limit = row["length"]
        assert row["n_docs"] == lengths.count(limit) and row["n_longer"] == sum(n > limit for n in lengths)
        assert row["n_tokens"] == sum(n for n in lengths if n <= limit)
        assert row["n_truncated_tokens"] == sum(min(n, limit) for n in lengths)
