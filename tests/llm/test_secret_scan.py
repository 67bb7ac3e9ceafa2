"""Credentials found by DataFrame functions, compared with Python's regular expressions.

All credentials here are made up for the tests.
"""

import random
import re
from hashlib import sha256

from quayside.llm import secret_scan

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS, HEX = re.compile("AKIA[A-Z0-9]+"), re.compile("[0-9a-f]+")


def plain_spans(text):
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text) if len(m[0]) >= 24]
    return sorted(found)


def listed(spans):
    return ",".join(f"{secret_scan.KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def report(spark, tmp_path, rows):
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    return secret_scan.secret_report(spark, str(tmp_path)).collect()


def test_fixed_patterns_equal_plain_ones(spark, tmp_path):
    rng = random.Random(5)
    parts = ["password", "Token", "api_key", "SECRET", "passwd", ":", "=", " ", '"', "'", "abc", "x9", "AKIA", "ABCDEFGH", "0123456789ab", "é", "😀", "\n", "K"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 40))), f"s{i % 3}") for i in range(1500)]
    rows += [(2000, None, None), (2001, "", "s"), (2001, "token=abcdefg", "s"), (None, "token=abcdefg", "s"), (2002, "0a1b2c" * 30_000 + " token: short " + "f" * 24, "s")]
    found = report(spark, tmp_path, rows)
    expected = sorted((str(i), listed(plain_spans(text))) for i, text, _ in rows)
    by_digest = {sha256(spans.encode()).hexdigest(): spans for _, spans in expected}
    assert sorted((str(row["doc_id"]), by_digest.get(row["base_sha256"])) for row in found) == expected
    for row in found:
        kinds = [span.split(":")[0] for span in by_digest[row["base_sha256"]].split(",")]
        assert [row["n_assign"], row["n_access"], row["n_hex"]] == [kinds.count(kind) for kind in secret_scan.KINDS]
        assert set(by_digest[row["base_sha256"]].split(",")) <= set(row["spans"].split(","))


def test_values_of_one_owner_are_live_and_shared_ones_examples(spark, tmp_path):
    own, example = "auth_key auth: q8Zt71LmX0pR", "auth: EXAMPLEa1b2c3d4"
    rows = [(i, example, f"s{i}") for i in range(5)] + [(10, own, "s1"), (11, own, "s1"), (12, "password=Q9w8E7r6T5y4", "s2"), (13, "auth: aaaaaaaaaaaaaaa1", "s3")]
    rows += [(20 + i, "token = changeme", f"s{i}") for i in range(3)]
    found = {row["doc_id"]: (row["spans"], row["n_live"], row["n_copied"]) for row in report(spark, tmp_path, rows)}
    assert {found[i] for i in range(5)} == {("", 0, 0)} and found[13] == ("", 0, 0)
    assert found[10] == found[11] == ("assign:9:27", 1, 0)
    assert found[12] == ("assign:0:21", 1, 0) and found[20] == ("assign:0:16", 0, 1)


def test_a_value_in_most_rows_is_joined_in_parts(spark):
    from quayside.llm import tables
    rows = spark.range(9000).selectExpr("id", "if(id % 3 = 0, id, -1) k")
    values = rows.select("k").distinct().selectExpr("k", "k * 2 v")
    joined = tables.join_spread(rows, values, "k", "id")
    assert joined.columns == ["k", "id", "v"]
    assert sorted(map(tuple, joined.collect())) == sorted((i if i % 3 == 0 else -1, i, 2 * i if i % 3 == 0 else -2) for i in range(9000))
