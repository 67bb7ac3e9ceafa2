"""The audit compared with a plain count over all texts."""

import random
import re
from collections import Counter, defaultdict

from quayside.llm import source_divergence


def plain_audit(rows, min_documents, top_terms):
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        groups[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    expected = set()
    for lang in docs:
        kept = [term for term, n in docs[lang].items() if n >= min_documents]

        def shares(counts):
            total = sum(counts[term] for term in kept)
            return [1 + 1_000_000_000 * (counts[term] + 2) // (total + 2 * len(kept)) for term in kept]

        own = {source: counts for (other, source), counts in groups.items() if other == lang}
        all_shares = shares(sum(own.values(), Counter()))
        by_source = {source: shares(counts) for source, counts in own.items()}
        for source, p in by_source.items():
            pairs = [(-sum((x - y) ** 2 // (x + y) for x, y in zip(p, q)), item.encode(), item) for item, q in by_source.items() if item != source]
            typical = [(-((x - y) ** 2 // (x + y)), term.encode(), term) for x, y, term in zip(p, all_shares, kept) if own[source][term] and x > y]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(typical)[:top_terms])):
                expected |= {(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, 1)}
    return expected


def check(spark, rows, min_documents=10, top_terms=10):
    found = source_divergence.audit(spark.createDataFrame(rows, "text string, lang string, source string"), min_documents, top_terms).collect()
    assert set(map(tuple, found)) == plain_audit(rows, min_documents, top_terms)
    assert len(found) == len(set(map(tuple, found)))


def test_audit_equals_a_plain_count(spark, monkeypatch):
    rng = random.Random(2)
    vocabulary = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(120)] + ["Été", "漢字", "ß", "É", "K"]
    rows = []
    for i in range(600):
        words = rng.choices(vocabulary[i % 7:], k=rng.randint(0, 30))
        rows.append((rng.choice([" ", "-", "1", "\x00"]).join(w.upper() if rng.random() < 0.1 and w.isascii() else w for w in words),
                     rng.choice(["en", "en", "de"]), f"s{rng.choice([0, 0, 0, rng.randint(0, 30)])}"))
    rows += [(None, "en", "silent"), ("", None, None), ("lonely", "fr", "s1"), ("x", "fr", "s2"), ("word " * 50_000, "en", "s0")]
    check(spark, rows)
    # Small cells, so that each language has several blocks of sources and of terms.
    monkeypatch.setattr(source_divergence, "SOURCES_AT_ONCE", 4)
    monkeypatch.setattr(source_divergence, "TERMS_AT_ONCE", 16)
    check(spark, rows, min_documents=3, top_terms=4)


def test_no_documents(spark):
    assert source_divergence.audit(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
