import os
import random
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from quayside.llm import decontamination, near_duplicates, page_text, personal_data, quality_model, quality_votes, sharding
from quayside.llm.text_statistics import STATISTICS, text_statistics


def test_seeds_equal_the_plain_patterns():
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]

    def passes(kind, text):
        digits = re.sub("[^0-9]", "", text)
        return [True, all(int(x) <= 255 for x in text.split(".")) if kind == 1 else True,
                12 <= len(digits) <= 19 and personal_data.passes_luhn(digits), 9 <= len(digits) <= 15][kind]

    # Made-up fragments of addresses and numbers.
    parts = ["1", "25", "4", "0", ".", "@", "a", "b-", "+", " ", "(", ")", "-", "555", "é", "4111111111111111", "1.2.3.4", "x@y.z"]
    rng = random.Random(7)
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 30)))
        expected = sorted((m.start(), kind, m.end()) for kind, pattern in enumerate(patterns)
                          for m in re.finditer(pattern, text) if passes(kind, m[0]))
        assert sorted(personal_data.seed_spans(text)) == expected, text


def test_contexts_of_seeds_reveal_further_numbers(spark):
    # Made-up card numbers: the last one fails the checksum but stands where only cards stand.
    good = [n for n in range(4000_0000_0000_0000, 4000_0000_0000_0400) if personal_data.passes_luhn(str(n))][:30]
    rows = [(i, f"paid by card {n} today") for i, n in enumerate(good)] + [(99, "paid by card 4000123412341235 today"), (100, "order 1234567812345678 sent")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    masked = {row["doc_id"]: row["text"] for row in personal_data.mask_documents(docs).collect()}
    assert masked[99] == masked[0] == "paid by card [CARD] today" and masked[100] == "order 1234567812345678 sent"


def test_contexts_of_seeds_reveal_other_ways_of_writing(spark):
    # Made-up numbers and addresses.
    seeds = [(i, f"please call +1 (555) 123-{4000 + i} today or write to user{i}@example.com soon from host 10.0.0.{i} again") for i in range(30)]
    written = ["555-123-4567", "(555) 123-4567", "555.123.4567", "5551234567", "06 12 34 56 78", "447911123457"]
    rows = seeds + [(100 + i, f"please call {number} today") for i, number in enumerate(written)] + [
        (200, "write to root@localhost soon"), (201, "from host 2001:db8::1 again"), (202, "please call 3 today"), (203, "built 7771234568 parts")]
    masked = {row["doc_id"]: row["text"] for row in personal_data.mask_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {masked[100 + i] for i in range(len(written))} == {"please call [PHONE] today"}
    assert masked[200] == "write to [EMAIL] soon" and masked[201] == "from host [IP] again"
    assert masked[202] == "please call 3 today" and masked[203] == "built 7771234568 parts"


def test_statistics_equal_a_plain_count():
    rng = random.Random(3)
    for _ in range(300):
        text = "".join(rng.choices(["a", "b", "cé", " ", " ", "\n", "\t", "#!", "X", " "], k=rng.randint(0, 60)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        found = dict(zip(STATISTICS, text_statistics(text)))
        assert (found["n_words"], found["word_chars"], found["n_repeat_words"], found["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(inside), len(lines) - len(set(lines)))


def test_posteriors_follow_the_rules_that_agree():
    bad, good, abstain = quality_votes.BAD, quality_votes.GOOD, quality_votes.ABSTAIN
    patterns = np.array([[good] * 4, [bad, bad, good, abstain], [abstain] * 4])
    posterior = quality_votes.fit_posteriors(patterns, np.array([900.0, 100.0, 5.0]))
    assert posterior[0] > 0.9 and posterior[1] < 0.1 and posterior[2] > 0.5


def test_abstaining_is_no_proof_of_a_bad_document():
    bad, good, abstain = quality_votes.BAD, quality_votes.GOOD, quality_votes.ABSTAIN
    patterns = np.array([[good] * 6, [bad, bad, bad, abstain, abstain, abstain], [good, good, good, abstain, abstain, abstain]])
    posterior = quality_votes.fit_posteriors(patterns, np.array([9000.0, 1000.0, 5.0]))
    assert posterior[1] < 0.1 and posterior[2] > 0.9


def test_held_out_documents_are_scored_right(spark):
    tables = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    scored = quality_model.score_quality(spark, tables).join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").where("held_out")
    right = [row["predicted"] == row["quality"] for row in scored.collect()]
    assert len(right) > 50 and sum(right) >= 0.95 * len(right)


def test_one_more_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(20_000)
    for n in (1, 8, 100):
        rows = keys.select(sharding.jump_shard(keys["id"], n), sharding.jump_shard(keys["id"], n + 1)).collect()
        moved = [new for old, new in rows if new != old]
        assert set(moved) == {n} and abs(len(moved) - 20_000 / (n + 1)) < 5 * (20_000 / (n + 1)) ** 0.5
        assert max(Counter(old for old, _ in rows).values()) < 1.5 * 20_000 / n


def test_columns_named_like_helpers_stay(spark):
    rows = spark.createDataFrame([(1, "call +1 (555) 123-4567", "a", "b")], "doc_id long, text string, _text string, learnt string")
    assert tuple(personal_data.mask_documents(rows).first()) == (1, "call [PHONE]", "a", "b")
    assert sharding.number_slots(spark.range(1).selectExpr("0 shard", "7 _part", "8 _rows")).first().asDict() == {
        "shard": 0, "_part": 7, "_rows": 8, "slot": 0}


def test_slots_have_no_gaps(spark):
    rows = sharding.number_slots(spark.range(0, 1000, 1, 7).selectExpr("id", "int(id % 3) shard")).collect()
    for shard in range(3):
        assert sorted(row["slot"] for row in rows if row["shard"] == shard) == list(range(sum(row["shard"] == shard for row in rows)))


def test_edited_items_are_found_down_to_the_least_similarity():
    rng = random.Random(5)
    items = tuple((i, " ".join(f"w{rng.randint(0, 400)}" for _ in range(rng.randint(8, 60)))) for i in range(60))
    index = decontamination.LeakIndex(items)
    for _ in range(200):
        item, text = rng.choice(items)
        edited = text.split()
        edited[rng.choice([0, -1, rng.randrange(len(edited))])] = "changed"
        doc = [f"x{i}" for i in range(30)] + edited + [f"y{i}" for i in range(30)]
        own, best = Counter(zip(*(text.split()[k:] for k in range(5)))), 0.0
        for start in range(len(doc) - len(edited) + 1):
            window = Counter(zip(*(doc[start:start + len(edited)][k:] for k in range(5))))
            best = max(best, (window & own).total() / (window | own).total())
        found = [x["similarity"] for x in index.search(" ".join(doc)) if x["item_id"] == item]
        assert found == ([best] if best >= 0.8 else [])


@pytest.mark.parametrize("cell_rows", [128, 4])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(near_duplicates, "CELL_ROWS", cell_rows)
    rng = random.Random(11)
    base = [f"w{i}" for i in range(80)]
    texts = ["", "short text", "Short TEXT", "lone"]
    for _ in range(250):  # one large group of near copies with chains and outliers
        words = list(base)
        for _ in range(rng.choice([1, 2, 3, 6])):
            words[rng.randrange(80)] = f"e{rng.randint(0, 9)}"
        texts.append(" ".join(words))
    sets = [{tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if (w := text.lower().split()) else set() for text in texts]
    expected = list(range(len(texts)))
    for _ in texts:
        before = list(expected)
        for a in range(len(texts)):
            for b in range(a):
                if expected[a] != expected[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    low, high = sorted((expected[a], expected[b]))
                    expected = [low if x == high else x for x in expected]
        if before == expected:
            break
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row["doc_id"]: row for row in near_duplicates.group_documents(docs).collect()}
    assert [found[i]["component_id"] for i in range(len(texts))] == expected
    assert all(found[i]["n_shingles"] == len(sets[i]) and found[i]["kept"] == (expected[i] == i) for i in found)


def test_similar_sets_share_a_rare_key():
    random = np.random.default_rng(8)
    counts_of = random.integers(1, 50, 1000)
    met = 0
    for _ in range(3000):
        size, percent = int(random.integers(1, 300)), int(random.choice([80, 85]))
        a = random.choice(1000, size, replace=False)
        b = np.union1d(random.permutation(a)[int(random.integers(0, size // 5 + 1)):], random.choice(1000, int(random.integers(0, size // 8 + 1))))
        both = len(np.intersect1d(a, b))
        if 100 * both < percent * (len(a) + len(b) - both):
            continue
        entered = []
        for found in (a, b):
            order = found[np.lexsort((found, counts_of[found]))]
            keys, sides = near_duplicates.rare_keys(order.astype(np.uint64), counts_of[order] + 1, percent)
            entered.append(dict(zip(keys.tolist(), sides.tolist())))
        shared = entered[0].keys() & entered[1].keys()
        assert any(entered[0][key] | entered[1][key] == 3 for key in shared)
        met += 1
    assert met > 500


def test_pairs_at_the_least_similarity_share_a_key():
    assert near_duplicates.chunks_for(85) == 7
    rng = np.random.default_rng(1)
    for percent in (80, 85):
        chunks, found = near_duplicates.chunks_for(percent), 0
        for _ in range(1000):
            keys = rng.integers(0, 2**63, 200, np.uint64)
            n = 200 * (100 - percent) // 200  # each set lacks so many of the shingles
            pair = np.stack([np.frombuffer(near_duplicates.signature(x, chunks), "<u2") for x in (keys[n:], keys[:200 - n])])
            found += bool(np.equal(*near_duplicates.chunk_keys(pair)).any())
        assert found >= 998


def test_corpus_drops_copies_with_a_fifth_more_text(spark):
    words = [f"w{i}" for i in range(104)]
    texts = [" ".join(words), " ".join(words + [f"x{i}" for i in range(23)]), " ".join(words + [f"y{i}" for i in range(30)])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [row["doc_id"] for row in corpus_pipeline.drop_near_duplicates(spark, docs, "").orderBy("doc_id").collect()] == [0, 2]


def test_main_text_of_a_page():
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a>Home</a></nav>
      <div class="cookie-notice">We use cookies</div><h1>Head&amp;line</h1><p>First <b>bo</b>ld &lt;one&gt;<br>next</p>
      <script>var x = "</p>";</script><form>Name <input></form><p>Last.</p><div id=comments><p>Nice!</p></div><footer>(c)</footer>"""
    assert page_text.extract(page, {"p": 0.0, "h1": 0.0, "br": 0.0}) == "Head&line First bold <one> next Last."
    assert page_text.extract("<p>cut <b>off<di", {"p": 0.0, "b": 0.0}) == "cut off"


def test_forms_are_left_out_unless_they_hold_the_content():
    text = "one two three four five six seven eight"
    assert page_text.extract(f"<body><form action=/page/><p>{text}</p><input name=q></form></body>", {}) == text
    assert page_text.extract(f"<form action=/search/>Search here <input></form><p>{text}</p>", {}) == text
    assert page_text.extract(f"<p>{text}<br/>next<img alt='a b'/> <div <p>last</p>", dict.fromkeys(["p", "br", "img"], 0.0)) == f"{text} next last"


def test_head_without_closing_tag_ends_at_the_content():
    for start in ("<body><p>", "<p>", "<body>", ""):
        assert page_text.extract(f"<html><head><meta charset=utf-8><title>T</title>\n{start}Some text here", {}) == "Some text here"


def test_names_of_wrappers_and_topics_drop_no_content():
    text = "one two three four five six seven eight nine ten"
    for name in ("content has-sidebar", "no-sidebar", "page sidebar"):
        assert page_text.extract(f"<div class='{name}'><p>{text}</p><div class=ad-slot>Buy now</div></div>", {}) == text
    page = f"<p>{text}</p><section id='share-price'><p>It rose again.</p></section><div class='share-buttons'>Post this</div>"
    assert page_text.extract(page, {"p": 0.0, "section": 0.0}) == f"{text} It rose again."
    assert page_text.extract(f"<div class=comments><article>{text}</article></div><p>{text} {text}</p>", {}) == f"{text} {text} {text}"
    assert page_text.extract(f"<div class=ad>{text} {text}</div><article>{text}</article>", {}) == text
