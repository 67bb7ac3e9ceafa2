"""Personal data found by fixed patterns and by contexts learnt from them.

Fixed patterns find emails, IP addresses, payment cards and phone numbers: the
seeds.  Everything else with an @ or with as many digits as a number of some kind
has is proposed as a further mention, however it is written.  Seeds and proposals
form a graph with the words around them: a context is trusted by the share of its
identifiers that are trusted, an identifier by its best context.  A few rounds of
scoring spread trust from the seeds; proposals that end up trusted are added to
the seeds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.tables import add_columns, free_name, materialize, read_table

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
TRUSTED = 0.8
# Doubtful identifiers assumed in every context, so that rare contexts prove little.
DOUBT = 2

# An email is found from its @ on; what stands before it is taken from the left.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*\Z")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Proposals: an earlier pattern has the first claim on its characters.  The first
# ones part numbers that stand side by side; the last one takes any run of digits,
# with short groups before it.
_PROPOSED_EMAILS = (
    re.compile(r"[^\s@<>()\[\],;:\"']{1,64}+(?:@| at |\(at\)|\[at\])[A-Za-z0-9-]+(?:(?:\.| dot )[A-Za-z0-9-]+)+"),
    re.compile(r"[^\s@<>()\[\],;:\"']{0,64}+@[^\s@<>()\[\],;:\"']*\w"),
)
_PROPOSED_IPS = (
    re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])"),
    re.compile(r"(?<![0-9])[0-9]{1,3}(?:(?:\[\.\]|\(\.\)|\[dot\]| dot )[0-9]{1,3}){3}(?![0-9])"),
)
_PROPOSED_NUMBERS = (
    re.compile(r"(?<![0-9])(?:[0-9]{12,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])"),
    re.compile(r"\+?[0-9]{1,3}[ -]?\([0-9]{3}\)[ -]?[0-9]{3}-[0-9]{4}(?![0-9])"),
    re.compile(r"(?:[+(]{0,2}[0-9]{1,4}\)? )*[+(]{0,2}[0-9](?:[^\s@]*[0-9])?"),
)
# Digits that a card and a phone number have, the latter also without its area.
_SIZES = {2: range(12, 20), 3: range(7, 16)}
_MENTION = "start int, kind int, end int, identifier string, before string, after string, seed boolean"


def _digits(text: str) -> str:
    return "".join(filter(str.isdecimal, text))


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def seed_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """(start, kind, end) of every seed, kind by kind; each kind is leftmost and non-overlapping."""
    last = 0
    for found in _DOMAIN.finditer(text):
        at = found.start()
        local = at
        while local > last and (step := _LOCAL.search(text[max(last, local - 64) : local]).group()):
            local -= len(step)
        if local < at:
            last = found.end()
            yield local, 0, last
    for found in _IP.finditer(text):
        if all(int(part[-4:]) <= 255 and len(part.lstrip("0")) <= 3 for part in found[0].split(".")):
            yield found.start(), 1, found.end()
    for found in _CARD.finditer(text):
        digits = _digits(found[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            yield found.start(), 2, found.end()
    for found in _PHONE.finditer(text):
        if 9 <= len(_digits(found[0])) <= 15:
            yield found.start(), 3, found.end()


def _context(words: list[str]) -> str:
    return re.sub(r"[0-9]+", "0", words[0].lower())[:40] if words else ""


def _possible_kinds(number: str) -> list[int]:
    return [kind for kind, sizes in _SIZES.items() if len(_digits(number)) in sizes]


def proposed_spans(text: str, seeds: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """(start, kind, end) of what may be personal data outside the seeds, once for each kind it may be."""
    taken = sorted((start, end) for start, _, end in seeds)
    for kinds, patterns in ((lambda _: [0], _PROPOSED_EMAILS), (lambda _: [1], _PROPOSED_IPS), (_possible_kinds, _PROPOSED_NUMBERS)):
        for pattern in patterns:
            at, found = 0, []
            for start, end in [*taken, (len(text), len(text))]:
                for match in pattern.finditer(text, at, max(at, start)):
                    if possible := kinds(match[0]):
                        found.append(match.span())
                        yield from ((match.start(), kind, match.end()) for kind in possible)
                at = max(at, end)
            taken = sorted(taken + found)


def mentions(text: str | None) -> list[dict]:
    """Seeds and proposals of one text with their identifier and the words around them.

    A word around a mention is taken up to 60 characters away and cut to its first
    40, so that longer words with the same start count as one context.
    """
    text = text or ""
    seeds = sorted(seed_spans(text)) if re.search("[0-9@]", text) else []
    found = [(*span, True) for span in seeds]
    if re.search("[0-9@]| at |[(\\[]at", text):
        found += [(*span, False) for span in proposed_spans(text, seeds)]
    return [{"start": start, "kind": kind, "end": end, "seed": seed,
             "identifier": text[start:end].lower() if kind < 2 else _digits(text[start:end]),
             "before": _context(text[max(0, start - 60) : start].split()[-1:]),
             "after": _context(text[end : end + 60].split()[:1])} for start, kind, end, seed in found]


def add_mentions(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` plus ``mentions``, an array for each whole text."""
    return add_columns(docs, [text_col], lambda texts: [[mentions(text) for text in texts.to_pylist()]],
                       f"mentions array<struct<{_MENTION.replace(' ', ':').replace(',:', ',')}>>")


def trusted_identifiers(found: DataFrame) -> DataFrame:
    """(kind, identifier, trust) of those that are seeds somewhere or earn trust by their contexts.

    ``found`` has one row per mention.
    """
    key = ["kind", "identifier"]
    contexts = F.array(F.concat(F.lit("before "), "before"), F.concat(F.lit("after "), "after"),
                       F.concat_ws(" * ", "before", "after"))
    edges = materialize(found.select(*key, "seed", F.explode(contexts).alias("context"))
                        .groupBy(*key, "context").agg(F.max("seed").alias("seed")), "contexts")
    known = edges.groupBy(*key).agg(F.max(F.col("seed").cast("double")).alias("known"))
    trust = known.withColumn("trust", F.col("known"))
    for _ in range(ROUNDS):
        contexts = edges.join(trust, key).groupBy("kind", "context").agg(
            (F.sum("trust") / (F.count(F.lit(1)) + DOUBT)).alias("context_trust"))
        best = edges.join(contexts, ["kind", "context"]).groupBy(*key).agg(F.max("context_trust").alias("best"))
        trust = known.join(best, key).select(*key, "known", F.greatest("known", "best").alias("trust"))
    return trust.where(F.col("trust") >= TRUSTED).select(*key, "trust")


def learnt_spans(scanned: DataFrame, row_key: str) -> DataFrame:
    """``learnt``, the trusted proposals of each row that has any; ``scanned`` is read several times.

    A proposal trusted as several kinds is of the one it is trusted most as, and
    of the last one of KINDS among equals.
    """
    found = scanned.select(row_key, F.inline("mentions"))
    spans = found.where(~F.col("seed")).join(trusted_identifiers(found), ["kind", "identifier"])
    spans = spans.groupBy(row_key, "start", "end").agg(F.max(F.struct("trust", "kind"))["kind"].alias("kind"))
    return spans.groupBy(row_key).agg(F.collect_set(F.struct("start", "kind", "end")).alias("learnt"))


def _seeds() -> Column:
    seeds = F.filter("mentions", lambda x: x["seed"])
    return F.transform(seeds, lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end")))


def _count(kind: int) -> Column:
    return F.size(F.filter(_seeds(), lambda x: x["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.sort_array(spans), lambda x: F.concat_ws(
        ":", F.get(names, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))), ",")


def mask(text: str | None, spans: list[dict] | None) -> str | None:
    """``text`` with seeds and the given further spans replaced by names such as ``[EMAIL]``."""
    if text is None:
        return None
    pieces, at = [], 0
    for start, kind, end in sorted([*seed_spans(text), *((x["start"], x["kind"], x["end"]) for x in spans or [])]):
        if start >= at:
            pieces += text[at:start], f"[{KINDS[kind].upper()}]"
        at = max(at, end)
    return "".join(pieces) + text[at:]


def mask_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with all personal data in ``text`` masked; rows and columns stay as they are.

    Null and empty texts stay null and empty.
    """
    text_key, key, spans_col = F.xxhash64("text"), free_name(docs, "_text"), free_name(docs, "learnt")
    scanned = materialize(add_mentions(docs.select("text")).select(text_key.alias(key), "mentions")
                          .where(F.size("mentions") > 0), "mentions")
    learnt = learnt_spans(scanned, key).withColumnRenamed("learnt", spans_col)
    masked = add_columns(docs.withColumn(key, text_key).join(learnt, key, "left").drop(key), ["text", spans_col],
                         lambda texts, spans: [list(map(mask, texts.to_pylist(), spans.to_pylist()))], "text string")
    return masked.select(*docs.columns)


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document.

    The counts and ``base_sha256`` cover the seeds; ``spans`` lists seeds and
    learnt mentions as kind:start:end in code points, and ``n_learnt`` counts
    the latter.  A null text has none.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scanned = materialize(add_mentions(docs).drop("text").withColumn("_row", F.monotonically_increasing_id()), "mentions")
    learnt = F.coalesce("learnt", F.expr("array()").cast("array<struct<start:int,kind:int,end:int>>"))
    counts = [_count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return scanned.join(learnt_spans(scanned, "_row"), "_row", "left").select(
        "doc_id", *counts, F.sha2(_listed(_seeds()), 256).alias("base_sha256"),
        _listed(F.array_union(_seeds(), learnt)).alias("spans"), F.size(learnt).cast("long").alias("n_learnt"))
