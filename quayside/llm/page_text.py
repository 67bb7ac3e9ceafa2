"""Main text of web pages by maximum-scoring subsequence.

A page is a sequence of words and tags.  Words score 1, tags cost what labelled
pages teach: the more often a tag stands outside their main content, the more
it costs.  One linear scan finds the contiguous region of highest score.  Parts
that are never main text, such as menus and forms, are left out of the score
and of the text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.tables import add_columns, read_table

# Cost of a tag that labelled pages show outside their content only, in words.
OUTSIDE_COST = 25.0
UNSEEN_COST = 1.0

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
BLOCK = frozenset("address article blockquote body br caption center col colgroup dd details div dl dt fieldset figcaption "
                  "figure h1 h2 h3 h4 h5 h6 hr html legend li main ol p picture pre section source summary table tbody td "
                  "tfoot th thead tr track ul video audio".split())
LEFT_OUT = frozenset("aside button canvas dialog embed footer head header iframe input menu nav noscript object option "
                     "script select style svg template textarea title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
LEFT_OUT_NAMES = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies footer "
                           "header menu nav navbar navigation newsletter notice promo related share sharing sidebar social "
                           "sponsor sponsored subscribe".split())
# Words that say only where or in what form a named part stands.
LAYOUT_NAMES = frozenset("area bar block bottom box button buttons col column container content form global group icon icons inner item "
                         "items leaderboard left link links list main mobile modal outer overlay page panel popup post posts primary "
                         "right row secondary section site slot top unit widget widgets wrap wrapper".split())
IN_HEAD = frozenset("base link meta noscript script style template title".split())

# A tag that the next one cuts off is markup as well.  No part but a comment or script runs past the next
# tag, so each character is read a few times at most.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title)\b[^<>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/<>]*)((?:[^'\"<>]|\"[^\"]*+\"|'[^']*+')*+)>|<[!?][^<>]*>|<[/!?a-z][^<>]*(?=<|\Z)", re.I | re.S)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def _is_named_aside(name: str, attributes: str) -> bool:
    """Whether a class, id or role names the whole element as a side part.

    ``cookie-notice`` and ``nav-list`` do; ``has-sidebar`` and ``share-price`` speak of something else.
    """
    if name in ("html", "body", "article", "main") or "=" not in attributes:
        return False
    for found in _NAMED.findall(attributes):
        for value in "".join(found).lower().split():
            parts = {part for part in re.split("[_-]+", value) if part and not part[0].isdigit()}
            if parts & LEFT_OUT_NAMES and parts <= LEFT_OUT_NAMES | LAYOUT_NAMES:
                return True
    return False


def _closes_itself(attributes: str) -> bool:
    """Whether a tag ends in a closing slash; one that ends an unquoted value closes nothing."""
    before = attributes[:-1]
    return attributes.endswith("/") and (not before or before[-1] in " \t\n\r\f\"'" or "=" not in before.split()[-1])


def _without_side_parts(items: list[tuple[str, str, bool]], named: list[tuple[int, int]]) -> list[tuple[str, str, bool]]:
    """``items`` without the ``named`` ranges, save those that hold the content.

    That is an article or main or, on pages that have neither, most of the words.
    """
    if not named:
        return items
    words = [0, *accumulate(len(text.split()) for _, text, _ in items)]
    contents = [0, *accumulate(tag in ("article", "main") for tag, *_ in items)]
    depth = [0] * (len(items) + 1)
    for first, end in named:
        if contents[first] == contents[end] if contents[-1] else 2 * (words[end] - words[first]) <= words[-1]:
            depth[first] += 1
            depth[end] -= 1
    return [item for item, dropped in zip(items, accumulate(depth)) if not dropped]


def parse(page: str) -> list[tuple[str, str, bool]]:
    """(tag, text, in labelled content) in page order; tags have no text and texts no tag.

    Closing tags start with ``/``.  A closing tag also closes what was left open
    inside its element, and one that fits nothing open is kept as a tag only.  A
    head without closing tag ends where something begins that no head can hold.
    """
    items: list[tuple[str, str, bool]] = []
    open_tags: list[tuple[str, bool, bool, int]] = []  # name, left out, in labelled content, first item if named as a side part or -1
    named: list[tuple[int, int]] = []
    out = inside = False
    at = 0

    def close(depth: int) -> None:
        nonlocal out, inside
        named.extend((first, len(items)) for *_, first in open_tags[depth:] if first >= 0)
        del open_tags[depth:]
        out, inside = open_tags[-1][1:3] if open_tags else (False, False)

    def add_text(text: str) -> None:
        if open_tags and open_tags[-1][0] == "head" and text.strip():
            close(len(open_tags) - 1)
        if text and not out:
            items.append(("", text, inside))

    for found in _MARKUP.finditer(page):
        add_text(page[at : found.start()])
        at = found.end()
        if not (name := (found[3] or "").lower()):
            continue
        names = [tag for tag, *_ in open_tags] if found[2] or name == "body" else []
        if found[2]:
            depth = len(names) - 1 - names[::-1].index(name) if name in names else len(names)
            if not out:
                items.append((f"/{name}", "", inside if depth == len(names) else depth > 0 and open_tags[depth - 1][2]))
            close(depth)
        else:
            if "head" in names:
                close(names.index("head"))
            elif open_tags and open_tags[-1][0] == "head" and name not in IN_HEAD:
                close(len(open_tags) - 1)
            leaves, is_void = name in LEFT_OUT, name in VOID or _closes_itself(found[4])
            # Some pages wrap all they have in one form, so a form is judged by what it holds.
            first = len(items) if not out and not leaves and (name == "form" or _is_named_aside(name, found[4])) else -1
            if not out and not leaves and not (is_void and first >= 0):
                items.append((name, "", inside))
            if not is_void:
                out, inside = out or leaves, inside or name in ("article", "main")
                open_tags.append((name, out, inside, first))
    add_text(page[at:])
    close(0)
    return _without_side_parts(items, named)


def extract(page: str | None, costs: dict[str, float]) -> str:
    """The text of the best region; empty for a null page or one without words.

    Of equal regions the first one counts.
    """
    items = [(tag, html.unescape(text)) for tag, text, _ in parse(page or "")]
    best = score = 0.0
    start = first = last = 0
    for i, (tag, text) in enumerate(items):
        score += len(text.split()) if text else -costs.get(tag.lstrip("/"), UNSEEN_COST)
        if score < 0:
            score, start = 0.0, i + 1
        elif score > best:
            best, first, last = score, start, i + 1
    return " ".join("".join(text if text else "" if tag.lstrip("/") in INLINE else "\n" for tag, text in items[first:last]).split())


def tag_costs(pages: DataFrame, html_col: str = "html") -> dict[str, float]:
    """Costs learnt from all pages that mark their content as ``article`` or ``main``.

    Only HTML's own inline and block tags are counted, so the result is small
    whatever the pages hold.
    """

    def count(batches):
        inside: Counter[str] = Counter()
        total: Counter[str] = Counter()
        for batch in batches:
            for page in batch.column(0).to_pylist():
                for tag, _, is_inside in parse(page):
                    if tag in INLINE or tag in BLOCK:
                        total[tag] += 1
                        inside[tag] += is_inside or tag in ("article", "main")
        yield pa.RecordBatch.from_pydict({"tag": pa.array(list(total), pa.string()), "total": pa.array(total.values(), pa.int64()),
                                          "inside": pa.array((inside[tag] for tag in total), pa.int64())})

    labelled = pages.select(html_col).where(F.lower(html_col).rlike("<(article|main)[ >]"))
    counts = labelled.mapInArrow(count, "tag string, total long, inside long").groupBy("tag").agg(
        F.sum("total").alias("total"), F.sum("inside").alias("inside"))
    return {row["tag"]: OUTSIDE_COST * (1 - row["inside"] / row["total"]) for row in counts.collect()}


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text and its length for every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    costs = tag_costs(pages)

    def texts(column):
        found = [extract(page, costs) for page in column.to_pylist()]
        return found, [len(text) for text in found]

    return add_columns(pages, ["html"], texts, "text string, n_chars long").drop("html")
