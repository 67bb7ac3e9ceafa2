"""Counts over one whole text that tell prose from junk."""

from __future__ import annotations

import numpy as np

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words",
              "n_stutters", "n_upper", "n_lower", "n_exclamations")
SPACES = np.frombuffer(b" \t\n\v\f\r", np.uint8)
SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The STATISTICS of a text; a null text counts as empty.

    Words are runs of anything but ASCII white space.  ``n_dup_lines`` counts
    lines with a word that equal an earlier line, ``n_repeat_words`` the words
    inside three-word windows that occur twice or more, ``n_stutters`` the words
    that equal the one before.  Upper and lower case count ASCII letters.
    """
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    chars = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    words = raw.split()
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (len(words), len(text) - int(chars[SPACES].sum()), int(chars[SYMBOLS].sum()), len(lines) - len(set(lines)),
            repeated_window_words(ids, len(numbers)), len(lines), len(numbers), int((ids[1:] == ids[:-1]).sum()),
            int(chars[65:91].sum()), int(chars[97:123].sum()), int(chars[33]))


def repeated_window_words(ids: np.ndarray, n_distinct: int) -> int:
    """How many words lie in three-word windows that occur at least twice."""
    if len(ids) < 4:
        return 0
    pairs, n_pairs = ids[:-2] * n_distinct + ids[1:-1], n_distinct * n_distinct
    if n_pairs * n_distinct >= 1 << 63:  # renumber the pairs so that a window still fits 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs * n_distinct + ids[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    starts = np.zeros(len(ids), bool)
    starts[order[1:][same]] = starts[order[:-1][same]] = True
    covered = starts.copy()
    covered[1:] |= starts[:-1]
    covered[2:] |= starts[:-2]
    return int(covered.sum())
