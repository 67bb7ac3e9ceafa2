"""The time that hostile texts take grows with their length, not with its square."""

import time

import pytest

from quayside.llm import page_text, personal_data

# Made up to make patterns start again and again.
TEXTS = ["(", "1(", "+1 (", "a.b@", "x at y ", "1 ", "12-", "::", "1.2.", "@a.", "é1"]
PAGES = ["<a x ", "<a ", "<script ", "<!-", "<a \"", "<a '\" ", "</b", "<p class=", "<a href=x/ \"y\" ", "<form><b "]


def seconds(work, text):
    start = time.process_time()
    work(text)
    return time.process_time() - start


@pytest.mark.parametrize("work,part", [(personal_data.mentions, x) for x in TEXTS] + [(page_text.parse, x) for x in PAGES])
def test_time_grows_with_the_length(work, part):
    # Squared growth would take sixteen times as long; the constant covers noise of short runs.
    short, long = (min(seconds(work, "1" + part * (n // len(part))) for _ in range(2)) for n in (40_000, 160_000))
    assert long < 8 * short + 0.2
