"""History tables hold the same versions whether or not a key is cut into days."""

import datetime as dt
import random

import pytest

from quayside.functions import earlier
from quayside.operators.versions import version_history


@pytest.mark.parametrize("heavy_rows", [1000, 20])
def test_versions_of_long_and_short_keys(spark, monkeypatch, heavy_rows):
    monkeypatch.setattr(earlier, "HEAVY_ROWS", heavy_rows)
    pick, start = random.Random(5), dt.datetime(2024, 1, 1)
    rows = [(key, start + dt.timedelta(hours=hour), start, pick.choice([None, "a", "b"]))
            for key, n in (("long", 120), ("short", 9), ("single", 1)) for hour in pick.sample(range(400), n)]
    expected = []
    for key in ("long", "short", "single"):
        changes = sorted((at, value) for k, at, _, value in rows if k == key)
        opening = [c for i, c in enumerate(changes) if not i or c[1] != changes[i - 1][1]]
        ends = [at for at, _ in opening[1:]] + [None]
        expected += [(key, i + 1, at, end, end is None, value) for i, ((at, value), end) in enumerate(zip(opening, ends))]
    feed = spark.createDataFrame(rows + rows[:5], "k string, at timestamp_ntz, landed timestamp_ntz, v string")
    found = version_history(feed, "k", "at", "landed").collect()
    assert sorted(map(tuple, found), key=lambda r: r[:2]) == expected


def test_steps_work_on_rows_that_are_dealt_once(spark):
    rows = [(str(i % 900), dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i), dt.datetime(2025, 1, 1), i % 7) for i in range(5000)]
    history = version_history(spark.createDataFrame(rows, "k string, at timestamp_ntz, landed timestamp_ntz, v long"), "k", "at", "landed")
    plan = history._jdf.queryExecution().executedPlan().toString().split("\n")
    # The first branch of the plan holds the rows themselves; side tables hang below "+-" of a join.
    depth, own = -1, []
    for line in plan:
        indent = len(line) - len(line.lstrip(" :+-"))
        if indent == depth + 3 or depth < 0:
            depth, own = indent, [*own, line]
        elif indent <= depth:
            break
    assert sum("Window" in line for line in own) == 3
    assert sum("Exchange" in line for line in own) == 1, own
