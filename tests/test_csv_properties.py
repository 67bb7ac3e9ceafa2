"""Generated CSV files (fields with quotes, delimiters, line breaks, empty and
missing values) parse to the same records as Python's csv module reads."""

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quayside.sources import landed_csv as lc

TEXT = st.text(alphabet=st.sampled_from(list('ab ,;|\t"\r\né') + ["\n"]), max_size=8)
FIELD = st.one_of(st.none(), TEXT)


@st.composite
def files(draw):
    delim = draw(st.sampled_from([",", ";", "\t", "|"]))
    width = draw(st.integers(1, 4))
    header = [f"c{i}" for i in range(width)]
    # A one-column row holding only NULL would be a blank line, which is skipped.
    cell = TEXT if width == 1 else FIELD
    rows = draw(st.lists(st.lists(cell, min_size=width, max_size=width), max_size=5))
    out = io.StringIO(newline="")
    writer = csv.writer(out, delimiter=delim, quoting=csv.QUOTE_NOTNULL,
                        lineterminator=draw(st.sampled_from(["\n", "\r\n"])))
    writer.writerow(header)
    for row in rows:
        writer.writerow(row)
    return out.getvalue()


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(files(), min_size=1, max_size=4))
def test_records_match_python_csv(spark, bodies):
    df = spark.createDataFrame(list(enumerate(bodies)), "file_id bigint, body string")
    got = {(r.file_id, r.record_no): list(r.fields) for r in lc.records(df).collect()}
    want = {}
    for fid, body in enumerate(bodies):
        delim = next(d for d in (",", ";", "\t", "|") if d in body.split("\n", 1)[0]) \
            if any(d in body.split("\n", 1)[0] for d in (",", ";", "\t", "|")) else ","
        rows = [r for r in csv.reader(io.StringIO(body, newline=""), delimiter=delim,
                                      quoting=csv.QUOTE_NOTNULL) if r]
        for no, row in enumerate(rows[1:], start=1):
            want[(fid, no)] = row
    assert got == want
