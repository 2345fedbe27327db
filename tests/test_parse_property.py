"""Random feed lines parse the same in Spark and in a plain-Python parser."""

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cellpulse.sources import lines as L
from tests.rawfiles import parse_line, same_value

# Made-up field values: well-formed numbers, edge spellings and junk seen in feeds.
NUMBERS = st.one_of(
    st.integers(min_value=-(2**64), max_value=2**64).map(str),
    st.floats(allow_nan=True, allow_infinity=False).map(repr),
    st.sampled_from(["NaN", "1e5", "-2.5E-3", ".5", "5.", "+7", "0,53", "1.2.3", "oops",
                     "n/a", "--", "12x", "∞", " 1", "1 ", "nan", "Infinity", ""]),
)
CELLS = st.sampled_from(["1", "01", "1 ", "1 ", "", "x" * 300, "﻿2", "27"])
FIELDS = st.tuples(CELLS, st.lists(NUMBERS, min_size=0, max_size=9))
LINES = st.lists(
    st.tuples(FIELDS, st.booleans()).map(
        lambda t: "\t".join([t[0][0]] + t[0][1]) + ("\r" if t[1] else "")
    ),
    min_size=1,
    max_size=200,
)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(body=LINES)
def test_random_lines(spark, tmp_path_factory, body):
    root = str(tmp_path_factory.mktemp("raw"))
    os.makedirs(os.path.join(root, "d"))
    lines = ["header"] + body
    with open(os.path.join(root, "d", "f.tsv"), "w", encoding="utf-8", newline="") as out:
        out.write("".join(line + "\n" for line in lines))
    got = {r.line_no: r for r in L.parse_lines(L.read_line_files(spark, root)).collect()}
    for no, line in enumerate(lines, start=1):
        if no == 1:
            continue
        want = parse_line(line)
        if want is None:
            assert no not in got
            continue
        row = got[no]
        assert row.reason == want[0], (line, row.reason, want[0])
        if want[0] != "malformed":
            vals = (row.cell_id, row.slot_ms, row.country_code, row.sms_in, row.sms_out,
                    row.call_in, row.call_out, row.internet)
            assert all(same_value(a, b) for a, b in zip(vals, want[1])), (line, vals, want[1])
