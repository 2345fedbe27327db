"""Outages, record versions, manifest checks, visitor shares and renamed feeds on small made-up rows."""

import datetime as dt

import pytest

from cellpulse.operators.areas import visitor_share_by_area
from cellpulse.operators.history import clean_record_history
from cellpulse.operators.outages import cell_outages
from cellpulse.plans.ingest import feed_reconciliation
from cellpulse.schema import RECORD_SCHEMA, STORED_RECORD_SCHEMA
from cellpulse.sources.lines import bind_renamed_records

NAN = float("nan")
UTC = dt.timezone.utc


def at(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2025, 11, day, hour, minute, tzinfo=UTC)


def hours_since(first: dt.datetime, column: str) -> str:
    return f"cast((unix_seconds({column}) - {int(first.timestamp())}) / 3600 as int)"


def test_outages_lie_between_two_reports(spark):
    load = [
        ("a", at(3, 0), 1.0), ("a", at(3, 1), None), ("a", at(3, 2), NAN), ("a", at(3, 3), -1.0),
        ("a", at(3, 4), 0.0), ("a", at(3, 4, 30), 2.0), ("a", at(3, 5), 1.0),
        ("a", at(3, 7), float("inf")), ("a", at(3, 8), 1.0), ("a", at(3, 9), None),
        ("b", at(3, 2), None), ("b", at(3, 5), 1.0),
    ]
    found = cell_outages(spark.createDataFrame(load, "cell_id string, hour_start timestamp, load_mb double"))
    start = at(3)
    rows = found.selectExpr(
        "cell_id", hours_since(start, "outage_start"), hours_since(start, "outage_end"), "hours"
    ).collect()
    assert sorted(map(tuple, rows)) == [("a", 1, 4, 3), ("a", 6, 8, 2)]


def test_history_has_a_version_per_greater_tuple(spark):
    def row(value, landed, cell="1"):
        return (cell, 600_000, 39, value, 0.0, 0.0, 0.0, None, "f", landed)

    rows = [
        row(1.0, at(3)), row(5.0, at(3)), row(2.0, at(4)), row(5.0, at(5)), row(7.0, at(6)),
        row(NAN, at(7)), row(9.0, at(8)), row(1.0, at(3), None), row(None, at(3), "2"),
    ]
    found = clean_record_history(spark.createDataFrame(rows, STORED_RECORD_SCHEMA))
    day = "cast(datediff(to_utc_timestamp({0}, current_timezone()), '2025-11-01') + 1 as int)"
    versions = found.selectExpr(
        "cell_id", "string(sms_in)", "internet", day.format("valid_from"), day.format("valid_to")
    ).collect()
    assert sorted(map(tuple, versions)) == [
        ("1", "5.0", 0.0, 3, 6), ("1", "7.0", 0.0, 6, 7), ("1", "NaN", 0.0, 7, None), ("2", "0.0", 0.0, 3, None),
    ]


def test_reconciliation_states(spark):
    manifest = [("full", "n", 2), ("short", "n", 2), ("gone", "n", 1), ("head", "n", 0), ("more", "n", 0)]
    records = [("1", 0, 39, *[0.0] * 5, f, at(3)) for f in ("full", "full", "short", "new")]
    lines = [("head", 1, "x", at(3)), ("head", 2, "\r", at(3)), ("more", 1, "x", at(3)), ("more", 2, "x", at(3))]
    found = feed_reconciliation(
        spark.createDataFrame(manifest, "file_path string, feed_id string, announced_rows bigint"),
        spark.createDataFrame(records, STORED_RECORD_SCHEMA),
        spark.createDataFrame(lines, "file_path string, line_no bigint, line string, landed_at timestamp"),
    )
    assert {r.file_path: (r.landed_rows, r.status) for r in found.collect()} == {
        "full": (2, "complete"), "short": (1, "short"), "gone": (0, "missing"),
        "head": (0, "complete"), "more": (1, "surplus"), "new": (1, "unannounced"),
    }


def test_visitor_share_joins_spellings_and_breaks_ties(spark):
    monday = int(at(3).timestamp() * 1000)
    clean = [
        ("1", monday, 39, 6.0, 0.0, 0.0, 0.0, 0.0), ("2", monday, 49, 1.0, 0.0, 0.0, 0.0, 0.0),
        ("1", monday, 33, 1.0, 0.0, 0.0, 0.0, 0.0), ("1", monday, 34, NAN, 0.0, 0.0, 0.0, 0.0),
        ("3", monday, 39, 0.0, 0.0, 0.0, 0.0, 0.0), ("4", monday, 39, 1.0, 0.0, 0.0, 0.0, 0.0),
    ]
    grid = [("1", "Old  Town"), ("2", " old town "), ("3", "Park"), ("4", " \t"), ("5", None)]
    found = visitor_share_by_area(
        spark.createDataFrame(clean, RECORD_SCHEMA), spark.createDataFrame(grid, "cell_id string, area_name string")
    )
    assert sorted(tuple(r) for r in found.drop("week_start").collect()) == [
        ("old town", 8.0, 2.0, 0.25, 33), ("park", 0.0, 0.0, None, None),
    ]


NAMES = {"id": "cell_id", "a.slot": "slot_ms", "land": "country_code", "m1": "sms_in", "m2": "sms_out",
         "m3": "call_in", "m4": "call_out", "m5": "internet"}


def test_renamed_feed_keeps_rows_and_nulls_bad_values(spark):
    rows = [("x", " 1 ", "2", "9999999999", "0,5", "1e2", "NaN", ".5", "Infinity")] * 2
    feed = spark.createDataFrame(rows, ["extra", "id", "a.slot", "land", "m1", "m2", "m3", "m4", "m5"])
    found = bind_renamed_records(feed, NAMES)
    assert found.schema == RECORD_SCHEMA
    assert [str(tuple(r)) for r in found.collect()] == [str((" 1 ", 2, None, None, 100.0, NAN, 0.5, None))] * 2


def test_renamed_feed_needs_every_mapped_column(spark):
    with pytest.raises(ValueError, match="land"):
        bind_renamed_records(spark.createDataFrame([("1",)], ["id"]), NAMES)
