"""Small hand-built inputs with known answers: examples, ties, boundaries, masking."""

import datetime as dt
import math

from pyspark.sql import functions as F

from cellpulse.functions.masking import mask_cell_id
from cellpulse.functions.measures import band, flag_above, flag_below
from cellpulse.operators import countries, usage
from cellpulse.operators.cleaning import clean_rows, deduplicate_records, fill_missing_measures
from cellpulse.schema import RECORD_SCHEMA

D = dt.date


def records(spark, rows):
    return spark.createDataFrame(rows, RECORD_SCHEMA)


TWO_SLOTS = [
    ("10000", 1385852400000, 39, 0.4102033306112959, 0.4655506047647025,
     0.011675588702365298, 0.022239611295775192, 9.38136791018439),
    ("10000", 1385853000000, 39, 0.964562073920518, 0.5337889645456183,
     0.04377696114720513, 0.05545254984957043, 9.969030230091432),
]


def test_peak_hour_example(spark):
    out = usage.daily_peak_hour(clean_rows(records(spark, TWO_SLOTS))).collect()
    assert [(r.cell_id, r.date, r.peak_hour) for r in out] == [("10000", D(2013, 11, 30), 23)]
    assert math.isclose(out[0].activity, 21.85764782511287, rel_tol=1e-12)


def test_peak_hour_mixed_zones_reproduce_original_dates(spark):
    out = usage.daily_peak_hour(
        clean_rows(records(spark, TWO_SLOTS)), tz="Europe/Rome", hour_tz="UTC"
    ).collect()
    assert [(r.date, r.peak_hour) for r in out] == [(D(2013, 12, 1), 23)]


def test_hourly_usage_example(spark):
    rows = [TWO_SLOTS[0], ("10001",) + TWO_SLOTS[1][1:]]
    out = usage.hourly_usage(clean_rows(records(spark, rows))).collect()
    assert [(r.cell_id, r.date, r.hour) for r in out] == [
        ("10000", D(2013, 11, 30), 23),
        ("10001", D(2013, 11, 30), 23),
    ]
    assert math.isclose(out[0].activity, 10.291037045558529, rel_tol=1e-12)
    assert math.isclose(out[1].activity, 11.566610779554344, rel_tol=1e-12)


def test_fill_keeps_nan_and_bands(spark):
    df = spark.createDataFrame(
        [(None,), (float("nan"),), (501.0,), (500.0,), (200.0,), (100.0,), (0.0,), (-1.0,)],
        "sms_in double",
    )
    filled = [r.sms_in for r in fill_missing_measures(df).collect()]
    assert filled[0] == 0.0 and math.isnan(filled[1])
    labels = [r.b for r in df.select(band(F.col("sms_in")).alias("b")).collect()]
    assert labels[1:] == ["Unknown", "high", "medium", "medium", "low", "low", "low"]
    coded = [r.b for r in df.select(band(F.col("sms_in"), medium_above=None).alias("b")).collect()]
    assert coded[1:] == ["Unknown", "high", "medium", "medium", "medium", "medium", "medium"]


def test_flags(spark):
    df = spark.createDataFrame(
        [(123.0, 1, 456.0), (456.0, 1, 456.0), (float("nan"), 1, 1.0), (5.0, 2, float("nan"))],
        "v double, n long, s double",
    )
    above = [r.f for r in df.select(flag_above("v", "n", "s").alias("f")).collect()]
    below = [r.f for r in df.select(flag_below("v", "n", "s").alias("f")).collect()]
    assert above == [0, 0, 0, 0]
    assert below == [1, 0, 0, 0]


def _slot(h, m=0):
    return int(dt.datetime(2013, 12, 2, h, m, tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_ties_divisor_and_order(spark):
    rows = [
        ("2", _slot(8), 39, 0.0, 0.0, 0.0, 0.0, 2.0),
        ("2", _slot(8), 33, 0.0, 0.0, 0.0, 0.0, 4.0),
        ("2", _slot(17), 39, 0.0, 0.0, 0.0, 0.0, 6.0),
        ("10", _slot(9), 39, 0.0, 0.0, 0.0, 0.0, 12.0),
        ("3", _slot(9), 39, 0.0, 0.0, 0.0, 0.0, 1.0),
    ]
    clean = clean_rows(records(spark, rows))
    peaks = {r.cell_id: (r.peak_hour, r.activity) for r in usage.daily_peak_hour(clean).collect()}
    assert peaks["2"] == (8, 6.0)
    avg = {r.cell_id: r.average_activity for r in usage.daily_average_activity(clean).collect()}
    assert avg["2"] == 4.0
    ranks = {r.cell_id: r.rank for r in usage.daily_cell_rank(clean).collect()}
    assert ranks == {"2": 1, "10": 1, "3": 3}
    assert [r.cell_id for r in usage.order_by_cell(clean).collect()] == ["10", "2", "2", "2", "3"]


def test_nan_peaks_and_ranks(spark):
    nan = float("nan")
    rows = [
        ("a", _slot(1), 39, 0.0, 0.0, 0.0, 0.0, 5.0),
        ("a", _slot(2), 39, nan, 0.0, 0.0, 0.0, 1.0),
        ("b", _slot(3), 39, 0.0, 0.0, 0.0, 0.0, 7.0),
    ]
    clean = clean_rows(records(spark, rows))
    peak = usage.daily_peak_hour(clean).where("cell_id = 'a'").collect()[0]
    assert peak.peak_hour == 2 and math.isnan(peak.activity)
    ranks = {r.cell_id: r.rank for r in usage.daily_cell_rank(clean).collect()}
    assert ranks == {"a": 1, "b": 2}
    ordered = [r.cell_id for r in usage.order_by_activity(usage.daily_activity(clean)).collect()]
    assert ordered == ["a", "b"]


def test_dedup_survivor_is_greatest_tuple(spark):
    nan = float("nan")
    rows = [
        ("1", 0, 39, 1.0, 2.0, None, None, None),
        ("1", 0, 39, 1.0, 3.0, None, None, None),
        ("1", 0, 39, 1.0, 3.0, None, None, None),
        ("1", 0, 39, None, 9.0, None, None, None),
        ("2", 0, 39, nan, 0.0, 0.0, 0.0, 0.0),
        ("2", 0, 39, 1e9, 0.0, 0.0, 0.0, 0.0),
        (None, 0, 39, 1.0, 1.0, 1.0, 1.0, 1.0),
        ("3", None, 39, 1.0, 1.0, 1.0, 1.0, 1.0),
    ]
    df = records(spark, rows)
    out = {r.cell_id: r for r in clean_rows(df).collect()}
    assert set(out) == {"1", "2"}
    assert (out["1"].sms_in, out["1"].sms_out, out["1"].internet) == (1.0, 3.0, 0.0)
    assert math.isnan(out["2"].sms_in)
    again = deduplicate_records(clean_rows(df)).collect()
    assert len(again) == 2
    shuffled = clean_rows(df.repartition(5)).collect()
    assert sorted(r.cell_id for r in shuffled) == ["1", "2"]


def test_masking_values(spark):
    df = spark.createDataFrame([("1",), ("2",), ("3002",), (None,), ("1 ",), ("01",)], "c string")
    got = [r.m for r in df.select(mask_cell_id("c", "fixture-salt").alias("m")).collect()]
    assert got[:4] == [
        "193185375818586954488886267680296492432",
        "50007812583612746506116626562242655370",
        "55127922718402972252808565348464330",
        None,
    ]
    assert len(set(got[:3] + got[4:])) == 5


def test_masking_computes_the_digest_once(spark, capsys):
    ids = spark.range(5).select(F.col("id").cast("string").alias("c"))
    ids.select(mask_cell_id("c", "fixture-salt").alias("m")).explain("codegen")
    assert capsys.readouterr().out.count("md5Hex(") == 1


def test_country_channels_keep_zero_rows(spark):
    rows = [("1", _slot(8), 39, 1.0, 1.0, 0.0, 0.0, 0.0)]
    out = countries.country_channel_categories(clean_rows(records(spark, rows))).collect()
    assert sorted((r.channel, r.activity, r.category) for r in out) == [
        ("calls", 0.0, "low"), ("data", 0.0, "low"), ("sms", 2.0, "low")
    ]


def test_results_do_not_depend_on_session_zone(spark):
    rows = [("1", _slot(23, 30), 39, 1.0, 0.0, 0.0, 0.0, 0.0)]
    clean = clean_rows(records(spark, rows))
    before = usage.hourly_usage(clean).collect()
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        after = usage.hourly_usage(clean).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after == [("1", D(2013, 12, 2), 23, 1.0)]


def test_keep_any_keeps_one_row_per_key(spark):
    rows = [("1", 0, 39, 1.0, 2.0, None, None, None), ("1", 0, 39, 5.0, 3.0, None, None, None),
            ("2", 0, 39, 1.0, 1.0, 1.0, 1.0, 1.0)]
    out = clean_rows(records(spark, rows), keep="any").collect()
    assert sorted(r.cell_id for r in out) == ["1", "2"]


def test_area_names_are_normalised(spark):
    from cellpulse.operators.areas import area_daily_activity

    # Made-up grid rows: one area spelled three ways, plus a cell without an area.
    grid = spark.createDataFrame(
        [("1", "Borgo Taborre"), ("2", "  borgo   TABORRE "), ("3", "Borgo\tTaborre"), ("4", None)],
        "cell_id string, area_name string",
    )
    daily = spark.createDataFrame(
        [(c, D(2025, 10, 13), 1.0) for c in ("1", "2", "3", "4", "9")],
        "cell_id string, date date, activity double",
    )
    out = {r.area: (r.activity, r.cells) for r in area_daily_activity(daily, grid).collect()}
    assert out == {"borgo taborre": (3.0, 3), None: (1.0, 1)}
