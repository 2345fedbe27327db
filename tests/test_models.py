"""Learned analyses on made-up records with a known structure."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from cellpulse.operators import models
from cellpulse.operators.cleaning import clean_rows
from cellpulse.operators.usage import daily_activity
from cellpulse.schema import RECORD_SCHEMA

START = dt.datetime(2025, 10, 13, tzinfo=dt.timezone.utc)


def slot(day, hour):
    return int((START + dt.timedelta(days=day, hours=hour)).timestamp() * 1000)


def made_up_records(spark, shape_of, days, level_of=lambda c: 1.0, extra=()):
    # Made-up traffic: each cell follows a 24-hour shape scaled by its level.
    rng = random.Random(3)
    rows = []
    for cell, shape in shape_of.items():
        for d in range(days):
            weekly = 1.3 if (START + dt.timedelta(days=d)).weekday() < 5 else 0.7
            for h in range(24):
                v = shape[h] * level_of(cell) * weekly * (1 + 0.02 * rng.random())
                rows.append((cell, slot(d, h), 39, 0.0, 0.0, 0.0, 0.0, v))
    rows.extend(extra)
    return spark.createDataFrame(rows, RECORD_SCHEMA)


MORNING = [10.0 if 6 <= h <= 9 else 1.0 for h in range(24)]
EVENING = [10.0 if 18 <= h <= 21 else 1.0 for h in range(24)]
FLAT = [3.0] * 24


def test_clusters_recover_shapes(spark):
    shapes = {}
    for i in range(8):
        shapes[f"m{i}"] = MORNING
        shapes[f"e{i}"] = EVENING
        shapes[f"f{i}"] = FLAT
    records = made_up_records(spark, shapes, days=3, level_of=lambda c: 1 + int(c[1:]))
    out = models.cell_profile_clusters(clean_rows(records), k=3).collect()
    assert len(out) == len(shapes)
    by_shape = {}
    for r in out:
        by_shape.setdefault(r.cell_id[0], set()).add(r.cluster)
        assert math.isclose(sum(r.profile), 1.0, rel_tol=1e-9)
    assert all(len(c) == 1 for c in by_shape.values())
    assert len(set().union(*by_shape.values())) == 3
    peaks = {r.cell_id[0]: r.peak_hour for r in out}
    assert 6 <= peaks["m"] <= 9 and 18 <= peaks["e"] <= 21


def test_sparse_cells_form_no_cluster(spark):
    shapes = {f"{kind}{i}": shape for kind, shape in (("m", MORNING), ("e", EVENING)) for i in range(5)}
    # Made-up cells seen in a single hour.
    sparse = [(f"s{h}", slot(1, h), 39, 0.0, 0.0, 0.0, 0.0, 5.0) for h in range(24)]
    records = made_up_records(spark, shapes, days=20, extra=sparse)
    clusters = {r.cell_id: r.cluster for r in models.cell_profile_clusters(clean_rows(records), k=2).collect()}
    assert len(clusters) == 34
    assert {clusters[f"m{i}"] for i in range(5)} != {clusters[f"e{i}"] for i in range(5)}


def test_forecast_has_one_day_for_all_cells(spark):
    # Made-up cell that fell silent two weeks before the others.
    quiet = [("quiet", slot(d, 12), 39, 0.0, 0.0, 0.0, 0.0, 50.0) for d in range(8)]
    records = made_up_records(spark, {f"c{i}": FLAT for i in range(6)}, days=22, extra=quiet)
    rows = models.next_day_activity_forecast(clean_rows(records)).collect()
    assert {r.forecast_date for r in rows} == {START.date() + dt.timedelta(days=22)}
    forecast = {r.cell_id: r.forecast for r in rows}
    assert len(forecast) == 7 and 0 <= forecast["quiet"] < 25 < forecast["c0"]


def test_models_without_enough_data(spark):
    empty = clean_rows(spark.createDataFrame([], RECORD_SCHEMA))
    assert models.cell_profile_clusters(empty).count() == 0
    assert models.next_day_activity_forecast(empty).count() == 0
    two_days = clean_rows(made_up_records(spark, {"a": FLAT}, days=2))
    (row,) = models.next_day_activity_forecast(two_days).collect()
    total = two_days.agg(F.sum("internet")).first()[0]
    assert math.isclose(row.forecast, total / 2)


def test_forecast_beats_yesterday_on_held_out_day(spark):
    shapes = {f"c{i}": FLAT for i in range(12)}
    days = 29
    records = made_up_records(spark, shapes, days=days, level_of=lambda c: 1 + int(c[1:]))
    clean = clean_rows(records)
    held_out = START.date() + dt.timedelta(days=days - 1)
    history = clean.where(F.col("slot_ms") < slot(days - 1, 0))
    forecast = {r.cell_id: (r.forecast_date, r.forecast)
                for r in models.next_day_activity_forecast(history).collect()}
    actual = {r.cell_id: r.activity for r in
              daily_activity(clean).where(F.col("date") == held_out).collect()}
    yesterday = {r.cell_id: r.activity for r in
                 daily_activity(clean).where(F.col("date") == held_out - dt.timedelta(days=1)).collect()}
    assert set(forecast) == set(actual)
    assert all(d == held_out for d, _ in forecast.values())
    model_err = sum(abs(forecast[c][1] - actual[c]) for c in actual)
    naive_err = sum(abs(yesterday[c] - actual[c]) for c in actual)
    assert model_err < naive_err


def test_injected_spike_scores_highest(spark):
    shapes = {f"c{i}": MORNING for i in range(6)}
    spike = [("c3", slot(5, 14), 39, 0.0, 0.0, 0.0, 0.0, 500.0)]
    records = made_up_records(spark, shapes, days=8, extra=spike)
    scores = models.learned_anomaly_scores(clean_rows(records))
    top = scores.orderBy(F.col("score").desc()).first()
    assert (top.cell_id, top.hour) == ("c3", 14)
    assert top.date == (START + dt.timedelta(days=5)).date()
    assert top.score > 5
