"""Analyses checked against brute force, error bounds and exact orderings."""

import math
import os
from collections import defaultdict, deque

import pytest

from cellpulse.operators import approx, usage
from cellpulse.operators.duckdb_sql import DAILY_ACTIVITY_SQL, DEDUPLICATED_RECORDS_SQL, HOURLY_USAGE_SQL
from cellpulse.plans import jobs, tables
from tests.compare import assert_same_rows, duckdb_rows, rows_of
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


def folder(name):
    return os.path.join(data_root(), name)


@pytest.mark.parametrize("name", FOLDERS)
def test_order_by_activity_is_global_and_exact(spark, name):
    data_dir = folder(name)
    got = jobs.order_by_activity(spark, data_dir)
    cols, want = duckdb_rows(
        data_dir, DAILY_ACTIVITY_SQL + " ORDER BY activity DESC, cell_id, date"
    )
    assert_same_rows(got.columns, rows_of(got), cols, want, ordered=True)
    got = jobs.order_by_activity_as_coded(spark, data_dir)
    cols, want = duckdb_rows(data_dir, DAILY_ACTIVITY_SQL + " ORDER BY activity, cell_id, date")
    assert_same_rows(got.columns, rows_of(got), cols, want, ordered=True)


@pytest.mark.parametrize("name", FOLDERS)
def test_orders_by_cell_text(spark, name):
    data_dir = folder(name)
    got = jobs.order_by_cell(spark, data_dir)
    cols, want = duckdb_rows(data_dir, DEDUPLICATED_RECORDS_SQL + " ORDER BY cell_id, slot_ms, country_code")
    assert_same_rows(got.columns, rows_of(got), cols, want, ordered=True)
    preview = jobs.preview_records(spark, data_dir)
    assert_same_rows(preview.columns, rows_of(preview), cols, want[:10], ordered=True)
    hourly = jobs.hourly_usage(spark, data_dir)
    cols, want = duckdb_rows(data_dir, HOURLY_USAGE_SQL + " ORDER BY cell_id, date, hour")
    assert_same_rows(hourly.columns, rows_of(hourly), cols, want, ordered=True)


@pytest.mark.parametrize("name", FOLDERS)
def test_distinct_cell_estimates_within_bounds(spark, name):
    data_dir = folder(name)
    est = {(r.country_code, r.date): r.cells_estimate
           for r in jobs.approx_distinct_cells_per_country_day(spark, data_dir).collect()}
    exact = {(r.country_code, r.date): r.cells
             for r in jobs.country_daily_activity(spark, data_dir).collect()}
    assert est.keys() == exact.keys()
    within = 0
    for k, n in exact.items():
        e = est[k]
        if n < 10:
            assert e == n
        assert abs(e - n) <= 0.15 * n
        within += abs(e - n) <= 0.05 * n
    assert within >= 0.95 * len(exact)


@pytest.mark.parametrize("name", FOLDERS)
def test_hourly_quantile_ranks(spark, name):
    data_dir = folder(name)
    hourly = usage.hourly_usage(tables.clean(spark, data_dir), ordered=False)
    values = defaultdict(list)
    for r in hourly.collect():
        values[r.cell_id].append(r.activity)
    out = jobs.approx_hourly_quantiles(spark, data_dir).collect()
    assert len(out) == len(values)

    def key(v):
        return (1, 0.0) if math.isnan(v) else (0, v)

    for r in out:
        vals = sorted(values[r.cell_id], key=key)
        assert r.hours == len(vals)
        for q, got in ((0.5, r.p50), (0.95, r.p95)):
            positions = [i + 1 for i, v in enumerate(vals) if key(v) == key(got)]
            assert positions, (r.cell_id, got)
            target, slack = q * len(vals), 0.01 * len(vals) + 1
            assert any(abs(p - target) <= slack for p in positions), (r.cell_id, q)


@pytest.mark.parametrize("name", FOLDERS)
def test_top_cells_bounds(spark, name):
    data_dir = folder(name)
    _, rows = duckdb_rows(
        data_dir,
        DEDUPLICATED_RECORDS_SQL.replace("SELECT * FROM clean", "")
        + " SELECT cell_id, sum(total) FROM timed WHERE NOT isnan(total) GROUP BY cell_id",
    )
    totals = dict(rows)
    grand = sum(totals.values())
    got = {r.cell_id: r.share_estimate for r in jobs.approx_top_cells(spark, data_dir).collect()}
    for cell, s in totals.items():
        share = s / grand
        if share >= 0.01:
            assert cell in got and abs(got[cell] - share) <= 0.001
        if share < 0.009:
            assert cell not in got


def test_sample_bounds_and_repeatability(spark):
    data_dir = folder("sf0.01")
    clean = tables.clean(spark, data_dir)
    sample = approx.sample_records_by_country(clean, seed=7)
    again = approx.sample_records_by_country(clean.repartition(3), seed=7)
    a, b = rows_of(sample), rows_of(again)
    assert sorted(map(repr, a)) == sorted(map(repr, b))
    assert sample.join(clean, list(clean.columns), "left_anti").count() == 0
    n = dict(clean.groupBy("country_code").count().collect())
    k = dict(sample.groupBy("country_code").count().collect())
    for country, total in n.items():
        p = 0.01 if country == 39 else 0.10
        assert abs(k.get(country, 0) - total * p) <= 4 * math.sqrt(total * p * (1 - p)) + 1


def regions_brute_force(daily_rows, grid_rows):
    pos = {r.cell_id: (r.grid_row, r.grid_col) for r in grid_rows}
    by_date = defaultdict(dict)
    for r in daily_rows:
        if r.cell_id in pos:
            by_date[r.date][r.cell_id] = r.activity
    out = {}
    for date, acts in by_date.items():
        mean = sum(acts.values()) / len(acts)
        hot = {c for c, a in acts.items() if not math.isnan(a) and not math.isnan(mean) and a > mean}
        at = {pos[c]: c for c in hot}
        seen = set()
        for start in sorted(hot):
            if start in seen:
                continue
            comp, queue = [], deque([start])
            seen.add(start)
            while queue:
                c = queue.popleft()
                comp.append(c)
                r, k = pos[c]
                for n in ((r + 1, k), (r - 1, k), (r, k + 1), (r, k - 1)):
                    if n in at and at[n] not in seen:
                        seen.add(at[n])
                        queue.append(at[n])
            rep = min(comp, key=lambda c: (pos[c], c))
            for c in comp:
                out[(c, date)] = (rep, len(comp))
    return out


@pytest.mark.parametrize("name", FOLDERS)
def test_hotspot_regions_match_brute_force(spark, name):
    data_dir = folder(name)
    daily = usage.daily_activity(tables.clean(spark, data_dir)).collect()
    grid = tables.grid(spark, data_dir).collect()
    want = regions_brute_force(daily, grid)
    got = {(r.cell_id, r.date): (r.region_cell_id, r.region_size)
           for r in jobs.hotspot_regions(spark, data_dir).collect()}
    assert got == want


def test_plans_stay_in_the_jvm(spark):
    data_dir = folder("sf0.01")
    for job in (jobs.daily_peak_hour, jobs.weekly_anomalies, jobs.country_categories,
                jobs.daily_cell_rank, jobs.approx_top_cells):
        plan = job(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
        for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                       "BroadcastNestedLoopJoin", "ExistingRDD"):
            assert banned not in plan, (job.__name__, banned)


def test_scan_reads_only_needed_columns(spark):
    data_dir = folder("sf0.01")
    plan = jobs.daily_activity(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert "source_file" not in plan and "landed_at" not in plan
    assert "IsNotNull(cell_id)" in plan


def test_spread_rank_equals_window_rank_on_skewed_values(spark):
    import random

    from cellpulse.operators.usage import rank_in_ranges, rank_within

    rng = random.Random(1)
    rows = []
    for day in range(3):
        for cell in range(2000):
            r = rng.random()
            v = 0.0 if r < 0.33 else (float("nan") if r < 0.35 else float(rng.randint(-5, 500)))
            rows.append((str(cell), day, v))
    df = spark.createDataFrame(rows, "cell_id string, date int, activity double")
    plain = {(r.cell_id, r.date): r.rank for r in rank_within(df, "date", "activity").collect()}
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "40"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():  # enough ranges for a value to fill several
            spark.conf.set(name, value)
        spread = {
            (r.cell_id, r.date): r.rank
            for r in rank_in_ranges(df, "date", "activity", "cell_id").collect()
        }
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert plain == spread


def test_top_cells_limits_each_day_before_the_shuffle(spark):
    plan = jobs.top_cells_per_day(spark, folder("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_region_edges_join_on_date_row_and_column(spark):
    from cellpulse.operators.regions import _adjacent_pairs, hot_cells

    data_dir = folder("sf0.01")
    hot = hot_cells(usage.daily_activity(tables.clean(spark, data_dir)), tables.grid(spark, data_dir))
    plan = _adjacent_pairs(hot)._jdf.queryExecution().optimizedPlan().toString()
    assert "BroadcastNestedLoopJoin" not in plan
    neighbour_joins = [line for line in plan.splitlines() if "Join Inner" in line and "_row" in line]
    assert len(neighbour_joins) >= 2
    for line in neighbour_joins:
        assert all(k in line for k in ("date", "grid_row", "grid_col", "_col")), line
        assert " OR " not in line, line


def test_hours_of_a_day_need_no_shuffle_of_their_own(spark):
    clean = tables.clean(spark, folder("sf0.001"))
    plan = usage.daily_peak_hour(clean, ordered=False)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # repeated records, then cell-days
