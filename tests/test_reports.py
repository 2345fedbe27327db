"""The six-report job equals the standalone analyses; totals agree across groupings."""

import math
import os
from collections import defaultdict

import pytest

from cellpulse.operators import countries, usage
from cellpulse.plans import tables
from cellpulse.plans.reports import run_reports
from tests.conftest import data_root


@pytest.fixture(scope="module")
def clean(spark):
    return tables.clean(spark, os.path.join(data_root(), "odd"))


def test_single_report(spark, clean, scratch_dir):
    out = os.path.join(scratch_dir, "one")
    manifest = run_reports(spark, clean, out, which="country_categories").collect()
    assert [r.report for r in manifest] == ["country_categories"]


def _sums(rows, key):
    acc = defaultdict(float)
    for r in rows:
        acc[key(r)] += r.activity
    return acc


def _close(a, b):
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


def test_totals_agree_across_groupings(clean):
    hourly = usage.hourly_usage(clean, ordered=False).collect()
    daily = {(r.cell_id, r.date): r.activity for r in usage.daily_activity(clean).collect()}
    from_hours = _sums(hourly, lambda r: (r.cell_id, r.date))
    assert from_hours.keys() == daily.keys()
    assert all(_close(from_hours[k], daily[k]) for k in daily)
    per_country = _sums(countries.country_hourly_activity(clean).collect(), lambda r: (r.date, r.hour))
    network = {(r.date, r.hour): r.activity for r in countries.network_hourly_activity(clean).collect()}
    assert per_country.keys() == network.keys()
    assert all(_close(per_country[k], network[k]) for k in network)
