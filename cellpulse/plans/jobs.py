"""One job per analysis: ``job(spark, data_dir) -> DataFrame``.

Each job reads the stored activity records of ``data_dir``, derives clean rows
and applies one operator.  Nothing is collected: the caller decides whether to
write, count or show the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cellpulse.operators import approx, baselines, countries, quality, records as rec, usage
from cellpulse.operators.cleaning import duplicate_conflicts as _duplicate_conflicts
from cellpulse.operators.cleaning import fill_missing_measures as _fill
from cellpulse.operators.regions import hotspot_regions as _hotspots
from cellpulse.plans import tables
from cellpulse.schema import conform_records as _conform

# First and last date of the observed traffic span of the activity feed.
SPAN_FIRST = dt.date(2025, 10, 13)
SPAN_LAST = dt.date(2025, 11, 19)
# Salt used by the published sample jobs; production callers pass their own.
SAMPLE_SALT = "fixture-salt"


# --- records as stored -------------------------------------------------------

def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.records(spark, data_dir)


def conform_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return _conform(tables.records(spark, data_dir))


def fill_missing_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fill(tables.records(spark, data_dir))


def total_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.total_activity_rows(tables.record_columns(spark, data_dir))


def date_hour_columns(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    return rec.date_hour_columns(tables.record_columns(spark, data_dir), tz)


def calendar_part_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.calendar_part_columns(tables.record_columns(spark, data_dir))


def mask_cell_ids(spark: SparkSession, data_dir: str, salt: str = SAMPLE_SALT) -> DataFrame:
    return rec.mask_cell_ids(tables.records(spark, data_dir), salt)


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _duplicate_conflicts(tables.records(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrivals(tables.records(spark, data_dir))


# --- clean rows --------------------------------------------------------------

def deduplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.clean(spark, data_dir)


def order_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.order_by_cell(tables.clean(spark, data_dir))


def preview_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.preview_records(tables.clean(spark, data_dir))


def activity_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.activity_bands(tables.clean(spark, data_dir))


def activity_bands_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.activity_bands(tables.clean(spark, data_dir), medium_above=None)


def sample_records_by_country(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return approx.sample_records_by_country(tables.clean(spark, data_dir), seed=seed)


# --- per-cell usage ----------------------------------------------------------

def hourly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.hourly_usage(tables.clean(spark, data_dir))


def hourly_usage_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.hourly_usage(
        tables.clean(spark, data_dir), tz="Europe/Rome", hour_tz="UTC", ordered=False
    )


def local_time_hourly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.local_time_hourly_usage(tables.clean(spark, data_dir), tz="Europe/Rome")


def daily_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.daily_peak_hour(tables.clean(spark, data_dir))


def daily_peak_hour_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.daily_peak_hour(
        tables.clean(spark, data_dir), tz="Europe/Rome", hour_tz="UTC", ordered=False
    )


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.daily_activity(tables.clean(spark, data_dir))


def daily_average_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.daily_average_activity(tables.clean(spark, data_dir))


def order_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.order_by_activity(usage.daily_activity(tables.clean(spark, data_dir)))


def order_by_activity_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.order_by_activity(
        usage.daily_activity(tables.clean(spark, data_dir)), ascending=True
    )


def daily_cell_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.daily_cell_rank(tables.clean(spark, data_dir))


def top_cells_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.top_cells_per_day(tables.clean(spark, data_dir))


def hourly_peak_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.hourly_peak_slot(tables.clean(spark, data_dir))


def cell_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.cell_hour_profile(tables.clean(spark, data_dir))


def daily_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.daily_hour_profile(tables.clean(spark, data_dir))


def daily_channel_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.daily_channel_activity(tables.clean(spark, data_dir))


def cell_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.cell_activity_summary(tables.clean(spark, data_dir))


def slot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.slot_completeness(tables.clean(spark, data_dir))


def grid_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.grid_coverage_gaps(
        tables.clean(spark, data_dir), tables.grid(spark, data_dir), SPAN_FIRST, SPAN_LAST
    )


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _hotspots(
        usage.daily_activity(tables.clean(spark, data_dir)), tables.grid(spark, data_dir)
    )


# --- baselines and anomalies -------------------------------------------------

def weekly_mean_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return baselines.weekly_mean_activity(usage.daily_activity(tables.clean(spark, data_dir)))


def join_weekly_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return baselines.join_weekly_baseline(usage.daily_activity(tables.clean(spark, data_dir)))


def join_weekly_baseline_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    return baselines.join_weekly_baseline_as_coded(
        usage.daily_activity(tables.clean(spark, data_dir))
    )


def weekly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return baselines.weekly_anomalies(usage.daily_activity(tables.clean(spark, data_dir)))


def weekly_anomalies_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    return baselines.weekly_anomalies_as_coded(
        usage.daily_activity(tables.clean(spark, data_dir))
    )


def data_transfer_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return baselines.data_transfer_anomalies(tables.clean(spark, data_dir))


def trailing_week_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return baselines.trailing_week_anomalies(
        usage.daily_activity(tables.clean(spark, data_dir))
    )


def flag_against_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return baselines.flag_against_baseline(tables.clean(spark, data_dir))


def flag_against_baseline_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    return baselines.flag_against_baseline(tables.clean(spark, data_dir), direction="below")


def week_over_week_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return baselines.week_over_week_change(tables.clean(spark, data_dir))


# --- countries and network ---------------------------------------------------

def country_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return countries.country_hourly_activity(tables.clean(spark, data_dir))


def country_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return countries.country_categories(tables.clean(spark, data_dir))


def country_categories_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    return countries.country_categories(tables.clean(spark, data_dir), medium_above=None)


def country_channel_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return countries.country_channel_categories(tables.clean(spark, data_dir))


def country_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return countries.country_daily_activity(tables.clean(spark, data_dir))


def daily_country_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return countries.daily_country_rank(tables.clean(spark, data_dir))


def network_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return countries.network_hourly_activity(tables.clean(spark, data_dir))


def network_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return countries.network_peak_hour(tables.clean(spark, data_dir))


# --- approximate -------------------------------------------------------------

def approx_distinct_cells_per_country_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_cells_per_country_day(tables.clean(spark, data_dir))


def approx_hourly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_hourly_quantiles(tables.clean(spark, data_dir))


def approx_top_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_cells(tables.clean(spark, data_dir))


# --- stored outputs ----------------------------------------------------------
# These jobs write to a new folder under the session's checkpoint folder (the
# shared storage the cluster names) and return what they stored, read back.

def sink_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    from cellpulse.session import scratch_folder
    from cellpulse.sources.parquet import sink_parquet as _sink

    return _sink(tables.records(spark, data_dir), scratch_folder(spark, "records"))


def write_clean_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    from cellpulse.session import scratch_folder
    from cellpulse.sources.parquet import write_clean_by_date as _write

    return _write(tables.clean(spark, data_dir), scratch_folder(spark, "clean-by-date"))


def run_reports(spark: SparkSession, data_dir: str, which: str = "all") -> DataFrame:
    """Store the clean table by date, then write the six analyses from the stored table."""
    from cellpulse.plans.reports import run_reports as _run
    from cellpulse.session import scratch_folder
    from cellpulse.sources.parquet import write_clean_by_date as _write

    stored = _write(tables.clean(spark, data_dir), scratch_folder(spark, "clean-by-date"))
    return _run(spark, stored.drop("date"), scratch_folder(spark, "reports"), which)


# --- learned ---------------------------------------------------------------------

def cell_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    from cellpulse.operators.models import cell_profile_clusters as _clusters

    return _clusters(tables.clean(spark, data_dir))


def next_day_activity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    from cellpulse.operators.models import next_day_activity_forecast as _forecast

    return _forecast(tables.clean(spark, data_dir))


def learned_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    from cellpulse.operators.models import learned_anomaly_scores as _scores

    return _scores(tables.clean(spark, data_dir))


def area_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    from cellpulse.operators.areas import area_daily_activity as _areas

    return _areas(usage.daily_activity(tables.clean(spark, data_dir)), tables.grid(spark, data_dir))


def land_use_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    from cellpulse.operators.areas import land_use_hour_profile as _profile

    hourly = usage.hourly_usage(tables.clean(spark, data_dir), ordered=False)
    return _profile(hourly, tables.grid(spark, data_dir))


def visitor_share_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    from cellpulse.operators.areas import visitor_share_by_area as _shares

    return _shares(tables.clean(spark, data_dir), tables.grid(spark, data_dir))


# --- feeds and their history -----------------------------------------------------

def cell_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    from cellpulse.operators.outages import cell_outages as _outages

    return _outages(tables.read_table(spark, data_dir, "cell_load"))


def clean_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    from cellpulse.operators.history import clean_record_history as _history

    return _history(tables.records(spark, data_dir))


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    from cellpulse.plans.ingest import feed_reconciliation as _reconciliation

    return _reconciliation(
        tables.read_table(spark, data_dir, "feed_manifest"),
        tables.records(spark, data_dir),
        tables.lines(spark, data_dir),
    )
