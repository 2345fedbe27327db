"""Every analysis with a reference query gives the same rows as DuckDB."""

import os

import pytest

from cellpulse.operators import duckdb_sql as sql
from cellpulse.plans import jobs
from tests.compare import assert_same_rows, duckdb_rows, rows_of
from tests.conftest import data_root

CASES = {
    "deduplicate_records": (jobs.deduplicate_records, sql.DEDUPLICATED_RECORDS_SQL),
    "total_activity": (jobs.total_activity, sql.TOTAL_ACTIVITY_SQL),
    "calendar_part_columns": (jobs.calendar_part_columns, sql.CALENDAR_PARTS_SQL),
    "date_hour_columns": (jobs.date_hour_columns, sql.UTC_DATE_HOUR_SQL),
    "hourly_usage": (jobs.hourly_usage, sql.HOURLY_USAGE_SQL),
    "hourly_usage_as_coded": (jobs.hourly_usage_as_coded, sql.HOURLY_USAGE_ROME_DATE_UTC_HOUR_SQL),
    "local_time_hourly_usage": (jobs.local_time_hourly_usage, sql.LOCAL_TIME_HOURLY_USAGE_SQL),
    "daily_peak_hour": (jobs.daily_peak_hour, sql.DAILY_PEAK_HOUR_SQL),
    "daily_peak_hour_as_coded": (jobs.daily_peak_hour_as_coded, sql.DAILY_PEAK_HOUR_ROME_DATE_SQL),
    "daily_activity": (jobs.daily_activity, sql.DAILY_ACTIVITY_SQL),
    "daily_average_activity": (jobs.daily_average_activity, sql.DAILY_AVERAGE_ACTIVITY_SQL),
    "daily_cell_rank": (jobs.daily_cell_rank, sql.DAILY_CELL_RANK_SQL),
    "top_cells_per_day": (jobs.top_cells_per_day, sql.TOP_CELLS_PER_DAY_SQL),
    "hourly_peak_slot": (jobs.hourly_peak_slot, sql.HOURLY_PEAK_SLOT_SQL),
    "cell_hour_profile": (jobs.cell_hour_profile, sql.CELL_HOUR_PROFILE_SQL),
    "daily_channel_activity": (jobs.daily_channel_activity, sql.DAILY_CHANNEL_ACTIVITY_SQL),
    "cell_activity_summary": (jobs.cell_activity_summary, sql.CELL_ACTIVITY_SUMMARY_SQL),
    "slot_completeness": (jobs.slot_completeness, sql.SLOT_COMPLETENESS_SQL),
    "grid_coverage_gaps": (jobs.grid_coverage_gaps, sql.GRID_COVERAGE_GAPS_SQL),
    "weekly_mean_activity": (jobs.weekly_mean_activity, sql.WEEKLY_MEAN_ACTIVITY_SQL),
    "join_weekly_baseline": (jobs.join_weekly_baseline, sql.JOIN_WEEKLY_BASELINE_SQL),
    "join_weekly_baseline_as_coded": (jobs.join_weekly_baseline_as_coded, sql.JOIN_EVERY_WEEK_SQL),
    "weekly_anomalies": (jobs.weekly_anomalies, sql.WEEKLY_ANOMALIES_SQL),
    "weekly_anomalies_as_coded": (
        jobs.weekly_anomalies_as_coded,
        sql.WEEKLY_ANOMALIES_EVERY_WEEK_BELOW_SQL,
    ),
    "data_transfer_anomalies": (jobs.data_transfer_anomalies, sql.DATA_TRANSFER_ANOMALIES_SQL),
    "trailing_week_anomalies": (jobs.trailing_week_anomalies, sql.TRAILING_WEEK_ANOMALIES_SQL),
    "flag_against_baseline": (jobs.flag_against_baseline, sql.FLAG_ABOVE_HOUR_BASELINE_SQL),
    "flag_against_baseline_as_coded": (
        jobs.flag_against_baseline_as_coded,
        sql.FLAG_BELOW_HOUR_BASELINE_SQL,
    ),
    "week_over_week_change": (jobs.week_over_week_change, sql.WEEK_OVER_WEEK_CHANGE_SQL),
    "country_hourly_activity": (jobs.country_hourly_activity, sql.COUNTRY_HOURLY_ACTIVITY_SQL),
    "country_categories": (jobs.country_categories, sql.COUNTRY_CATEGORIES_SQL),
    "country_categories_as_coded": (
        jobs.country_categories_as_coded,
        sql.COUNTRY_CATEGORIES_NO_LOW_SQL,
    ),
    "country_channel_categories": (
        jobs.country_channel_categories,
        sql.COUNTRY_CHANNEL_CATEGORIES_SQL,
    ),
    "country_daily_activity": (jobs.country_daily_activity, sql.COUNTRY_DAILY_ACTIVITY_SQL),
    "daily_country_rank": (jobs.daily_country_rank, sql.DAILY_COUNTRY_RANK_SQL),
    "network_hourly_activity": (jobs.network_hourly_activity, sql.NETWORK_HOURLY_ACTIVITY_SQL),
    "network_peak_hour": (jobs.network_peak_hour, sql.NETWORK_PEAK_HOUR_SQL),
    "activity_bands": (jobs.activity_bands, sql.ACTIVITY_BANDS_SQL),
    "activity_bands_as_coded": (jobs.activity_bands_as_coded, sql.ACTIVITY_BANDS_NO_LOW_SQL),
    "duplicate_conflicts": (jobs.duplicate_conflicts, sql.DUPLICATE_CONFLICTS_SQL),
    "late_arrivals": (jobs.late_arrivals, sql.LATE_ARRIVALS_SQL),
    "mask_cell_ids": (jobs.mask_cell_ids, sql.MASKED_CELL_IDS_SQL),
    "scan_parquet": (jobs.scan_parquet, sql.STORED_RECORDS_SQL),
    "sink_parquet": (jobs.sink_parquet, sql.STORED_RECORDS_SQL),
    "conform_records": (jobs.conform_records, sql.CONFORMED_RECORDS_SQL),
    "fill_missing_measures": (jobs.fill_missing_measures, sql.FILLED_RECORDS_SQL),
    "order_by_cell": (jobs.order_by_cell, sql.CLEAN_RECORDS_BY_CELL_SQL),
    "preview_records": (jobs.preview_records, sql.FIRST_TEN_CLEAN_RECORDS_SQL),
    "write_clean_by_date": (jobs.write_clean_by_date, sql.CLEAN_RECORDS_WITH_DATE_SQL),
    "order_by_activity": (jobs.order_by_activity, sql.DAILY_ACTIVITY_BUSIEST_FIRST_SQL),
    "order_by_activity_as_coded": (
        jobs.order_by_activity_as_coded,
        sql.DAILY_ACTIVITY_QUIETEST_FIRST_SQL,
    ),
    "daily_hour_profile": (jobs.daily_hour_profile, sql.DAILY_HOUR_PROFILE_SQL),
    "hotspot_regions": (jobs.hotspot_regions, sql.HOTSPOT_REGIONS_SQL),
    "area_daily_activity": (jobs.area_daily_activity, sql.AREA_DAILY_ACTIVITY_SQL),
    "land_use_hour_profile": (jobs.land_use_hour_profile, sql.LAND_USE_HOUR_PROFILE_SQL),
    "cell_outages": (jobs.cell_outages, sql.CELL_OUTAGES_SQL),
    "clean_record_history": (jobs.clean_record_history, sql.CLEAN_RECORD_HISTORY_SQL),
    "feed_reconciliation": (jobs.feed_reconciliation, sql.FEED_RECONCILIATION_SQL),
    "visitor_share_by_area": (jobs.visitor_share_by_area, sql.VISITOR_SHARE_BY_AREA_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    job, query = CASES[name]
    df = job(spark, data_dir)
    duck_cols, duck = duckdb_rows(data_dir, query)
    assert_same_rows(df.columns, rows_of(df), duck_cols, duck)
