"""Each trip job and flight analysis equals its reference SQL, on the small
tables and on the odd copy (NULLs, repeated rows, repeated keys)."""

import pytest

from tests.compare import assert_same_bag
from wayline.plans import flight_reference_sql as fsql
from wayline.plans import flight_runs, trip_runs
from wayline.plans import trip_reference_sql as tsql

CASES = [
    (trip_runs.trip_summary_job, tsql.TRIP_SUMMARY_SQL),
    (trip_runs.trip_summary_sql, tsql.TRIP_SUMMARY_SQL),
    (trip_runs.trip_summary_reconciliation, tsql.TRIP_SUMMARY_RECONCILIATION_SQL),
    (trip_runs.trip_summary_totals_check, tsql.TRIP_SUMMARY_TOTALS_SQL),
    (trip_runs.trip_summary_key_reconciliation, tsql.TRIP_SUMMARY_KEY_RECONCILIATION_SQL),
    (trip_runs.trip_summary_test_run, tsql.TRIP_SUMMARY_TEST_RUN_SQL),
    (trip_runs.fare_filter_job, tsql.FARE_FILTER_JOB_SQL),
    (trip_runs.fare_filter_full, tsql.FARE_FILTER_FULL_SQL),
    (trip_runs.daily_trip_refresh, tsql.DAILY_TRIP_REFRESH_SQL),
    (trip_runs.trip_count_smoke, tsql.TRIP_COUNT_SMOKE_SQL),
    (trip_runs.trip_key_grain_profile, tsql.TRIP_KEY_GRAIN_SQL),
    (trip_runs.trip_daily_totals, tsql.TRIP_DAILY_TOTALS_SQL),
    (trip_runs.trip_column_null_profile, tsql.TRIP_COLUMN_NULL_PROFILE_SQL),
    (trip_runs.trip_quality_profile, tsql.TRIP_QUALITY_PROFILE_SQL),
    (trip_runs.duplicate_trip_ids, tsql.DUPLICATE_TRIP_IDS_SQL),
    (trip_runs.trip_resend_diff, tsql.TRIP_RESEND_DIFF_SQL),
    (trip_runs.trip_resend_upsert, tsql.TRIP_RESEND_UPSERT_SQL),
    (trip_runs.trip_resend_merge, tsql.TRIP_RESEND_MERGE_SQL),
    (trip_runs.trip_summary_refresh_dates, tsql.TRIP_SUMMARY_REFRESH_DATES_SQL),
    (trip_runs.trip_redelivery_run, tsql.TRIP_REDELIVERY_RUN_SQL),
    (trip_runs.stream_trip_demand, tsql.STREAM_TRIP_DEMAND_SQL),
    (trip_runs.trip_totals_all_levels, tsql.TRIP_TOTALS_ALL_LEVELS_SQL),
    (trip_runs.trips_under_way_peaks, tsql.TRIPS_UNDER_WAY_PEAKS_SQL),
    (trip_runs.trip_correction_diff, tsql.TRIP_CORRECTION_DIFF_SQL),
    (trip_runs.trip_weekly_zip_overlap, tsql.TRIP_WEEKLY_ZIP_OVERLAP_SQL),
    (trip_runs.trip_history_load, tsql.TRIP_HISTORY_SQL),
    (flight_runs.aircraft_delay_chains, fsql.AIRCRAFT_DELAY_CHAINS_SQL),
    (flight_runs.flight_daily_close, fsql.FLIGHT_DAILY_CLOSE_SQL),
    (flight_runs.flight_type_drift, fsql.FLIGHT_TYPE_DRIFT_SQL),
    (flight_runs.delay_classification, fsql.DELAY_CLASSIFICATION_SQL),
    (flight_runs.flights_by_delay_type, fsql.FLIGHTS_BY_DELAY_TYPE_SQL),
    (flight_runs.reported_delay_causes, fsql.REPORTED_DELAY_CAUSES_SQL),
    (flight_runs.delay_type_counts, fsql.DELAY_TYPE_COUNTS_SQL),
    (flight_runs.delay_type_by_carrier_month, fsql.DELAY_TYPE_BY_CARRIER_MONTH_SQL),
    (flight_runs.delay_type_by_origin, fsql.DELAY_TYPE_BY_ORIGIN_SQL),
    (flight_runs.flag_value_profile, fsql.FLAG_VALUE_PROFILE_SQL),
    (flight_runs.flight_column_null_profile, fsql.FLIGHT_COLUMN_NULL_PROFILE_SQL),
    (flight_runs.flight_column_distinct_profile, fsql.FLIGHT_COLUMN_DISTINCT_PROFILE_SQL),
    (flight_runs.flight_deptime_null_profile, fsql.FLIGHT_DEPTIME_NULL_PROFILE_SQL),
    (flight_runs.flight_deptime_distinct_profile, fsql.FLIGHT_DEPTIME_DISTINCT_PROFILE_SQL),
    (flight_runs.duplicate_flight_rows, fsql.DUPLICATE_FLIGHT_ROWS_SQL),
    (flight_runs.late_flight_files, fsql.LATE_FLIGHT_FILES_SQL),
    (flight_runs.replayed_flight_files, fsql.REPLAYED_FLIGHT_FILES_SQL),
    (flight_runs.departure_delay_quantiles_by_origin, fsql.DEPARTURE_DELAY_QUANTILES_BY_ORIGIN_SQL),
    (flight_runs.flight_route_delay_daily, fsql.FLIGHT_ROUTE_DELAY_DAILY_SQL),
    (flight_runs.flight_clean_job, fsql.FLIGHT_CLEAN_SQL),
    (flight_runs.delay_minutes_by_cause, fsql.DELAY_MINUTES_BY_CAUSE_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference(spark, small_dir, odd_dir, run, sql, which):
    folder = small_dir if which == "small" else odd_dir
    assert_same_bag(run(spark, folder), folder, sql)
