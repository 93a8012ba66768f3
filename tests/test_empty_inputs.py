"""Jobs on empty input: zero counts, empty tables, passing checks."""

import os

from pyspark.sql import functions as F

from wayline.layout import TRIP_COLUMNS
from wayline.operators.aggregates import delay_type_by_origin, delay_type_counts, trip_daily_totals
from wayline.operators.profiles import key_grain_profile
from wayline.plans import flight_jobs, trip_jobs
from wayline.sources.tables import read_source_table
from wayline.workspace import fresh_database


def _empty_trips(spark, small_dir):
    return read_source_table(spark, small_dir, "taxi_trips").select(*TRIP_COLUMNS).where(F.lit(False))


def test_trip_jobs_on_no_trips(spark, small_dir):
    trips = _empty_trips(spark, small_dir)
    database = fresh_database(spark, "empty")
    assert trip_jobs.trip_summary_job(trips, f"{database}.trip_summary").count() == 0
    assert trip_jobs.fare_filter_job(trips, f"{database}.filtered_taxis").count() == 0
    grain = key_grain_profile(trips).first()
    assert (grain.dt_count, grain.rows) == (0, 0)
    report = trip_jobs.trip_summary_test_run(trips, f"{database}.trip_summary")
    assert all(r.passed for r in report.collect())
    totals = {r.measure: (r.source_total, r.summary_total, r.passed) for r in
              trip_jobs.trip_summary_totals_check(trips, trip_jobs.read_summary(spark, f"{database}.trip_summary")).collect()}
    assert totals == {"trip_distance": (None, None, True), "fare_amount": (None, None, True), "rows": (0.0, 0.0, True)}
    assert trip_daily_totals(trips).count() == 0


def test_label_counts_on_no_flights(spark, small_dir):
    flights = read_source_table(spark, small_dir, "flight_records").where(F.lit(False))
    assert delay_type_counts(flights).count() == 0
    assert delay_type_by_origin(flights).count() == 0


def test_load_from_an_empty_folder(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "landing")
    os.makedirs(folder)
    table = f"{fresh_database(spark, 'empty')}.flights_raw"
    assert flight_jobs.flight_full_load_job(spark, folder, table).count() == 0
    report = {r.metric: (r.table_value, r.source_value, r.passed)
              for r in flight_jobs.flight_load_reconciliation(spark, folder, table).collect()}
    assert report == {"rows": (0, 0, True), "null_deptime_count": (0, 0, True)}
