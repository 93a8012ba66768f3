"""Taking in a trip redelivery, and the check that guards it."""

import datetime as dt

import pytest

from wayline.operators.aggregates import trip_summary
from wayline.operators.checks import CheckFailed
from wayline.plans import trip_jobs
from wayline.workspace import fresh_database

SCHEMA = (
    "trip_id bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "trip_distance double, fare_amount double, pickup_zip int, dropoff_zip int"
)


def _trip(trip_id, day, zip_code, fare, hour=9):
    at = dt.datetime(2024, 1, day, hour, 30)
    return (trip_id, at, at + dt.timedelta(minutes=12), 2.5, fare, zip_code, 10001)


def _stored(spark, rows):
    database = fresh_database(spark, "redelivery_tests")
    trips = spark.createDataFrame(rows, SCHEMA)
    trip_jobs.store_trips(trips, f"{database}.trips")
    trip_jobs.trip_summary_job(trips, f"{database}.trip_summary")
    return f"{database}.trips", f"{database}.trip_summary", f"{database}.report"


def test_report_shows_both_sides_and_a_second_run_changes_nothing(spark):
    tables = _stored(spark, [_trip(1, 1, 7, 10.0), _trip(2, 1, None, 5.0), _trip(3, 2, 7, 8.0)])
    resend = spark.createDataFrame([_trip(1, 1, 7, 12.0), _trip(9, 1, 8, None)], SCHEMA)
    report = trip_jobs.trip_redelivery_run(resend, *tables)
    seen = {r.pickup_zip: (r.old_trips, r.new_trips, r.old_fare, r.new_fare) for r in report.collect()}
    assert seen == {7: (1, 1, 10.0, 12.0), None: (1, 0, 5.0, None), 8: (0, 1, None, None)}
    before = [sorted(map(str, spark.table(t).collect())) for t in tables[:2]]
    again = trip_jobs.trip_redelivery_run(resend, *tables).collect()
    assert [sorted(map(str, spark.table(t).collect())) for t in tables[:2]] == before
    assert {(r.old_trips, r.old_fare) == (r.new_trips, r.new_fare) for r in again} == {True}


def test_a_summary_that_disagrees_fails_the_run(spark):
    trips_table, summary_table, report_table = _stored(spark, [_trip(1, 1, 7, 10.0), _trip(3, 2, 7, 8.0)])
    spark.sql(f"INSERT INTO {summary_table} SELECT * FROM {summary_table} WHERE pickup_date = DATE'2024-01-02'")
    resend = spark.createDataFrame([_trip(1, 1, 7, 12.0)], SCHEMA)
    with pytest.raises(CheckFailed):
        trip_jobs.trip_redelivery_run(resend, trips_table, summary_table, report_table)


def test_faults_name_missing_unknown_and_wrong_keys_but_not_cancelled_fares(spark):
    trips = spark.createDataFrame(
        [_trip(1, 1, 1, 0.1), _trip(2, 1, 1, 0.2), _trip(3, 1, 1, -0.3), _trip(4, 1, 2, 4.0), _trip(5, 1, 3, 4.0)], SCHEMA
    )
    good = trip_summary(trips)
    assert trip_jobs.summary_faults(trips, good).count() == 0
    rounded = good.withColumn("fare_amount", good.fare_amount.cast("decimal(9,2)").cast("double"))
    assert trip_jobs.summary_faults(trips, rounded).count() == 0
    unknown = good.where("pickup_zip <> 2").selectExpr("pickup_date", "if(pickup_zip = 3, 4, pickup_zip) pickup_zip", "trip_distance", "fare_amount")
    assert {r.pickup_zip for r in trip_jobs.summary_faults(trips, unknown).collect()} == {2, 3, 4}
