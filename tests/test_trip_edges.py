"""Trip summary and fare filter on hand-made edge rows."""

import datetime as dt
import uuid

from wayline.operators.aggregates import trip_summary
from wayline.plans import trip_jobs
from wayline.workspace import fresh_database

SCHEMA = ("trip_id long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
          "trip_distance double, fare_amount double, pickup_zip int, dropoff_zip int")


def T(day, hour, minute=0, second=0):
    return dt.datetime(2024, 1, day, hour, minute, second)


# Made-up trips for these tests.
ROWS = [
    (1, T(1, 23, 59, 59), T(2, 0, 10), 1.5, 10.0, 10001, 10002),   # just before midnight
    (2, T(2, 0, 0, 0), T(2, 0, 12), 2.0, 12.5, 10001, 10002),      # just after midnight
    (3, T(2, 0, 30), T(2, 0, 40), 1.0, None, 10003, None),        # all fares NULL in this group
    (4, T(2, 1, 30), T(2, 1, 35), None, None, 10003, None),
    (5, None, None, 3.0, 7.0, 10001, 10002),                       # NULL pickup time
    (6, T(2, 5, 0), T(2, 4, 0), 0.0, -4.5, None, 10009),           # NULL zip, refund, drop-off before pickup
    (6, T(2, 5, 0), T(2, 4, 0), 0.0, -4.5, None, 10009),           # repeated row counts again
]


def test_summary_groups_and_sums(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {(r.pickup_date, r.pickup_zip): (r.trip_distance, r.fare_amount) for r in trip_summary(df).collect()}
    assert got == {
        (dt.date(2024, 1, 1), 10001): (1.5, 10.0),
        (dt.date(2024, 1, 2), 10001): (2.0, 12.5),
        (dt.date(2024, 1, 2), 10003): (1.0, None),
        (None, 10001): (3.0, 7.0),
        (dt.date(2024, 1, 2), None): (0.0, -9.0),
    }


def test_fare_filter_caps_before_filtering(spark):
    fares = [29.99, 30.0, -2.0, None, 31.0, 5.0, 30.0, 29.99]
    rows = [(100 + i, T(3, 9), T(3, 10), 1.0, fare, 10001, 10002) for i, fare in enumerate(fares)]
    df = spark.createDataFrame(rows, SCHEMA)
    database = fresh_database(spark, "edges")
    capped = trip_jobs.fare_filter_job(df, f"{database}.filtered_{uuid.uuid4().hex[:6]}", cap=5)
    assert sorted(r.trip_id for r in capped.collect()) == [100, 102]  # 29.99 and -2.0 among the first five
    full = trip_jobs.fare_filter_job(df, f"{database}.filtered_{uuid.uuid4().hex[:6]}", cap=None)
    assert sorted(r.fare_amount for r in full.collect()) == [-2.0, 5.0, 29.99, 29.99]
