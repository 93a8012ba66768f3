"""Whole, exact results when one key holds a third of all rows."""

import datetime as dt
import uuid

from tests.flight_rows import SCHEMA_DDL, flight
from wayline.operators.aggregates import delay_type_by_origin
from wayline.operators.diff import bag_diff, duplicate_keys
from wayline.plans import trip_jobs
from wayline.workspace import fresh_database

TRIP_SCHEMA = ("trip_id long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
               "trip_distance double, fare_amount double, pickup_zip int, dropoff_zip int")
DAY = dt.datetime(2024, 1, 15, 8, 0)


def _trips(n_hot, n_other):
    # Made-up trips: id 7 repeats n_hot times, the rest are distinct.
    hot = [(7, DAY, DAY, 1.0, 9.0, 10001, 10002)] * n_hot
    other = [(1000 + i, DAY + dt.timedelta(days=i % 3), DAY, 2.0, float(i % 40), 10001 + i % 5, 10002) for i in range(n_other)]
    return hot + other


def test_upsert_replaces_every_copy_of_a_hot_id(spark):
    rows = _trips(3000, 6000)
    stored = spark.createDataFrame(rows, TRIP_SCHEMA).repartition(8)
    table = f"{fresh_database(spark, 'hot')}.trips_{uuid.uuid4().hex[:6]}"
    trip_jobs.store_trips(stored, table)
    resend = spark.createDataFrame([(7, DAY, DAY, 1.0, 11.0, 10001, 10002)], TRIP_SCHEMA)
    merged = trip_jobs.upsert_resent_trips(resend, table)
    assert merged.count() == 6001
    assert [tuple(r) for r in merged.where("trip_id = 7").select("fare_amount").collect()] == [(11.0,)]


def test_duplicate_ids_with_a_hot_id(spark):
    rows = _trips(3000, 6000) + [(1000, DAY, DAY, 2.0, 1.5, 10001, 10002)]  # a second, different copy of 1000
    got = {r.trip_id: (r.copies, r.identical) for r in duplicate_keys(spark.createDataFrame(rows, TRIP_SCHEMA).repartition(8), "trip_id").collect()}
    assert got == {7: (3000, True), 1000: (2, False)}


def test_origin_shares_with_a_hub(spark):
    hub = [flight(Origin="HUB", WeatherDelay="0")] * 3000 + [flight(Origin="HUB")] * 1000
    rest = [flight(Origin=f"A{i % 4}", IsArrDelayed="YES") for i in range(8000)]
    df = spark.createDataFrame(hub + rest, SCHEMA_DDL).repartition(8)
    got = {(r.Origin, r.delay_type): (r.flights, r.share) for r in delay_type_by_origin(df).collect()}
    assert got[("HUB", "WeatherDelay")] == (3000, 0.75)
    assert got[("HUB", None)] == (1000, 0.25)
    assert sum(v[0] for v in got.values()) == 12000


def test_bag_diff_with_a_hot_row(spark):
    rows = _trips(3000, 6000)
    left = spark.createDataFrame(rows, TRIP_SCHEMA).repartition(8)
    right = spark.createDataFrame(rows[1:], TRIP_SCHEMA).repartition(5)  # one copy of the hot row fewer
    got = [(r.trip_id, r.diff) for r in bag_diff(left, right).collect()]
    assert got == [(7, 1)]
