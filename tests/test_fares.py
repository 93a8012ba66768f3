"""Usual fares: right for most trips, and never taken from the trip itself."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wayline.operators.fares import expected_fares
from wayline.plans import trip_runs

SCHEMA = (
    "trip_id long, fare_amount double, trip_distance double, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz"
)
START = dt.datetime(2024, 3, 10, 1, 30)


def trip(key, fare, miles, minutes):
    return key, fare, miles, START, None if minutes is None else START + dt.timedelta(minutes=minutes)


def usual(n=400):
    # made-up trips at 3 to start, 2 a mile and 0.5 a minute
    return [trip(i, 3 + 2 * (i % 17) + 0.5 * (1 + i % 29), float(i % 17), 1 + i % 29) for i in range(n)]


def test_refunds_flat_fares_and_absurd_distances_do_not_bend_estimates(spark):
    odd = [trip(1000 + i, -20.0, 3.0, 9) for i in range(40)] + [trip(2000 + i, 52.0, 11.0, 30 + i) for i in range(30)]
    odd += [trip(3000 + i, 12.0, 90_000.0, 10) for i in range(9)] + [trip(4000, float("nan"), 2.0, 4), trip(4001, 9.0, float("nan"), 4)]
    found = expected_fares(spark.createDataFrame(usual() + odd, SCHEMA)).where("trip_id < 400").collect()
    assert len(found) == 400
    assert all(r["expected_fare"] == pytest.approx(r["fare_amount"], abs=0.2) for r in found)


def test_missing_values_and_repeats(spark):
    rows = [trip(500, None, 4.0, 10), trip(500, None, 4.0, 10), trip(None, 5.0, None, 10), trip(501, 5.0, 1.0, None), trip(502, 5.0, 1.0, 0)]
    found = expected_fares(spark.createDataFrame(usual() + rows, SCHEMA)).where("trip_id >= 500 OR trip_id IS NULL").collect()
    by_id = {r["trip_id"]: r["expected_fare"] for r in found}
    assert len(found) == 5 and by_id.pop(500) == pytest.approx(16, abs=0.2)
    assert by_id == {None: None, 501: None, 502: None}


def test_own_fare_has_no_say(spark):
    rows = usual(60)
    changed = [(k, 999.0 if k == 7 else f, *rest) for k, f, *rest in rows]
    before, after = (expected_fares(spark.createDataFrame(r, SCHEMA)).where("trip_id = 7").first()["expected_fare"] for r in (rows, changed))
    assert before == after


def test_nothing_to_learn_from(spark):
    assert expected_fares(spark.createDataFrame([], SCHEMA)).count() == 0
    assert expected_fares(spark.createDataFrame([trip(1, 5.0, 1.0, 3)], SCHEMA)).first()["expected_fare"] is None


def test_far_closer_than_the_median_fare(spark, small_dir):
    found = trip_runs.trip_fare_estimate(spark, small_dir).where("expected_fare IS NOT NULL AND fare_amount > 0").cache()
    middle = found.agg(F.median("fare_amount")).first()[0]
    off, plain = found.agg(
        F.median(F.abs(F.col("fare_amount") - F.col("expected_fare"))), F.median(F.abs(F.col("fare_amount") - middle))
    ).first()
    assert off <= plain / 10
