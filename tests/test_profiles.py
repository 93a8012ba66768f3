"""Profiles on empty input and approximate counts against exact ones."""

from pyspark.sql import functions as F

from wayline.layout import FLIGHT_COLUMNS, TRIP_COLUMNS
from wayline.operators import profiles
from wayline.plans import flight_runs, trip_runs
from wayline.sources.tables import read_source_table


def test_profiles_give_zeros_on_empty_input(spark, small_dir):
    empty = read_source_table(spark, small_dir, "flight_records").where(F.lit(False))
    nulls = profiles.column_null_profile(empty, list(FLIGHT_COLUMNS), marker="NA").collect()
    assert len(nulls) == 31 and all(r.null_count == 0 and r.na_count == 0 and r.rows == 0 for r in nulls)
    distinct = profiles.column_distinct_profile(empty, list(FLIGHT_COLUMNS)).collect()
    assert len(distinct) == 31 and all(r.distinct_count == 0 for r in distinct)
    one = profiles.null_profile(empty, "DepTime", "null_deptime_count").first()
    assert (one.null_deptime_count, one.rows) == (0, 0)
    trips = read_source_table(spark, small_dir, "taxi_trips").where(F.lit(False))
    assert all(r.null_count == 0 for r in profiles.column_null_profile(trips, list(TRIP_COLUMNS)).collect())


def test_approx_distinct_within_five_percent(spark, odd_dir):
    exact = {r.column_name: r.distinct_count for r in flight_runs.flight_column_distinct_profile(spark, odd_dir).collect()}
    approx = {r.column_name: r.distinct_estimate for r in flight_runs.approx_flight_distinct_profile(spark, odd_dir).collect()}
    assert set(exact) == set(approx) == set(FLIGHT_COLUMNS)
    for column, count in exact.items():
        assert abs(approx[column] - count) <= 0.05 * max(count, 1), column


def test_approx_zips_per_date_within_five_percent(spark, odd_dir):
    trips = read_source_table(spark, odd_dir, "taxi_trips")
    exact = {
        r.d: r.n
        for r in trips.groupBy(F.to_date("tpep_pickup_datetime").alias("d"))
        .agg(F.count_distinct("pickup_zip").alias("n"))
        .collect()
    }
    approx = {r.pickup_date: r.zip_estimate for r in trip_runs.approx_trip_zips_per_date(spark, odd_dir).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[d] - n) <= 0.05 * max(n, 1) for d, n in exact.items())


def test_exact_quantiles_match_brute_force_with_a_hot_group(spark):
    import math
    import random

    from wayline.operators.aggregates import exact_quantiles_by_group

    rng = random.Random(7)
    rows = [("HUB", rng.randint(-20, 300)) for _ in range(6000)]  # one group holds most rows
    rows += [(f"A{i % 7}", rng.randint(-20, 60)) for i in range(700)]
    rows += [("A1", None), ("EMPTY", None)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(8)
    got = {r.k: (r.values, r.p50, r.p90) for r in exact_quantiles_by_group(df, ["k"], "v", {"p50": 0.5, "p90": 0.9}).collect()}
    expected = {}
    for key in {k for k, v in rows if v is not None}:
        values = sorted(v for k, v in rows if k == key and v is not None)
        n = len(values)
        expected[key] = (n, values[math.ceil(n * 0.5) - 1], values[math.ceil(n * 0.9) - 1])
    assert got == expected
