"""Validators must fail on a dropped, duplicated or altered row."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wayline.layout import TRIP_COLUMNS
from wayline.operators.checks import CheckFailed, check_expectations, raise_if_failed
from wayline.operators.diff import SchemaMismatch, bag_diff
from wayline.operators.aggregates import trip_summary
from wayline.plans.trip_jobs import trip_summary_reconciliation, trip_summary_totals_check
from wayline.sources.tables import read_source_table


@pytest.fixture(scope="module")
def trips(spark, small_dir):
    cached = read_source_table(spark, small_dir, "taxi_trips").select(*TRIP_COLUMNS).cache()
    yield cached
    cached.unpersist()


def _passed(report):
    return all(r.passed for r in report.collect())


def test_reconciliation_passes_on_the_true_summary(trips):
    assert _passed(trip_summary_reconciliation(trips, trip_summary(trips)))
    assert _passed(trip_summary_totals_check(trips, trip_summary(trips)))


def test_reconciliation_fails_on_a_dropped_row(trips):
    summary = trip_summary(trips)
    one = summary.limit(1)
    damaged = summary.exceptAll(one)
    assert not _passed(trip_summary_reconciliation(trips, damaged))
    assert not _passed(trip_summary_totals_check(trips, damaged))


def test_reconciliation_fails_on_a_duplicated_row(trips):
    summary = trip_summary(trips)
    damaged = summary.unionAll(summary.where("fare_amount > 0").limit(1))
    assert not _passed(trip_summary_reconciliation(trips, damaged))
    assert not _passed(trip_summary_totals_check(trips, damaged))


def test_reconciliation_fails_on_a_changed_key(trips):
    summary = trip_summary(trips)
    damaged = summary.withColumn(
        "pickup_zip", F.when(F.col("pickup_zip") == F.lit(summary.first().pickup_zip), F.lit(-1)).otherwise(F.col("pickup_zip"))
    ).withColumn("pickup_date", F.coalesce("pickup_date", F.to_date(F.lit("2000-01-01"))))
    assert not _passed(trip_summary_reconciliation(trips, damaged))


def test_key_reconciliation_catches_a_renamed_key(trips):
    from wayline.plans.trip_jobs import trip_summary_key_reconciliation

    summary = trip_summary(trips)
    assert trip_summary_key_reconciliation(trips, summary).count() == 0
    first = summary.where("pickup_zip IS NOT NULL AND pickup_date IS NOT NULL").first()
    renamed = summary.withColumn(
        "pickup_zip",
        F.when((F.col("pickup_date") == F.lit(first.pickup_date)) & (F.col("pickup_zip") == F.lit(first.pickup_zip)), F.lit(-7))
        .otherwise(F.col("pickup_zip")),
    )
    # The counts still agree, so only the keys show the change.
    report = {r.metric: r.passed for r in trip_summary_reconciliation(trips, renamed).collect()}
    assert report == {"dt_count": True, "rows": True, "shared_keys": False}
    diffs = {(r.pickup_zip, r.diff) for r in trip_summary_key_reconciliation(trips, renamed).collect()}
    assert diffs == {(-7, 1), (first.pickup_zip, -1)}


def test_raise_if_failed(spark):
    good = spark.createDataFrame([("rows", True)], "metric string, passed boolean")
    bad = spark.createDataFrame([("rows", True), ("dt_count", False)], "metric string, passed boolean")
    assert raise_if_failed(good, "probe").collect() == good.collect()
    with pytest.raises(CheckFailed, match="dt_count"):
        raise_if_failed(bad, "probe")


def test_bag_diff_is_empty_only_for_equal_bags(spark):
    schema = "k int, v double, s string"
    a = spark.createDataFrame([(1, 1.5, None), (1, 1.5, None), (2, None, "x")], schema)
    same = spark.createDataFrame([(2, None, "x"), (1, 1.5, None), (1, 1.5, None)], schema)
    fewer = spark.createDataFrame([(1, 1.5, None), (2, None, "x")], schema)
    changed = spark.createDataFrame([(1, 1.5, None), (1, 1.5000000001, None), (2, None, "x")], schema)
    assert bag_diff(a, same).count() == 0
    assert [(r.k, r.diff) for r in bag_diff(a, fewer).collect()] == [(1, 1)]
    assert sorted((r.v, r.diff) for r in bag_diff(a, changed).collect()) == [(1.5, 1), (1.5000000001, -1)]


def test_bag_diff_refuses_different_schemas(spark):
    with pytest.raises(SchemaMismatch):
        bag_diff(spark.createDataFrame([(1,)], "k int"), spark.createDataFrame([(1,)], "k long"))


def test_expectations(spark):
    expectations = spark.createDataFrame(
        [(1, "t", "rows", ">", 5.0), (2, "t", "rows", "=", 3.0), (3, "t", "nope", "<", 1.0),
         (4, "u", "rows", ">=", 0.0), (5, "t", "rows", "!=", 1.0)],
        "expectation_id int, table_name string, metric string, op string, bound double",
    )
    metrics = spark.createDataFrame([("t", "rows", 10.0)], "table_name string, metric string, actual double")
    got = {r.expectation_id: (r.actual, r.passed) for r in check_expectations(expectations, metrics).collect()}
    assert got == {1: (10.0, True), 2: (10.0, False), 3: (None, False), 4: (None, False), 5: (10.0, False)}


rows_strategy = st.lists(
    st.tuples(st.sampled_from([1, 2, None]), st.sampled_from([0.5, -0.25, None]), st.sampled_from(["a", "NA", None])),
    max_size=8,
)


@settings(max_examples=30, deadline=None)
@given(left=rows_strategy, right=rows_strategy)
def test_bag_diff_property(spark, left, right):
    schema = "k int, v double, s string"
    diff = bag_diff(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema)).collect()
    expected = Counter(left)
    expected.subtract(Counter(right))
    signed = {row: n for row, n in expected.items() if n}
    assert {(r.k, r.v, r.s): r.diff for r in diff} == signed
    assert (len(diff) == 0) == (Counter(left) == Counter(right))


def test_totals_check_sees_a_dropped_row_without_sums(spark):
    import datetime as dt

    columns = "tpep_pickup_datetime timestamp_ntz, pickup_zip int, trip_distance double, fare_amount double"
    trips = spark.createDataFrame([(dt.datetime(2024, 1, 1), 1, 2.0, 3.0), (dt.datetime(2024, 1, 2), None, None, None)], columns)
    summary = trip_summary(trips)
    assert _passed(trip_summary_totals_check(trips, summary))
    assert not _passed(trip_summary_totals_check(trips, summary.where("pickup_zip = 1")))
