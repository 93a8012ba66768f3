"""Samples, sketches and digests: what holds whatever the rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wayline.functions.dates import flight_date
from wayline.functions.rows import whole_number
from wayline.operators import digests, sketches
from wayline.operators.samples import stratified_sample
from wayline.plans import flight_runs
from wayline.sources import read_source_table


@pytest.fixture(scope="module")
def rows(spark):
    rows = [(k, i if i % 50 else None, "x" * (i % 3)) for k, n in (("hub", 900), ("rare", 3), (None, 40)) for i in range(n)]
    return spark.createDataFrame(rows + rows[:100], "k string, i int, s string")


def drawn(df):
    return {tuple(r) for r in df.collect()}


def test_a_sample_depends_on_the_rows_alone(spark, rows):
    sample = drawn(stratified_sample(rows, ["k"], 20))
    assert {k: sum(r[0] == k for r in sample) for k in ("hub", "rare", None)} == {"hub": 20, "rare": 3, None: 20}
    sizes = rows.distinct().groupBy("k").count().collect()
    assert {(r[0], r[3]) for r in sample} == {tuple(r) for r in sizes}
    assert drawn(stratified_sample(rows.orderBy(F.desc("i")).repartition(7), ["k"], 20)) == sample
    more = rows.union(spark.createDataFrame([("rare", i, "new") for i in range(100)], rows.schema))
    assert {r for r in drawn(stratified_sample(more, ["k"], 20)) if r[0] != "rare"} == {r for r in sample if r[0] != "rare"}
    assert {r[:3] for r in sample} < {r[:3] for r in drawn(stratified_sample(rows, ["k"], 40))}
    assert drawn(stratified_sample(rows, ["k"], 20, seed=1)) != sample


def test_every_row_has_the_same_chance(spark):
    rows = spark.range(40).select(F.lit(1).alias("k"), "id")
    times = {i: 0 for i in range(40)}
    for seed in range(60):
        for r in stratified_sample(rows, ["k"], 10, seed).collect():
            times[r["id"]] += 1
    assert 3 <= min(times.values()) and max(times.values()) <= 30  # 15 on average


def test_flight_sample(spark, odd_dir):
    flights = read_source_table(spark, odd_dir, "flight_records").drop("landing_file", "landed_at").distinct()
    found = flight_runs.flight_stratified_sample(spark, odd_dir)
    per = lambda df: {tuple(r)[:3]: r[3] for r in df.groupBy("Origin", "Year", "Month").count().collect()}
    assert per(found) == {k: min(20, n) for k, n in per(flights).items()}
    assert found.drop("stratum_rows").exceptAll(flights).isEmpty()


def test_weekly_shift_is_close_to_the_exact_quantiles(spark, small_dir):
    found = {r["week"]: r for r in flight_runs.flight_delay_weekly_shift(spark, small_dir).collect()}
    flights = read_source_table(spark, small_dir, "flight_records")
    delays: dict = {}
    for day, delay in flights.select(flight_date(), whole_number("DepDelay")).collect():
        if day and delay is not None:
            delays.setdefault(day - dt.timedelta(days=day.weekday()), []).append(delay)
    assert set(found) == set(delays)
    before = None
    for week, values in sorted(delays.items()):
        r, values = found[week], sorted(values)
        assert r["values"] == len(values)
        for name, q in (("median", 0.5), ("p90", 0.9)):
            low, high = (sum(v < r[name] for v in values), sum(v <= r[name] for v in values))
            assert low - 0.03 * len(values) - 1 <= q * len(values) <= high + 0.03 * len(values) + 1
            assert r[f"{name}_change"] == (None if before is None else r[name] - before[name])
        before = r


def test_sets_of_more_values_than_a_sketch_holds(spark):
    rows = spark.range(60_000).select(F.lit(dt.date(2024, 1, 1)).alias("d"), "id")
    later = spark.range(30_000, 60_000).select(F.lit(dt.date(2024, 1, 9)).alias("d"), "id")
    weeks = sketches.weekly_overlap(sketches.daily_sets(rows.union(later), "d", "id"), "d").orderBy("week").collect()
    assert weeks[0]["seen_before"] == 0 and abs(weeks[0]["values"] / 60_000 - 1) < 0.08
    assert abs(weeks[1]["seen_before"] / 30_000 - 1) < 0.12


def test_a_diff_reads_changed_partitions_and_buckets_only(spark, monkeypatch):
    left = spark.range(5000).selectExpr("id", "id % 10 AS part", "IF(id % 9 = 0, NULL, id) AS v")
    right = left.where("id <> 77").union(spark.createDataFrame([(5003, 3, None), (12, 2, 12)], left.schema))
    columns, compared, bag_diff = ["id", "v"], [], digests.bag_diff
    monkeypatch.setattr(digests, "bag_diff", lambda a, b, c: (compared.append(a.count() + b.count()), bag_diff(a, b, c))[1])
    sides = [digests.bucket_digests(df.repartition(n), columns, "part") for df, n in ((left, 3), (right, 5))]
    assert digests.changed_buckets(*sides).count() == 3
    found = digests.diff_by_digest(left, right, columns, "part", *sides)
    assert {tuple(r) for r in found.collect()} == {(77, 77, 1), (5003, None, -1), (12, 12, -1)}
    assert compared[0] < 20
    assert digests.diff_by_digest(left, left, columns, "part", sides[0], sides[0]).isEmpty()
