"""Row caps against brute force; per-file analyses on hand-made rows."""

import datetime as dt

from pyspark.sql import functions as F

from tests.flight_rows import SCHEMA_DDL, flight
from tests.plans import count_nodes, formatted_plan
from wayline.layout import FLIGHT_COLUMNS
from wayline.operators.caps import smallest_rows
from wayline.operators.files import late_files, replayed_files


def test_smallest_rows_equals_brute_force_with_repeats_and_nulls(spark):
    rows = [((i * 7919) % 5003 if i % 97 else None, i % 5) for i in range(20000)]
    rows += [(3, 9)] * 5  # repeated rows near the cut
    df = spark.createDataFrame(rows, "k long, v int").repartition(8)
    for n in (1, 10, 150, 333):
        got = [tuple(r) for r in smallest_rows(df, n, ["k", "v"]).collect()]
        expected = sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1]))[:n]
        assert sorted(got, key=lambda r: (r[0], r[1])) == expected


def test_large_table_cap_prefilters_on_the_first_key(spark):
    df = spark.range(100000).select((F.col("id") * 7 % 100003).alias("k"))
    capped = smallest_rows(df, 10, ["k"])
    plan = formatted_plan(capped)
    assert count_nodes(plan, "Filter") == 1 and "<=" in plan
    assert [r.k for r in capped.collect()] == sorted(r.k for r in df.orderBy("k").limit(10).collect())


def test_smallest_rows_small_table_returns_all(spark):
    df = spark.createDataFrame([(2,), (1,)], "k long")
    assert [r.k for r in smallest_rows(df, 10, ["k"]).collect()] == [1, 2]


def _landed(spark, files):
    """files: {name: (landed_at, [flight rows])}"""
    rows = []
    for name, (landed, flights) in files.items():
        rows += [(name, landed) + f for f in flights]
    schema = "landing_file string, landed_at timestamp_ntz, " + SCHEMA_DDL
    return spark.createDataFrame(rows, schema)


def test_replayed_files_need_the_same_bag(spark):
    t = dt.datetime(2024, 3, 1, 10, 0)
    a, b = flight(FlightNum=1), flight(FlightNum=2)
    null_first = flight(TailNum=None, Origin="X")
    null_second = flight(TailNum="X", Origin=None)
    files = {
        "f1.csv": (t, [a, b, a]),
        "f2.csv": (t + dt.timedelta(days=1), [b, a, a]),  # same bag, other order: a replay
        "f3.csv": (t + dt.timedelta(days=2), [a, b]),  # fewer copies: not a replay
        "f4.csv": (t + dt.timedelta(days=3), [null_first]),
        "f5.csv": (t + dt.timedelta(days=4), [null_second]),  # NULL in another column: different
        "f0.csv": (t + dt.timedelta(days=5), [a, a, b]),  # later again: replay of f1
    }
    got = {tuple(r) for r in replayed_files(_landed(spark, files)).collect()}
    assert got == {("f2.csv", "f1.csv", 3), ("f0.csv", "f1.csv", 3)}


def test_replayed_files_fingerprint_every_flight_once(spark):
    t = dt.datetime(2024, 3, 1, 10, 0)
    flights = _landed(spark, {f"f{i}.csv": (t, [flight(FlightNum=i), flight(FlightNum=-i)]) for i in range(1, 6)})
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(name):
        read.add(1)
        return name

    assert replayed_files(flights.withColumn("landing_file", counted("landing_file"))) is not None
    assert read.value == 10  # rows are compared one by one only when the result is read


def test_late_files(spark):
    landed = dt.datetime(2024, 3, 20, 8, 0)
    files = {
        "late.csv": (landed, [flight(Year=2024, Month=3, DayofMonth=1), flight(Year=2024, Month=3, DayofMonth=19),
                              flight(Year=2024, Month=2, DayofMonth=30), flight(Year=None)]),
        "fresh.csv": (landed, [flight(Year=2024, Month=3, DayofMonth=13)]),
    }
    got = [tuple(r) for r in late_files(_landed(spark, files)).collect()]
    assert got == [("late.csv", landed, 1, 4, 19)]


def test_candidate_pairs_with_different_bags_are_not_confirmed(spark):
    from wayline.operators.files import _same_bags

    t = dt.datetime(2024, 3, 1, 10, 0)
    a, b = flight(FlightNum=1), flight(FlightNum=2)
    flights = _landed(spark, {"f1.csv": (t, [a, a, b]), "f2.csv": (t, [a, b, b]), "f3.csv": (t, [b, a, a])})
    pairs = spark.createDataFrame([("f2.csv", "f1.csv"), ("f3.csv", "f1.csv")], "landing_file string, original_file string")
    assert [r.landing_file for r in _same_bags(flights, pairs, list(FLIGHT_COLUMNS)).collect()] == ["f3.csv"]
