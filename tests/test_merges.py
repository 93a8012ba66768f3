"""Redeliveries applied to a date-partitioned trips store."""

import os
import uuid

from pyspark.sql import functions as F

from tests.compare import assert_same_bag
from wayline.layout import TRIP_COLUMNS
from wayline.plans import trip_jobs
from wayline.plans import trip_reference_sql as sql
from wayline.sources.tables import read_source_table
from wayline.workspace import fresh_database


def _setup(spark, folder):
    database = fresh_database(spark, "merge_tests")
    table = f"{database}.trips"
    trips = read_source_table(spark, folder, "taxi_trips")
    trip_jobs.store_trips(trips, table)
    return trips, read_source_table(spark, folder, "trip_resend"), table, database


def _partition_files(spark, table):
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()[1]
    root = location.replace("file:", "")
    out = {}
    for d in os.listdir(root):
        if d.startswith("pickup_date="):
            out[d] = sorted(os.listdir(os.path.join(root, d)))
    return out


def test_upsert_is_idempotent(spark, odd_dir):
    _, resend, table, _ = _setup(spark, odd_dir)
    trip_jobs.upsert_resent_trips(resend, table)
    trip_jobs.upsert_resent_trips(resend, table)
    assert_same_bag(trip_jobs.stored_trips(spark, table), odd_dir, sql.TRIP_RESEND_UPSERT_SQL)


def test_date_merge_is_idempotent_and_leaves_other_dates_alone(spark, small_dir):
    _, resend, table, _ = _setup(spark, small_dir)
    before = _partition_files(spark, table)
    trip_jobs.merge_resent_dates(resend, table)
    trip_jobs.merge_resent_dates(resend, table)
    after = _partition_files(spark, table)
    resent = {f"pickup_date={r.d}" for r in resend.select(F.to_date("tpep_pickup_datetime").alias("d")).distinct().collect()}
    assert resent and all(before[p] == after[p] for p in before if p not in resent)
    assert all(before[p] != after[p] for p in resent if p in before)
    assert_same_bag(trip_jobs.stored_trips(spark, table), small_dir, sql.TRIP_RESEND_MERGE_SQL)


def test_summary_refresh_rewrites_only_resent_dates(spark, small_dir):
    trips, resend, trips_table, database = _setup(spark, small_dir)
    summary_table = f"{database}.trip_summary"
    trip_jobs.trip_summary_job(trips, summary_table)
    before = _partition_files(spark, summary_table)
    refreshed = trip_jobs.refresh_summary_dates(resend, trips_table, summary_table)
    after = _partition_files(spark, summary_table)
    changed = {p for p in before if before[p] != after.get(p)}
    resent = {f"pickup_date={r.d}" for r in resend.select(F.to_date("tpep_pickup_datetime").alias("d")).distinct().collect()}
    assert changed == resent
    assert_same_bag(refreshed, small_dir, sql.TRIP_SUMMARY_REFRESH_DATES_SQL)


def test_upsert_keeps_rows_with_null_dates(spark):
    database = fresh_database(spark, "merge_tests")
    table = f"{database}.trips_{uuid.uuid4().hex[:6]}"
    schema = "trip_id long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, " \
             "trip_distance double, fare_amount double, pickup_zip int, dropoff_zip int"
    stored = spark.createDataFrame(
        [(1, None, None, 1.0, 5.0, 1, 1), (2, None, None, 2.0, 6.0, 1, 1), (2, None, None, 2.0, 6.0, 1, 1)], schema
    )
    trip_jobs.store_trips(stored, table)
    import datetime as dt

    resend = spark.createDataFrame([(2, dt.datetime(2024, 1, 15, 9), None, 2.0, 7.0, 1, 1)], schema)
    trip_jobs.upsert_resent_trips(resend, table)
    got = sorted((r.trip_id, r.fare_amount) for r in trip_jobs.stored_trips(spark, table).collect())
    assert got == [(1, 5.0), (2, 7.0)]
    assert list(TRIP_COLUMNS) == trip_jobs.stored_trips(spark, table).columns


TRIPS = (
    "trip_id long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "trip_distance double, fare_amount double, pickup_zip int, dropoff_zip int"
)


def _trip(trip_id, day, fare=5.0):
    import datetime as dt

    start = None if day is None else dt.datetime(2010, 1, 1, 9) + dt.timedelta(days=day)
    return (trip_id, start, None, 1.0, fare, 1, 1)


def test_a_trip_that_leaves_its_date_empty_is_stored_once(spark, scratch_dir):
    table = f"{fresh_database(spark)}.trips"
    trip_jobs.store_trips(spark.createDataFrame([_trip(1, 0), _trip(2, None), _trip(3, 4)], TRIPS), table)
    resend = spark.createDataFrame([_trip(1, 7, 6.0), _trip(2, 7, 7.0)], TRIPS)
    for _ in range(2):
        trip_jobs.upsert_resent_trips(resend, table)
        assert sorted((r.trip_id, r.fare_amount) for r in spark.table(table).collect()) == [(1, 6.0), (2, 7.0), (3, 5.0)]


def test_thousands_of_separate_dates(spark):
    trips = spark.createDataFrame([_trip(i, 2 * i) for i in range(4000)] + [_trip(9000, 3)], TRIPS)
    resend = spark.createDataFrame([_trip(i, 2 * i, 5.0 + (i == 7)) for i in range(4000)], TRIPS)
    assert sorted((r.trip_id, r.fare_amount, r["diff"]) for r in trip_jobs.resend_diff(trips, resend).collect()) == [(7, 5.0, 1), (7, 6.0, -1)]


def test_a_resent_missing_date_refreshes_its_summary_row(spark):
    database = fresh_database(spark)
    trips = spark.createDataFrame([_trip(1, None), _trip(2, 1)], TRIPS)
    trip_jobs.store_trips(trips, f"{database}.trips")
    trip_jobs.trip_summary_job(trips, f"{database}.summary")
    resend = spark.createDataFrame([_trip(1, None, 50.0)], TRIPS)
    summary = trip_jobs.refresh_summary_dates(resend, f"{database}.trips", f"{database}.summary")
    assert sorted(r.fare_amount for r in summary.collect()) == [5.0, 50.0]


def test_a_merge_from_many_tasks_writes_few_files_a_date(spark):
    table = f"{fresh_database(spark)}.trips"
    trip_jobs.store_trips(spark.createDataFrame([_trip(1, 0)], TRIPS), table)
    resend = spark.createDataFrame([_trip(i, i % 2) for i in range(160)], TRIPS).repartition(16)
    trip_jobs.merge_resent_dates(resend, table)
    assert len(spark.table(table).inputFiles()) <= 4


def test_negative_zero_differs_from_zero(spark):
    from wayline.operators.diff import bag_diff, duplicate_keys

    left, right = (spark.createDataFrame([(1, x)], "k int, x double") for x in (0.0, -0.0))
    assert sorted((str(r.x), r["diff"]) for r in bag_diff(left, right).collect()) == [("-0.0", -1), ("0.0", 1)]
    assert duplicate_keys(left.union(right), "k").first()["identical"] is False


def test_upsert_leaves_only_the_stored_table(spark, small_dir):
    _, resend, table, database = _setup(spark, small_dir)
    trip_jobs.upsert_resent_trips(resend, table)
    assert [t.name for t in spark.catalog.listTables(database)] == ["trips"]


def test_an_indexed_upsert_reads_only_dates_that_can_hold_a_resent_trip(spark, monkeypatch):
    from wayline.operators import merge

    database = fresh_database(spark)
    table, index = f"{database}.trips", f"{database}.trip_dates"
    trips = spark.createDataFrame([_trip(i, i % 40) for i in range(4000)] + [_trip(None, 3), _trip(-7, None)], TRIPS)
    trip_jobs.store_trips(trips, table, index)
    read, in_partitions = [], merge.in_partitions

    def watched(rows, column, partitions):
        found = in_partitions(rows, column, partitions)
        read.append({f.split("pickup_date=")[1].split("/")[0] for f in found.inputFiles()})
        return found

    monkeypatch.setattr(merge, "in_partitions", watched)
    for day in (50, 51):  # trip 5 moves on, and has to be found again where it moved
        resend = spark.createDataFrame([_trip(5, day, 9.0), _trip(90_000, 8, 9.0)], TRIPS)
        trip_jobs.upsert_resent_trips(resend, table, index)
    assert read == [{"2010-01-06", "2010-01-09"}, {"2010-01-06", "2010-01-09", "2010-02-20"}]
    changed = spark.table(table).where("fare_amount = 9").select("trip_id", F.col("pickup_date").cast("string")).collect()
    assert sorted(map(tuple, changed)) == [(5, "2010-02-21"), (90_000, "2010-01-09")]
    assert spark.table(table).count() == 4003


def test_an_index_lookup_reads_only_the_ranges_of_the_keys(spark):
    from wayline.operators import key_index

    index = f"{fresh_database(spark)}.ids"
    rows = spark.range(10_000).selectExpr("id - 5000 AS id", "id % 7 AS part")
    key_index.build_key_index(rows, "id", "part", index)
    keys = spark.createDataFrame([(-5000,), (77,), (123_456,), (None,)], "id long")
    assert key_index.indexed_rows(spark, index, keys, "id").count() <= 2 * (10_000 // key_index.RANGES + 1)
    assert sorted(r.part for r in key_index.partitions_of(spark, index, keys, "id", "part").collect()) == [0, 5077 % 7]


def test_taking_in_the_last_delivery_again_changes_nothing(spark, odd_dir):
    trips, resend = (read_source_table(spark, odd_dir, t) for t in ("taxi_trips", "trip_resend"))
    table = f"{fresh_database(spark)}.trip_history"
    assert_same_bag(trip_jobs.trip_history(trips, resend, table, (1, 2, 2)), odd_dir, sql.TRIP_HISTORY_SQL)
