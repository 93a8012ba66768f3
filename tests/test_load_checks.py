"""Load reconciliation fails on a dropped, duplicated or altered row."""

import uuid

import pytest
from pyspark.sql import functions as F

from tests.flight_rows import csv_line, flight, write_file
from wayline.operators.checks import CheckFailed
from wayline.operators.tables import append_table, overwrite_table
from wayline.plans import flight_jobs


@pytest.fixture()
def landed(spark, scratch_dir):
    folder = f"{scratch_dir}/landing"
    write_file(folder, "landing/2024/01/01/a.csv", [csv_line(flight(FlightNum=i)) for i in range(5)])
    write_file(folder, "landing/2024/01/02/b.csv", [csv_line(flight(FlightNum=10 + i, DepTime=None if i == 0 else "9")) for i in range(3)])
    spark.sql("CREATE DATABASE IF NOT EXISTS load_checks")
    return folder, f"load_checks.t_{uuid.uuid4().hex[:8]}"


def _passed(report):
    return {r.metric: r.passed for r in report.collect()}


def test_clean_load_passes(spark, landed):
    folder, table = landed
    flight_jobs.flight_full_load_job(spark, folder, table)
    assert all(_passed(flight_jobs.flight_load_reconciliation(spark, folder, table)).values())


@pytest.mark.parametrize("damage", ["drop", "duplicate", "null_deptime"])
def test_damaged_load_fails(spark, landed, damage):
    folder, table = landed
    flight_jobs.flight_full_load_job(spark, folder, table)
    rows = spark.table(table)
    if damage == "drop":
        damaged = rows.where("FlightNum <> 3")
    elif damage == "duplicate":
        damaged = rows.unionByName(rows.where("FlightNum = 3"))
    else:
        damaged = rows.withColumn("DepTime", F.when(F.col("FlightNum") == 3, None).otherwise(F.col("DepTime")))
    overwrite_table(damaged, table)
    with pytest.raises(CheckFailed):
        flight_jobs.flight_load_reconciliation(spark, folder, table)
    assert not all(_passed(flight_jobs.flight_load_reconciliation(spark, folder, table, fail=False)).values())


def test_per_file_reconciliation_names_the_damaged_file(spark, landed):
    folder, table = landed
    flight_jobs.flight_stamped_load(spark, folder, table)
    stamped = spark.table(table)
    overwrite_table(stamped.where("FlightNum <> 11"), table)
    report = {r.landing_file: r for r in flight_jobs.flight_load_reconciliation_by_file(spark, folder, table).collect()}
    assert set(report) == {"landing/2024/01/01/a.csv", "landing/2024/01/02/b.csv"}
    assert report["landing/2024/01/01/a.csv"].passed
    bad = report["landing/2024/01/02/b.csv"]
    assert (bad.file_rows, bad.table_rows, bad.file_null_deptime, bad.table_null_deptime, bad.passed) == (3, 2, 1, 1, False)


def test_schema_check_flags_extra_leading_column(spark, landed):
    folder, table = landed
    rows = flight_jobs.flight_full_load_job(spark, folder, table)
    append_target = f"{table}_extra"
    append_table(rows.select(F.lit(1).alias("extra"), *rows.columns), append_target)
    report = flight_jobs.flight_schema_check(spark, append_target).collect()
    assert not report[0].passed and report[0].actual_type == "int"
