"""The typed flight table: what is kept, what is set aside, and what a rerun adds."""

import datetime as dt

from pyspark.sql import functions as F

from tests.flight_rows import SCHEMA_DDL, flight
from wayline.operators.aggregates import delay_minutes_by_cause, route_delays_by_day
from wayline.plans.flight_jobs import flight_clean_job
from wayline.workspace import fresh_database

# Texts invented to look like numbers without being plain whole numbers of 32 bits.
NOT_NUMBERS = [" 7", "7\n", "7.0", "1e3", "99999999999", "NA", "", None, "\u0667"]


def _landed(spark, rows, file="f1"):
    return spark.createDataFrame(rows, SCHEMA_DDL).withColumn("landing_file", F.lit(file))


def test_numbers_dates_and_reruns(spark):
    database = fresh_database(spark, "clean_tests")
    tables = f"{database}.clean", f"{database}.rejected"
    header = flight(Year=None, Month=None, DayofMonth=None, Origin="Origin")
    first = _landed(
        spark,
        [flight(), flight(), flight(DepDelay="+5", WeatherDelay=" NA"), flight(Month=2, DayofMonth=30), flight(Year=0), header, header],
    )
    clean = flight_clean_job(first, *tables)
    assert sorted((r.DepDelay, r.WeatherDelay, r.delay_type) for r in clean.collect()) == [(-3, None, None), (5, None, "WeatherDelay")]
    assert {r.flight_date for r in clean.collect()} == {dt.date(2024, 5, 6)}
    assert spark.table(tables[1]).count() == 4  # repeated header rows stay repeated
    for _ in range(2):
        assert flight_clean_job(first, *tables).count() == 2
        assert spark.table(tables[1]).count() == 4
    later = _landed(spark, [flight(), flight(FlightNum=5), flight(Year=2023, TailNum=None), header], "f2")
    assert flight_clean_job(later, *tables).count() == 4
    assert spark.table(tables[1]).count() == 5


def test_only_plain_whole_numbers_count_as_minutes(spark):
    rows = [flight(WeatherDelay=t, DepDelay=t) for t in NOT_NUMBERS] + [flight(WeatherDelay="-4", DepDelay="1"), flight(NASDelay="0", DepDelay="4")]
    causes = {r.cause: (r.flights, r.minutes, r.share) for r in delay_minutes_by_cause(_landed(spark, rows)).collect()}
    assert causes == {"WeatherDelay": (1, -4, 1.0), "NASDelay": (1, 0, 0.0)}
    (route,) = route_delays_by_day(_landed(spark, rows)).collect()
    assert (route.flights, route.dep_delay_p50) == (11, 2.5)
    assert abs(route.dep_delay_p90 - 3.7) < 1e-9


def test_no_minutes_at_all_give_no_share(spark):
    (only,) = delay_minutes_by_cause(_landed(spark, [flight(NASDelay="0")])).collect()
    assert (only.minutes, only.share) == (0, None)
