"""Runnable flight analyses over a folder of source tables.

Each function takes a SparkSession and the folder holding the landed
flight rows as ``flight_records.parquet`` (the 31 flight columns plus
``landing_file`` and ``landed_at``) and returns the analysis result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.functions.dates import flight_date
from wayline.functions.delay import CAUSE_PRIORITY, any_cause_reported, delay_type_is, with_delay_type
from wayline.functions.rows import whole_number
from wayline.layout import FLIGHT_COLUMNS, FLIGHT_STRING_COLUMNS
from wayline.operators import aggregates, chains, diff, files, profiles, sketches
from wayline.operators.caps import any_rows
from wayline.operators.samples import stratified_sample
from wayline.operators.tables import overwrite_table
from wayline.operators.type_drift import type_drift
from wayline.plans import flight_jobs
from wayline.sources.tables import read_source_table, stream_source_table
from wayline.streaming.daily_close import DailyClose, start_daily_close
from wayline.workspace import fresh_database, new_folder

# The flag and code columns whose raw values are profiled; for the cause
# columns only values that are not plain minutes are listed.
FLAG_PROFILE_COLUMNS = (
    "IsArrDelayed",
    "IsDepDelayed",
    "CancellationCode",
    "WeatherDelay",
    "NASDelay",
    "SecurityDelay",
    "LateAircraftDelay",
    "CarrierDelay",
)
MINUTE_COLUMNS = ("WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay", "CarrierDelay")

# The columns shown for flights that report a cause.
REPORTED_CAUSE_COLUMNS = CAUSE_PRIORITY + ("IsArrDelayed",)


def _flights(spark: SparkSession, folder: str) -> DataFrame:
    return read_source_table(spark, folder, "flight_records")


def delay_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Every flight record with its delay_type appended."""
    return with_delay_type(_flights(spark, folder))


def flights_by_delay_type(spark: SparkSession, folder: str, label: str = "WeatherDelay") -> DataFrame:
    """Flights whose derived delay_type equals ``label`` exactly.  The test
    is stated on the raw cause and flag columns so the scan can use it."""
    return _flights(spark, folder).where(delay_type_is(label)).withColumn("delay_type", F.lit(label))


def reported_delay_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Cause and arrival-flag columns of every flight reporting a cause."""
    return _flights(spark, folder).where(any_cause_reported()).select(*REPORTED_CAUSE_COLUMNS)


def reported_delay_causes_preview(spark: SparkSession, folder: str, rows: int = 20) -> DataFrame:
    """A preview: any ``rows`` flights that report a cause."""
    return any_rows(reported_delay_causes(spark, folder), rows)


def delay_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Flights per derived delay type, NULL included."""
    return aggregates.delay_type_counts(_flights(spark, folder))


def delay_type_by_carrier_month(spark: SparkSession, folder: str) -> DataFrame:
    """Flights per carrier, year, month and delay type."""
    return aggregates.delay_type_by_carrier_month(_flights(spark, folder))


def delay_type_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Flights per origin and delay type, with each type's share of the origin."""
    return aggregates.delay_type_by_origin(_flights(spark, folder))


def flag_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Raw values of the flag, code and cause columns (cause minutes left out), with counts."""
    return profiles.value_profile(_flights(spark, folder), list(FLAG_PROFILE_COLUMNS), MINUTE_COLUMNS)


def flight_column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL and exact NA counts per flight column, with the row count."""
    return profiles.column_null_profile(_flights(spark, folder), list(FLIGHT_COLUMNS), marker="NA")


def flight_column_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct non-NULL values per flight column."""
    return profiles.column_distinct_profile(_flights(spark, folder), list(FLIGHT_COLUMNS))


def approx_flight_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct non-NULL values per flight column."""
    return profiles.approx_distinct_profile(_flights(spark, folder), list(FLIGHT_COLUMNS))


def flight_deptime_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with a NULL departure time, and all rows."""
    return profiles.null_profile(_flights(spark, folder), "DepTime", "null_deptime_count")


def flight_deptime_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-NULL departure-time texts, and all rows."""
    return profiles.distinct_profile(_flights(spark, folder), "DepTime", "deptime_count")


def duplicate_flight_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Flight rows (31 columns) occurring more than once, with their copies."""
    return diff.duplicate_rows(_flights(spark, folder), list(FLIGHT_COLUMNS))


def late_flight_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landing files carrying flights dated more than a week before the file landed."""
    return files.late_files(_flights(spark, folder))


def replayed_flight_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landing files whose rows repeat an earlier file exactly, with that original."""
    return files.replayed_files(_flights(spark, folder))


def departure_delay_quantiles_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Per origin airport: flights with a numeric departure delay, and the
    exact median and 90th percentile of those delays in minutes.  ``NA``,
    NULL and other non-numeric texts are left out."""
    flights = _flights(spark, folder).select("Origin", whole_number("DepDelay").alias("dep_delay"))
    quantiles = aggregates.exact_quantiles_by_group(
        flights, ["Origin"], "dep_delay", {"median_dep_delay": 0.5, "p90_dep_delay": 0.9}
    )
    return quantiles.select(
        "Origin", F.col("values").alias("flights"), "median_dep_delay", "p90_dep_delay"
    )


def flight_route_delay_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Delay labels and exact departure-delay percentiles per flight date and route."""
    return aggregates.route_delays_by_day(_flights(spark, folder))


def delay_minutes_by_cause(spark: SparkSession, folder: str) -> DataFrame:
    """Delay minutes each cause brought per carrier and month, with its share of that month's minutes."""
    return aggregates.delay_minutes_by_cause(_flights(spark, folder))


def flight_clean_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the typed, labelled flight table, each flight once, from all landed rows."""
    database = fresh_database(spark, "flights")
    return flight_jobs.flight_clean_job(_flights(spark, folder), f"{database}.flights_clean", f"{database}.flights_rejected")


def aircraft_delay_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of late departures of each aircraft: where a delay began and how long it dragged on."""
    return chains.aircraft_delay_chains(_flights(spark, folder))


def flight_stratified_sample(spark: SparkSession, folder: str, n: int = 20, seed: int = 0) -> DataFrame:
    """A repeatable sample with equally many flights per origin and month, for tests that cover rare airports."""
    return stratified_sample(_flights(spark, folder).select(*FLIGHT_COLUMNS), ["Origin", "Year", "Month"], n, seed)


def flight_type_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files whose values would change the inferred type of a column."""
    return type_drift(_flights(spark, folder), list(FLIGHT_STRING_COLUMNS))


def flight_delay_weekly_shift(spark: SparkSession, folder: str) -> DataFrame:
    """How each week's departure delays moved, from a stored sketch per flight date."""
    delays = _flights(spark, folder).select(flight_date().alias("flight_date"), whole_number("DepDelay").alias("delay"))
    table = f"{fresh_database(spark, 'flights')}.daily_delays"
    overwrite_table(sketches.daily_distributions(delays, "flight_date", "delay"), table)
    return sketches.weekly_shift(spark.table(table), "flight_date")


def flight_daily_close(spark: SparkSession, folder: str) -> DataFrame:
    """Figures of every closed flight date, published by a stream over the landed flights, with the number of late rows."""
    close = DailyClose(fresh_database(spark, "flights"))
    flights = stream_source_table(spark, folder, "flight_records")
    start_daily_close(flights, close, new_folder(spark, "daily-ckpt"), {"availableNow": True}).awaitTermination()
    return close.figures(spark)
