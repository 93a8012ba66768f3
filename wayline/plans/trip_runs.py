"""Runnable trip jobs over a folder of source tables.

Each function takes a SparkSession and the folder holding ``taxi_trips``,
``trip_resend`` (and friends) as parquet, runs one job end to end and
returns its result.  Jobs that write create a fresh database under the
session's work folder, so runs never collide and the written tables stay
readable after the call.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.layout import TRIP_COLUMNS
from wayline.operators import aggregates, diff, profiles, sketches, trip_flows
from wayline.operators.checks import raise_if_failed
from wayline.operators.fares import expected_fares
from wayline.operators.tables import overwrite_table
from wayline.plans import trip_jobs
from wayline.sources.sql_text import run_sql_over_frames
from wayline.sources.tables import read_source_table, stream_source_table
from wayline.streaming import start_trip_demand
from wayline.workspace import fresh_database, new_folder


def _trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_source_table(spark, folder, "taxi_trips")


def _resend(spark: SparkSession, folder: str) -> DataFrame:
    return read_source_table(spark, folder, "trip_resend")


def _summary_table(spark: SparkSession, folder: str) -> tuple[DataFrame, str]:
    database = fresh_database(spark, "trips")
    table = f"{database}.trip_summary"
    trips = _trips(spark, folder)
    trip_jobs.trip_summary_job(trips, table)
    return trips, table


def trip_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store trip_summary; return it read back."""
    database = fresh_database(spark, "trips")
    return trip_jobs.trip_summary_job(_trips(spark, folder), f"{database}.trip_summary")


def trip_summary_reconciliation(spark: SparkSession, folder: str, fail: bool = True) -> DataFrame:
    """Write the summary, then compare its distinct dates and rows with the source grain; raises on a mismatch."""
    trips, table = _summary_table(spark, folder)
    report = trip_jobs.trip_summary_reconciliation(trips, trip_jobs.read_summary(spark, table))
    return raise_if_failed(report, "trip summary reconciliation") if fail else report


def trip_summary_key_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of a freshly written summary that differ from the source grain
    (empty on correct code)."""
    trips, table = _summary_table(spark, folder)
    return trip_jobs.trip_summary_key_reconciliation(trips, trip_jobs.read_summary(spark, table))


def trip_summary_totals_check(spark: SparkSession, folder: str, fail: bool = True) -> DataFrame:
    """Write the summary, then compare its distance and fare totals with the source totals; raises on a mismatch."""
    trips, table = _summary_table(spark, folder)
    report = trip_jobs.trip_summary_totals_check(trips, trip_jobs.read_summary(spark, table))
    return raise_if_failed(report, "trip summary totals") if fail else report


def trip_summary_test_run(spark: SparkSession, folder: str) -> DataFrame:
    """Reset trip_summary, rebuild it and check its date and row counts; raises when a check fails."""
    database = fresh_database(spark, "trips")
    return trip_jobs.trip_summary_test_run(_trips(spark, folder), f"{database}.trip_summary")


def fare_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 10,000 trips with the smallest trip_id, then fares below 30, stored as filtered_taxis."""
    database = fresh_database(spark, "trips")
    return trip_jobs.fare_filter_job(_trips(spark, folder), f"{database}.filtered_taxis")


def fare_filter_full(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip with a fare below 30, stored as filtered_taxis."""
    database = fresh_database(spark, "trips")
    return trip_jobs.fare_filter_job(_trips(spark, folder), f"{database}.filtered_taxis", cap=None)


def daily_trip_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild trip_summary, then filtered_taxis, and report both row counts."""
    database = fresh_database(spark, "trips")
    return trip_jobs.daily_trip_refresh(
        _trips(spark, folder), f"{database}.trip_summary", f"{database}.filtered_taxis"
    )


def trip_count_smoke(spark: SparkSession, folder: str) -> DataFrame:
    """Count the trips with the stored SQL text (table name bound) and check there are more than five."""
    view = f"trips_{uuid.uuid4().hex[:12]}"
    _trips(spark, folder).createOrReplaceTempView(view)
    try:
        # The result is analyzed when created, so the view can go at once.
        return trip_jobs.trip_count_smoke(spark, view)
    finally:
        spark.catalog.dropTempView(view)


def trip_key_grain_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct pickup dates and distinct (date, zip) pairs of the trips."""
    return profiles.key_grain_profile(_trips(spark, folder))


def trip_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, distance and fare per pickup date."""
    return aggregates.trip_daily_totals(_trips(spark, folder))


def trip_column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL count per trip column, with the row count."""
    return profiles.column_null_profile(_trips(spark, folder), list(TRIP_COLUMNS))


def duplicate_trip_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Trip ids that occur more than once, with their copies and whether the copies agree."""
    return diff.duplicate_keys(_trips(spark, folder).select(*TRIP_COLUMNS), "trip_id")


def approx_trip_zips_per_date(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct pickup zips per pickup date."""
    trips = _trips(spark, folder)
    dated = trips.select(F.to_date("tpep_pickup_datetime").alias("pickup_date"), "pickup_zip")
    return profiles.approx_distinct_per_group(dated, ["pickup_date"], "pickup_zip", "zip_estimate")


def trip_resend_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Bag diff of the stored trips of the resent dates against the redelivery."""
    return trip_jobs.resend_diff(_trips(spark, folder), _resend(spark, folder))


def _stored_trips_table(spark: SparkSession, folder: str, index: str | None = None) -> str:
    database = fresh_database(spark, "trips")
    table = f"{database}.trips"
    trip_jobs.store_trips(_trips(spark, folder), table, index and f"{database}.{index}")
    return table


def trip_resend_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Store the trips by date with an index of their ids, then merge the redelivery by trip_id."""
    table = _stored_trips_table(spark, folder, "trip_dates")
    return trip_jobs.upsert_resent_trips(_resend(spark, folder), table, f"{table.rpartition('.')[0]}.trip_dates")


def trip_resend_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Store the trips by date, then replace the resent dates by the redelivery."""
    table = _stored_trips_table(spark, folder)
    return trip_jobs.merge_resent_dates(_resend(spark, folder), table)


def trip_summary_refresh_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Store trips and summary, apply the redelivery, and rewrite only the resent dates of the summary."""
    database = fresh_database(spark, "trips")
    trips_table, summary_table = f"{database}.trips", f"{database}.trip_summary"
    trips = _trips(spark, folder)
    trip_jobs.store_trips(trips, trips_table)
    trip_jobs.trip_summary_job(trips, summary_table)
    return trip_jobs.refresh_summary_dates(_resend(spark, folder), trips_table, summary_table)


def trip_summary_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The trip summary written as Spark SQL text over the trips frame;
    Catalyst plans it exactly like the DataFrame version."""
    trips = _trips(spark, folder).select("tpep_pickup_datetime", "pickup_zip", "trip_distance", "fare_amount")
    return run_sql_over_frames(spark, "trip_summary", trips=trips)


def trip_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Known defects of the trip feed counted per pickup date."""
    return profiles.trip_quality_profile(_trips(spark, folder))


def trip_redelivery_run(spark: SparkSession, folder: str) -> DataFrame:
    """Store trips and summary, take in the redelivery, and report the totals of its dates before and after."""
    database = fresh_database(spark, "trips")
    trips_table, summary_table = f"{database}.trips", f"{database}.trip_summary"
    trips = _trips(spark, folder)
    trip_jobs.store_trips(trips, trips_table)
    trip_jobs.trip_summary_job(trips, summary_table)
    return trip_jobs.trip_redelivery_run(_resend(spark, folder), trips_table, summary_table, f"{database}.redelivery_report")


def stream_trip_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly trips and fares per pickup zip, kept by a stream over the trips table."""
    table = f"{fresh_database(spark, 'trips')}.trip_demand"
    trips = stream_source_table(spark, folder, "taxi_trips")
    start_trip_demand(trips, table, new_folder(spark, "demand-ckpt"), {"availableNow": True}).awaitTermination()
    spark.catalog.refreshTable(table)
    return spark.table(table)


def trip_totals_all_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and fares between zips, with totals per pickup zip, per drop-off zip and overall."""
    return trip_flows.trip_totals_all_levels(_trips(spark, folder))


def trips_under_way_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """The most trips under way at once on every date, and when."""
    return trip_flows.trips_under_way_peaks(_trips(spark, folder))


def trip_correction_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Store the trips and their digests, merge the redelivery by trip_id, and list every stored row that changed."""
    database = fresh_database(spark, "trips")
    before, after = f"{database}.trips_before", f"{database}.trips"
    for table in (before, after):
        trip_jobs.store_trips(_trips(spark, folder), table)
    return trip_jobs.correction_diff(_resend(spark, folder), before, after, f"{database}.trip_digests")


def trip_weekly_zip_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct pickup zips of each week and how many the week before had too, from a stored sketch per date."""
    dated = _trips(spark, folder).select(F.to_date("tpep_pickup_datetime").alias("pickup_date"), "pickup_zip")
    table = f"{fresh_database(spark, 'trips')}.daily_zips"
    overwrite_table(sketches.daily_sets(dated, "pickup_date", "pickup_zip"), table)
    return sketches.weekly_overlap(spark.table(table), "pickup_date")


def trip_history_load(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every trip across the first delivery and the redelivery, to report figures as they stood before and after."""
    table = f"{fresh_database(spark, 'trips')}.trip_history"
    return trip_jobs.trip_history(_trips(spark, folder), _resend(spark, folder), table)


def trip_fare_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """What each trip usually costs, to fill in missing fares and find mischarged trips."""
    return expected_fares(_trips(spark, folder))
