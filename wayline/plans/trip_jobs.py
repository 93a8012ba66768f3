"""Trip jobs: the daily summary, the fare table, validations and
redeliveries.  Each job takes DataFrames and table names, writes through
the table sinks and returns the written table read back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.functions.dates import pickup_date, within_days
from wayline.layout import TRIP_COLUMNS
from wayline.operators.aggregates import TRIP_MEASURES, trip_summary
from wayline.operators.caps import smallest_rows
from wayline.operators.checks import CheckFailed, compare_metrics, raise_if_failed, relative_close
from wayline.operators.diff import bag_diff
from wayline.operators.digests import bucket_digests, diff_by_digest
from wayline.operators.history import take_in_delivery
from wayline.operators.key_index import build_key_index
from wayline.operators.matching import rows_with_values
from wayline.operators.merge import replace_whole_partitions, upsert_by_key
from wayline.operators.profiles import key_grain_profile
from wayline.operators.tables import overwrite_table, reset_table
from wayline.sources.sql_text import run_sql_file

SUMMARY_COLUMNS = ["pickup_date", "pickup_zip", "trip_distance", "fare_amount"]
FARE_BOUND = 30.0
FARE_CAP = 10_000


def read_summary(spark: SparkSession, table: str) -> DataFrame:
    """The summary table with its columns in their stated order."""
    return spark.table(table).select(*SUMMARY_COLUMNS)


def trip_summary_job(trips: DataFrame, table: str) -> DataFrame:
    """Sum distance and fare per pickup date and zip and replace ``table``.

    The table is partitioned by pickup date so a redelivery can rewrite
    single dates.  A rerun leaves one copy; a failed run leaves the previous
    table readable."""
    summary = trip_summary(trips)
    overwrite_table(summary.hint("rebalance", "pickup_date"), table, partition_by=["pickup_date"])
    return read_summary(trips.sparkSession, table)


def fare_filter(trips: DataFrame, bound: float = FARE_BOUND) -> DataFrame:
    """Trips whose fare is strictly below ``bound``; NULL fares drop out."""
    return trips.where(F.col("fare_amount") < F.lit(bound))


def capped_trips(trips: DataFrame, cap: int = FARE_CAP) -> DataFrame:
    """The ``cap`` trips with the smallest trip_id (repeats counted), as a
    lazy view; other columns break ties so the cap is repeatable."""
    return smallest_rows(trips.select(*TRIP_COLUMNS), cap, list(TRIP_COLUMNS))


def fare_filter_job(
    trips: DataFrame,
    table: str,
    cap: int | None = FARE_CAP,
    bound: float = FARE_BOUND,
    view: str | None = None,
) -> DataFrame:
    """Cap first, then keep cheap fares, and replace ``table``: the result is
    the cheap trips among the capped rows.  ``cap=None`` filters all trips.

    The input is exposed as a session view (``view``, or a unique name so
    concurrent runs never share one) that is not stored; only the filtered
    rows are."""
    spark = trips.sparkSession
    source = capped_trips(trips, cap) if cap is not None else trips.select(*TRIP_COLUMNS)
    own_view = view is None
    view = view or f"taxi_raw_{uuid.uuid4().hex[:12]}"
    source.createOrReplaceTempView(view)
    try:
        overwrite_table(fare_filter(spark.table(view), bound), table)
    finally:
        if own_view:
            spark.catalog.dropTempView(view)
    return spark.table(table).select(*TRIP_COLUMNS)


def summary_counts(summary: DataFrame) -> DataFrame:
    """One row: distinct non-NULL pickup dates and rows of a summary."""
    return summary.agg(
        F.count_distinct("pickup_date").alias("dt_count"),
        F.count(F.lit(1)).alias("rows"),
    )


def trip_summary_reconciliation(trips: DataFrame, summary: DataFrame) -> DataFrame:
    """A stored summary against its source: distinct non-NULL dates, rows
    against distinct (date, zip) pairs, and the pairs that both have, which
    tells a summary row with a wrong key.  NULL keys are equal."""
    source = trips.select(pickup_date().alias("pickup_date"), "pickup_zip", F.lit(0).alias("stored"), F.lit(1).alias("known"))
    stored = summary.select("pickup_date", "pickup_zip", F.lit(1).alias("stored"), F.lit(0).alias("known"))
    keys = source.unionByName(stored).groupBy("pickup_date", "pickup_zip").agg(
        F.sum("stored").alias("stored"), F.max("known").alias("known")
    )
    in_summary, in_source, pairs = F.col("stored") > 0, F.col("known") > 0, F.count_if(F.col("known") > 0)
    values = {
        "dt_count": (
            F.count_distinct(F.when(in_summary, F.col("pickup_date"))),
            F.count_distinct(F.when(in_source, F.col("pickup_date"))),
        ),
        "rows": (F.coalesce(F.sum("stored"), F.lit(0)), pairs),
        "shared_keys": (F.count_if(in_summary & in_source), pairs),
    }
    one_row = keys.agg(
        *[F.struct(s.alias("summary_value"), t.alias("source_value")).alias(name) for name, (s, t) in values.items()]
    )
    rows = F.array(*[F.struct(F.lit(name).alias("metric"), f"{name}.summary_value", f"{name}.source_value") for name in values])
    return one_row.select(F.inline(rows)).withColumn("passed", F.col("summary_value") == F.col("source_value"))


def trip_summary_key_reconciliation(trips: DataFrame, summary: DataFrame) -> DataFrame:
    """Summary keys against the source's distinct (pickup_date, pickup_zip)
    pairs: one row per key whose count differs, with diff = summary rows -
    1 for a source key (so a missing key gives -1, a doubled one +1, a key
    absent from the source +1).  Empty when every source key appears once
    and nothing else does; NULL keys compare equal."""
    grain = trips.select(pickup_date().alias("pickup_date"), "pickup_zip").distinct()
    return bag_diff(summary.select("pickup_date", "pickup_zip"), grain)


def trip_summary_totals_check(trips: DataFrame, summary: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Distance and fare totals of the summary against the source totals,
    equal within ``tolerance`` relative to the larger magnitude, and its rows
    against the source's distinct (date, zip) pairs, which must be equal."""
    measures = list(TRIP_MEASURES)
    pair = F.struct(pickup_date().alias("pickup_date"), "pickup_zip")
    source = trips.agg(*[F.sum(m).alias(m) for m in measures], F.count_distinct(pair).alias("rows"))
    stored = summary.agg(*[F.sum(m).alias(m) for m in measures], F.count(F.lit(1)).alias("rows"))
    left, right = F.col("summary_total"), F.col("source_total")
    return compare_metrics(
        stored,
        source,
        [*measures, "rows"],
        key="measure",
        left_name="summary_total",
        right_name="source_total",
        cast="double",
        passed=F.when(F.col("measure") == "rows", left == right).otherwise(relative_close(left, right, tolerance)),
    ).select("measure", "source_total", "summary_total", "passed")


def trip_summary_test_run(trips: DataFrame, table: str, fail: bool = True) -> DataFrame:
    """Reset the summary table, run the job, then check its date and row
    counts against the source; raises when a check fails."""
    spark = trips.sparkSession
    reset_table(spark, table)
    written = trip_summary_job(trips, table)
    report = compare_metrics(
        key_grain_profile(trips),
        summary_counts(written),
        ["dt_count", "rows"],
        key="check",
        left_name="expected",
        right_name="actual",
    )
    return raise_if_failed(report, "trip summary test run") if fail else report


def trip_count_smoke(spark: SparkSession, table: str, minimum_rows: int = 5) -> DataFrame:
    """Run the stored trip-count SQL over ``table`` (bound as a parameter)
    and check that it holds more than ``minimum_rows`` rows."""
    counted = run_sql_file(spark, "trip_count", table=table)
    return counted.select(
        F.col("rows").cast("bigint").alias("rows"),
        (F.col("rows") > F.lit(minimum_rows)).alias("passed"),
    )


def daily_trip_refresh(trips: DataFrame, summary_table: str, fare_table: str) -> DataFrame:
    """The scheduled run: rebuild the summary, then (only if that succeeded)
    the capped fare table; report each table's row count."""
    spark = trips.sparkSession
    trip_summary_job(trips, summary_table)
    fare_filter_job(trips, fare_table)
    sizes = [
        spark.table(t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, t in (("trip_summary", summary_table), ("filtered_taxis", fare_table))
    ]
    return sizes[0].unionByName(sizes[1])


# --- redeliveries -----------------------------------------------------------

def store_trips(trips: DataFrame, table: str, index: str | None = None) -> DataFrame:
    """Store trips partitioned by pickup date (NULL dates in their own
    partition).  The rows are rebalanced by date before the write: adaptive
    execution splits a busy date over several tasks and merges quiet ones,
    so files stay near the advisory size whatever the skew.  ``index`` names a
    table for the index from trip ids to pickup dates, which upserts use."""
    dated = trips.select(*TRIP_COLUMNS).withColumn("pickup_date", pickup_date())
    overwrite_table(dated.hint("rebalance", "pickup_date"), table, partition_by=["pickup_date"])
    if index:
        build_key_index(trips.sparkSession.table(table), "trip_id", "pickup_date", index)
    return stored_trips(trips.sparkSession, table)


def stored_trips(spark: SparkSession, table: str) -> DataFrame:
    """The seven trip columns of a stored trips table."""
    return spark.table(table).select(*TRIP_COLUMNS)


def _dated(resend: DataFrame) -> DataFrame:
    return resend.select(*TRIP_COLUMNS).withColumn("pickup_date", pickup_date())


def merge_resent_dates(resend: DataFrame, trips_table: str) -> DataFrame:
    """Replace the stored trips of every pickup date present in the
    redelivery by the redelivered rows; other dates stay untouched.
    Idempotent on replay."""
    replace_whole_partitions(_dated(resend), trips_table)
    return stored_trips(resend.sparkSession, trips_table)


def upsert_resent_trips(resend: DataFrame, trips_table: str, index: str | None = None) -> DataFrame:
    """Merge the redelivery by trip_id: stored rows of a resent id (repeats
    included) give way to its resent row, new ids are inserted, withdrawn
    trips stay.  Idempotent on replay.  With the ``index`` of the stored trips,
    only the dates that can hold a resent trip are read."""
    upsert_by_key(trips_table, _dated(resend), "trip_id", "pickup_date", index)
    return stored_trips(resend.sparkSession, trips_table)


def refresh_summary_dates(resend: DataFrame, trips_table: str, summary_table: str) -> DataFrame:
    """Apply the redelivery to the stored trips, then rewrite only the
    summary partitions of the resent dates from the merged trips."""
    spark = resend.sparkSession
    merge_resent_dates(resend, trips_table)
    scope = rows_with_values(spark.table(trips_table), _dated(resend), "pickup_date")
    replace_whole_partitions(trip_summary(scope), summary_table)
    return read_summary(spark, summary_table)


def resend_diff(trips: DataFrame, resend: DataFrame) -> DataFrame:
    """Bag diff of the stored trips of the resent dates against the
    redelivery (diff = stored count - resent count, never 0).

    The first and last resent date bound the trips scan; a semi-join then
    keeps the resent dates."""
    dates = resend.select(pickup_date().alias("pickup_date")).distinct()
    first, last = dates.agg(F.min("pickup_date"), F.max("pickup_date")).first()
    time_type = trips.schema["tpep_pickup_datetime"].dataType.simpleString()
    bounded = trips.where(within_days("tpep_pickup_datetime", first, last, time_type) | F.col("tpep_pickup_datetime").isNull())
    dated = bounded.withColumn("_date", pickup_date())
    left = dated.join(dates, F.col("_date").eqNullSafe(F.col("pickup_date")), "left_semi")
    return bag_diff(left.select(*TRIP_COLUMNS), resend.select(*TRIP_COLUMNS))


def trip_history(trips: DataFrame, resend: DataFrame, table: str, deliveries: tuple[int, ...] = (1, 2)) -> DataFrame:
    """Keep every version of every trip: the first delivery, then the redelivery of whole pickup dates.

    ``deliveries`` are taken in one after the other; a repeated last one changes nothing."""
    for delivery in deliveries:
        take_in_delivery(table, _dated(trips if delivery == 1 else resend), delivery, "pickup_date")
    return trips.sparkSession.table(table).select(*TRIP_COLUMNS, "valid_from", "valid_to")


def correction_diff(resend: DataFrame, before_table: str, trips_table: str, digests_table: str) -> DataFrame:
    """Merge a redelivery into the stored trips by trip_id and list the rows that changed.

    ``before_table`` keeps the earlier state. Its digests are stored before the merge and
    compared with those after it; only dates and buckets that differ are read row by row
    (``diff`` = earlier count - present count, never 0)."""
    spark, columns = resend.sparkSession, list(TRIP_COLUMNS)
    before = spark.table(before_table)
    overwrite_table(bucket_digests(before, columns, "pickup_date"), digests_table)
    upsert_resent_trips(resend, trips_table)
    trips = spark.table(trips_table)
    present = bucket_digests(trips, columns, "pickup_date")
    return diff_by_digest(before, trips, columns, "pickup_date", spark.table(digests_table), present)


def summary_faults(trips: DataFrame, summary: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Keys at which a summary disagrees with its trips: missing, doubled or unknown keys, and wrong sums.

    Both sides go into one grouped pass over (date, zip). Sums may differ by
    ``tolerance`` of the summed magnitudes, since refunds can cancel fares."""
    keys = ["pickup_date", "pickup_zip"]
    source = trips.select(pickup_date().alias("pickup_date"), "pickup_zip", *TRIP_MEASURES, F.lit(False).alias("_summed"))
    both = source.unionByName(summary.select(*keys, *TRIP_MEASURES, F.lit(True).alias("_summed")))
    summed = F.col("_summed")
    agree = (F.col("summary_rows") == 1) & (F.col("trips") > 0)
    totals = []
    for m in TRIP_MEASURES:
        own = F.when(~summed, F.col(m))
        totals += [F.sum(own).alias(f"trips_{m}"), F.sum(F.abs(own)).alias(f"_size_{m}")]
        totals += [F.sum(F.when(summed, F.col(m))).alias(f"summary_{m}")]
        ours, theirs = F.col(f"trips_{m}"), F.col(f"summary_{m}")
        agree &= ours.eqNullSafe(theirs) | F.coalesce(F.abs(ours - theirs) <= tolerance * F.col(f"_size_{m}"), F.lit(False))
    grouped = both.groupBy(*keys).agg(F.count_if(~summed).alias("trips"), F.count_if(summed).alias("summary_rows"), *totals)
    return grouped.where(~agree).drop(*[f"_size_{m}" for m in TRIP_MEASURES])


def _key_totals(rows: DataFrame, prefix: str) -> DataFrame:
    """Trips, distance and fare per (date, zip) of dated trip rows."""
    return rows.groupBy("pickup_date", "pickup_zip").agg(
        F.count(F.lit(1)).alias(f"{prefix}_trips"),
        F.sum("trip_distance").alias(f"{prefix}_distance"),
        F.sum("fare_amount").alias(f"{prefix}_fare"),
    )


def trip_redelivery_run(resend: DataFrame, trips_table: str, summary_table: str, report_table: str) -> DataFrame:
    """Take in a redelivery: replace its dates in the stored trips, bring the
    summary up to date, and report the totals of every (date, zip) on those
    dates before and after.

    The old totals are stored before anything changes. The run raises
    ``CheckFailed`` when the summary disagrees with the stored trips. Taking
    in the same redelivery again leaves both tables as they are, and its
    report shows equal totals."""
    spark = resend.sparkSession
    dates = _dated(resend)
    overwrite_table(_key_totals(rows_with_values(spark.table(trips_table), dates, "pickup_date"), "old"), report_table)
    refresh_summary_dates(resend, trips_table, summary_table)
    faults = summary_faults(stored_trips(spark, trips_table), read_summary(spark, summary_table)).take(20)
    if faults:
        raise CheckFailed(f"{summary_table} disagrees with {trips_table}: " + "; ".join(str(f.asDict()) for f in faults))
    new = _key_totals(rows_with_values(spark.table(trips_table), dates, "pickup_date"), "new")
    both = spark.table(report_table).unionByName(new, allowMissingColumns=True)
    counts = [F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("old_trips", "new_trips")]
    sums = [F.max(c).alias(c) for c in ("old_distance", "new_distance", "old_fare", "new_fare")]
    overwrite_table(both.groupBy("pickup_date", "pickup_zip").agg(*counts, *sums), report_table)
    return spark.table(report_table)
