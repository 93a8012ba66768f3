"""Trips between zips at every level of detail, and trips under way at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayline.layout import TRIP_COLUMNS

#: Levels by grouping id: which of (pickup_zip, dropoff_zip) a row totals over.
LEVELS = ("pair", "pickup", "dropoff", "all")


def trip_totals_all_levels(trips: DataFrame) -> DataFrame:
    """Trips, distance, fares and the exact median fare per zip pair, pickup zip, drop-off zip and overall.

    ``level`` tells the total over a zip column (NULL) from the trips without a zip (NULL
    too). Trips are first added up per pair and fare, so each is shuffled once at most and
    the four levels work on these sums. A table without trips has no totals."""
    zips = ["pickup_zip", "dropoff_zip"]
    by_fare = trips.groupBy(*zips, "fare_amount").agg(
        F.count(F.lit(1)).alias("n"), F.sum("trip_distance").alias("distance"), F.sum("fare_amount").alias("fares")
    )
    totals = by_fare.groupingSets([zips, zips[:1], zips[1:], []], *zips).agg(
        F.grouping_id().alias("totalled"),
        F.sum("n").alias("trips"),
        F.sum("distance").alias("trip_distance"),
        F.sum("fares").alias("fare_amount"),
        F.percentile("fare_amount", 0.5, F.col("n")).alias("fare_median"),
    )
    level = F.element_at(F.array(*map(F.lit, LEVELS)), F.col("totalled").cast("int") + 1)
    return totals.select(level.alias("level"), *zips, "trips", "trip_distance", "fare_amount", "fare_median")


def trips_under_way_peaks(trips: DataFrame) -> DataFrame:
    """For every date with a trip under way: how many there were, the most at one moment, and the first such moment.

    A trip counts from its pickup until just before its drop-off, on each date that it
    touches; rows equal in all columns are one trip. Starts and ends are added up per
    moment, then per minute, so the running count needs one row a minute of each date and
    no task gets the trips of a whole date."""
    once = trips.select(*TRIP_COLUMNS).where("tpep_dropoff_datetime > tpep_pickup_datetime").distinct()
    start, end = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    last = F.to_date(end - F.expr("INTERVAL 1 MICROSECOND"))
    dates = once.select(start.alias("a"), end.alias("b"), F.explode(F.sequence(F.to_date(start), last)).alias("trip_date"))
    midnight = F.col("trip_date").cast("timestamp_ntz")
    began = F.struct(F.greatest("a", midnight).alias("moment"), F.lit(1).alias("change"), F.lit(1).alias("trip"))
    ended = F.struct(F.col("b").alias("moment"), F.lit(-1).alias("change"), F.lit(0).alias("trip"))
    over = F.to_date("b") == F.col("trip_date")
    changes = dates.select("trip_date", F.inline(F.when(over, F.array(began, ended)).otherwise(F.array(began))))
    moments = changes.groupBy("trip_date", "moment").agg(F.sum("change").alias("change"), F.sum("trip").alias("trips"))
    moments = moments.withColumn("minute", F.hour("moment") * 60 + F.minute("moment"))

    minutes = moments.groupBy("trip_date", "minute").agg(F.sum("change").alias("change"))
    earlier = Window.partitionBy("trip_date").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    before = minutes.select("trip_date", "minute", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("trip_date", "minute").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    running = moments.withColumn("so_far", F.sum("change").over(within)).join(before, ["trip_date", "minute"])
    under_way = running.withColumn("under_way", F.col("before") + F.col("so_far"))
    return under_way.groupBy("trip_date").agg(
        F.sum("trips").alias("trips"),
        F.max("under_way").alias("peak"),
        F.min_by("moment", F.struct(-F.col("under_way"), "moment")).alias("peak_at"),
    )
