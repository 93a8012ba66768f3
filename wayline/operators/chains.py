"""Runs of late departures along each aircraft's flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayline.functions.dates import flight_date
from wayline.functions.rows import whole_number


def aircraft_delay_chains(flights: DataFrame) -> DataFrame:
    """The longest runs of successive late departures of an aircraft, one row each.

    A departure is late when any of its rows states a delay above 0; rows alike in
    aircraft, date, scheduled time and origin are one departure. A departure on time, or
    a day without one, ends the run. Rows without a date, a scheduled time, an origin or
    a tail number (NULL or ``NA``) are left out before anything is shuffled."""
    stop = ["flight_date", "CRSDepTime", "Origin"]
    known = flights.select("TailNum", flight_date().alias("flight_date"), "CRSDepTime", "Origin", whole_number("DepDelay").alias("delay"))
    departures = known.dropna(subset=["TailNum", *stop]).where("TailNum <> 'NA'").groupBy("TailNum", *stop).agg(F.max("delay").alias("delay"))

    order = Window.partitionBy("TailNum").orderBy(*stop)
    late = F.coalesce(F.col("delay") > 0, F.lit(False))
    goes_on = F.lag("late").over(order) & (F.datediff("flight_date", F.lag("flight_date").over(order)) <= 1)
    begins = F.col("late") & ~F.coalesce(goes_on, F.lit(False))
    marked = departures.withColumn("late", late).withColumn("begins", begins.cast("int"))
    chains = marked.withColumn("chain", F.sum("begins").over(order)).where("late")
    first = F.min(F.struct(*stop)).alias("first")
    totals = [
        F.max("flight_date").alias("last_date"),
        F.count(F.lit(1)).alias("departures"),
        F.sum("delay").alias("delay_minutes"),
        F.max("delay").alias("peak_minutes"),
    ]
    return chains.groupBy("TailNum", "chain").agg(first, *totals).select(
        "TailNum", "first.*", "last_date", "departures", "delay_minutes", "peak_minutes"
    )
