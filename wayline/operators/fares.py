"""The usual fare of a trip, learned from other trips.

Fares follow distance and duration: so much to start, per mile and per minute. Trips
are dealt into two halves by their id, and each half is estimated from the fares of the
other, so that no trip vouches for its own fare. One scan reduces each half to the median
fare of cells of similar trips; their number depends on the cells' widths, not on the
number of trips. A robust fit over the cells ignores refunds, flat fares and absurd values.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cells per doubling of distance and duration, and the doublings told apart.
CELLS, DOUBLINGS = 8, 20


def _cell(value: Column) -> Column:
    return F.least(F.floor(F.log2(value + 1) * CELLS), F.lit(CELLS * DOUBLINGS))


def _half() -> Column:
    return F.pmod(F.xxhash64("trip_id"), F.lit(2))


def _minutes() -> Column:
    """Duration by the clock; NULL unless the trip ends after it starts."""
    start, end = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    return F.when(end > start, (end - start).cast("interval second").cast("decimal(18,6)").cast("double") / 60)


def robust_rates(miles: np.ndarray, minutes: np.ndarray, fares: np.ndarray, trips: np.ndarray) -> np.ndarray:
    """Start fare, fare per mile and fare per minute that most trips follow."""
    known = np.column_stack([np.ones(len(miles)), miles, minutes])
    weights = trips / (1 + miles + minutes) ** 2
    for _ in range(20):
        scale = np.sqrt(weights)
        rates = np.linalg.lstsq(known * scale[:, None], fares * scale, rcond=None)[0]
        weights = trips / (0.25 + np.abs(fares - known @ rates)) ** 2
    return rates


def expected_fares(trips: DataFrame) -> DataFrame:
    """``trip_id``, ``fare_amount`` and ``expected_fare`` of every trip, repeats kept.

    The estimate is NULL where distance or a time is missing or the trip does not end after
    it starts, and where the other half of the trips has no fare to learn from.
    """
    miles, minutes = F.col("trip_distance").cast("double"), _minutes()
    rows = trips.select("trip_id", "fare_amount", miles.alias("miles"), minutes.alias("minutes"), _half().alias("half"))
    usual = rows.where("fare_amount > 0 AND fare_amount < 1e6 AND miles >= 0 AND miles < 1e6 AND minutes < 1e6")
    cells = usual.groupBy("half", _cell(F.col("miles")).alias("far"), _cell(F.col("minutes")).alias("long")).agg(
        F.avg("miles").alias("miles"),
        F.avg("minutes").alias("minutes"),
        F.percentile_approx("fare_amount", 0.5, 1000).alias("fare"),
        F.count("*").alias("trips"),
    )
    found = cells.orderBy("half", "far", "long").toPandas()
    estimate = F.lit(None).cast("double")
    for half, cell in found.groupby("half"):
        start, mile, minute = robust_rates(*(cell[c].to_numpy(float) for c in ("miles", "minutes", "fare", "trips"))).tolist()
        fare = F.lit(start) + F.lit(mile) * F.col("miles") + F.lit(minute) * F.col("minutes")
        estimate = F.when(F.col("half") != int(half), fare).otherwise(estimate)
    return rows.select("trip_id", "fare_amount", estimate.alias("expected_fare"))
