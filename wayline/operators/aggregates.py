"""Grouped totals over trips and labelled flights.

Every aggregate here is a plain ``groupBy().agg()`` so Spark runs a partial
(map-side) aggregate before the shuffle: a hot key - one pickup zone with a
tenth of the trips, one hub airport - reaches the exchange as one partial
row per task, never as its raw rows.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayline.functions.dates import flight_date, pickup_date
from wayline.functions.delay import DELAY_LABELS, delay_type_column
from wayline.functions.rows import whole_number

TRIP_MEASURES: tuple[str, ...] = ("trip_distance", "fare_amount")

# The columns that state delay minutes per cause.
CAUSE_MINUTES: tuple[str, ...] = ("CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay")

# Report columns of the label counters, in the order of DELAY_LABELS, then the rows without a label.
LABEL_COUNT_COLUMNS: tuple[str, ...] = ("weather", "nas", "security", "late_aircraft", "uncategorized", "unlabelled")


def trip_summary(
    trips: DataFrame,
    time_column: str = "tpep_pickup_datetime",
    zone_column: str = "pickup_zip",
    measures: tuple[str, ...] = TRIP_MEASURES,
) -> DataFrame:
    """Sum each measure per (pickup_date, zone).

    NULL dates and zones form their own groups; sums skip NULL measures and
    are NULL only when the whole group is NULL.  Nothing is filtered or
    rounded, so totals over the output equal totals over the input."""
    return (
        trips.select(pickup_date(time_column).alias("pickup_date"), F.col(zone_column), *measures)
        .groupBy("pickup_date", zone_column)
        .agg(*[F.sum(m).alias(m) for m in measures])
    )


def trip_daily_totals(trips: DataFrame, time_column: str = "tpep_pickup_datetime") -> DataFrame:
    """Trips, distance and fare per pickup date (NULL date its own row)."""
    return (
        trips.select(pickup_date(time_column).alias("pickup_date"), *TRIP_MEASURES)
        .groupBy("pickup_date")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            *[F.sum(m).alias(m) for m in TRIP_MEASURES],
        )
    )


def label_counters(label: Column) -> list[Column]:
    """One conditional count per possible delay label, plus one for NULL."""
    counters = [F.count_if(label == F.lit(name)).alias(f"n{i}") for i, name in enumerate(DELAY_LABELS)]
    counters.append(F.count_if(label.isNull()).alias(f"n{len(DELAY_LABELS)}"))
    return counters


def label_count_columns(label: Column) -> list[Column]:
    """The row count as ``flights``, then the label counters as one named column each."""
    counters = [F.count_if(label == F.lit(name)) for name in DELAY_LABELS] + [F.count_if(label.isNull())]
    return [F.count(F.lit(1)).alias("flights"), *[c.alias(n) for c, n in zip(counters, LABEL_COUNT_COLUMNS)]]


def unfold_label_counters(df: DataFrame, keys: list[str]) -> DataFrame:
    """Turn the per-label counters into one row per (keys, delay_type) with
    a non-zero count."""
    names = list(DELAY_LABELS) + [None]
    entries = F.array(
        *[
            F.struct(F.lit(name).cast("string").alias("delay_type"), F.col(f"n{i}").alias("flights"))
            for i, name in enumerate(names)
        ]
    )
    return (
        df.select(*keys, F.inline(entries))
        .where(F.col("flights") > 0)
    )


def delay_type_counts(flights: DataFrame) -> DataFrame:
    """Rows per derived delay type, NULL included.

    The label domain is closed (four causes, the fallback, NULL), so the
    count is a single global aggregate of six conditional counters - no
    shuffle of rows at all - unfolded into one row per label present."""
    counted = flights.agg(*label_counters(delay_type_column()))
    return unfold_label_counters(counted, [])


def delay_type_by_keys(flights: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per (keys..., delay_type): one shuffle on the keys, with the six
    label counters pre-aggregated map-side."""
    counted = flights.groupBy(*keys).agg(*label_counters(delay_type_column()))
    return unfold_label_counters(counted, keys)


def delay_type_by_carrier_month(flights: DataFrame) -> DataFrame:
    """Rows per (carrier, year, month, delay_type)."""
    return delay_type_by_keys(flights, ["UniqueCarrier", "Year", "Month"])


def delay_type_by_origin(flights: DataFrame) -> DataFrame:
    """Rows per (Origin, delay_type) and each label's share of the origin.

    The origin total is the sum of that origin's counters, computed in the
    same grouped row, so the share needs no second shuffle or window."""
    counted = flights.groupBy("Origin").agg(*label_counters(delay_type_column()))
    total = sum((F.col(f"n{i}") for i in range(len(DELAY_LABELS) + 1)), F.lit(0))
    counted = counted.withColumn("origin_rows", total)
    unfolded = unfold_label_counters(counted, ["Origin", "origin_rows"])
    return unfolded.select(
        "Origin",
        "delay_type",
        "flights",
        (F.col("flights") / F.col("origin_rows")).alias("share"),
    )


def exact_quantiles_by_group(
    df: DataFrame, keys: list[str], value: str, quantiles: dict[str, float]
) -> DataFrame:
    """Exact nearest-rank quantiles of an integer ``value`` per group: the
    smallest value whose cumulative count reaches ceil(q * n).  NULL values
    are ignored; groups with no values are absent.

    A percentile is not decomposable, so computing it over raw rows would
    gather a hot group's rows in one task.  Instead the rows are reduced to
    a histogram of (keys, value) -> count with map-side partial counts, and
    the ranks are found by a running sum over each group's distinct values,
    whose number is bounded by the value domain, not by the row count."""
    histogram = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    group = Window.partitionBy(*keys)
    running = group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = histogram.select(
        *keys,
        value,
        F.sum("_n").over(running).alias("_cum"),
        F.sum("_n").over(group).alias("_total"),
    )
    picks = []
    for name, q in quantiles.items():
        # ceil(q * n) in exact integer arithmetic, q as a fraction num / den.
        share = Fraction(q).limit_denominator(1_000_000)
        rank = F.expr(f"(_total * {share.numerator} + {share.denominator - 1}) div {share.denominator}")
        picks.append(F.min(F.when(F.col("_cum") >= rank, F.col(value))).alias(name))
    return ranked.groupBy(*keys).agg(F.max("_total").alias("values"), *picks)


def route_delays_by_day(flights: DataFrame) -> DataFrame:
    """Flights, delay labels and departure-delay percentiles per flight date and route.

    Spark's ``percentile`` is exact and interpolates between neighbours. Its
    state is a count per distinct delay, merged map-side, so a busy route
    reaches the shuffle as one small histogram per task."""
    delays = F.percentile("_delay", F.array(F.lit(0.5), F.lit(0.9)))
    rows = flights.select(
        flight_date().alias("flight_date"), "Origin", "Dest", delay_type_column().alias("_label"), whole_number("DepDelay").alias("_delay")
    )
    grouped = rows.groupBy("flight_date", "Origin", "Dest").agg(*label_count_columns(F.col("_label")), delays.alias("_delays"))
    return grouped.select(
        "flight_date",
        "Origin",
        "Dest",
        "flights",
        *LABEL_COUNT_COLUMNS,
        F.col("_delays")[0].alias("dep_delay_p50"),
        F.col("_delays")[1].alias("dep_delay_p90"),
    )


def delay_minutes_by_cause(flights: DataFrame) -> DataFrame:
    """Stated delay minutes per carrier, month and cause, with each cause's share.

    A flight counts under every cause whose minutes it states, unlike a delay
    label, which names only the first. All five causes are summed in one
    grouped row and then unfolded; causes that no flight states are left out."""
    keys = ["UniqueCarrier", "Year", "Month"]
    minutes = flights.select(*keys, *[whole_number(c).alias(c) for c in CAUSE_MINUTES])
    totals = minutes.groupBy(*keys).agg(
        *[F.struct(F.lit(c).alias("cause"), F.count(c).alias("flights"), F.sum(c).alias("minutes")).alias(c) for c in CAUSE_MINUTES]
    )
    everything = sum((F.coalesce(F.col(f"{c}.minutes"), F.lit(0)) for c in CAUSE_MINUTES), F.lit(0))
    unfolded = totals.select(*keys, everything.alias("_all"), F.inline(F.array(*CAUSE_MINUTES)))
    return unfolded.where("flights > 0").select(
        *keys, "cause", "flights", "minutes", F.try_divide(F.col("minutes"), F.col("_all")).alias("share")
    )
