"""Sketches kept per day, from which any span of days is answered without a new scan.

A theta sketch stands for a set: sketches of several days unite and intersect. Up to
4,096 distinct values its counts are exact, beyond that they are estimates (about 1.6 %
standard error). A KLL sketch stands for a distribution and gives quantiles whose rank is
off by about 1 % at most. Both merge without loss, so a new day adds its own sketches and
no old row is read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _week(day: str) -> Column:
    return F.date_trunc("week", F.col(day).cast("timestamp_ntz")).cast("date")


def daily_sets(rows: DataFrame, day: str, value: str) -> DataFrame:
    """``day`` and the sketch of the day's distinct values; rows without a day are left out."""
    return rows.where(F.col(day).isNotNull() & F.col(value).isNotNull()).groupBy(day).agg(F.theta_sketch_agg(value).alias("sketch"))


def weekly_overlap(sets: DataFrame, day: str) -> DataFrame:
    """Distinct values of each week (from Monday) and how many of them the week before had too."""
    weeks = sets.groupBy(_week(day).alias("week")).agg(F.theta_union_agg("sketch").alias("sketch"))
    before = weeks.select(F.date_add("week", 7).alias("week"), F.col("sketch").alias("earlier"))
    shared = F.theta_sketch_estimate(F.theta_intersection("sketch", "earlier"))
    return weeks.join(before, "week", "left").select(
        "week", F.theta_sketch_estimate("sketch").alias("values"), F.coalesce(shared, F.lit(0)).cast("bigint").alias("seen_before")
    )


def daily_distributions(rows: DataFrame, day: str, value: str) -> DataFrame:
    """``day`` and the sketch of the distribution of a whole-number value."""
    known = rows.where(F.col(day).isNotNull() & F.col(value).isNotNull())
    return known.groupBy(day).agg(F.kll_sketch_agg_bigint(F.col(value).cast("bigint"), F.lit(400)).alias("sketch"))


def weekly_shift(distributions: DataFrame, day: str) -> DataFrame:
    """Median and 90th percentile of each week, and by how much they moved against the latest week before it."""
    weeks = distributions.groupBy(_week(day).alias("week")).agg(F.kll_merge_agg_bigint("sketch").alias("sketch"))
    at = {"median": 0.5, "p90": 0.9}
    found = weeks.select(
        "week",
        F.kll_sketch_get_n_bigint("sketch").alias("values"),
        *[F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias(name) for name, q in at.items()],
    )
    order = Window.orderBy("week")  # one row a week
    return found.select("*", *[(F.col(name) - F.lag(name).over(order)).alias(f"{name}_change") for name in at])
