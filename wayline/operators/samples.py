"""Repeatable samples."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stratified_sample(rows: DataFrame, strata: list[str], n: int, seed: int = 0) -> DataFrame:
    """``n`` distinct rows of every stratum, all of a smaller one, with ``stratum_rows``.

    The rows with the smallest hashes under the seed are drawn, so a sample depends on
    the rows alone: not on their order, their files or other strata, and a larger ``n``
    only adds rows. NULL is a value of its own. Each task first keeps the ``n`` best rows
    of a stratum, so a large one costs no more than another."""
    distinct = rows.distinct()
    sizes = distinct.groupBy(*strata).agg(F.count(F.lit(1)).alias("stratum_rows"))
    values = [F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in rows.columns]
    chance = F.xxhash64(F.lit(seed), *values)
    place = F.row_number().over(Window.partitionBy(*strata).orderBy(chance, *rows.columns))
    drawn = distinct.withColumn("_place", place).where(F.col("_place") <= n).drop("_place")
    sizes = sizes.select("stratum_rows", *[F.col(c).alias(f"_{c}") for c in strata])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in strata])
    return drawn.join(sizes, same).select(*rows.columns, "stratum_rows")
