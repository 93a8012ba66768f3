"""Per-file analyses of landed flight rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayline.functions.dates import flight_date
from wayline.layout import FLIGHT_COLUMNS
from wayline.operators.matching import rows_with_values
from wayline.workspace import new_folder

_LOW32 = 0xFFFFFFFF


def late_files(flights: DataFrame, max_lag_days: int = 7) -> DataFrame:
    """Landing files with at least one flight dated more than
    ``max_lag_days`` before the file's landing date.

    Rows whose flight date is NULL or invalid are skipped for the lag but
    still counted in ``rows``."""
    lag = F.datediff(F.to_date(F.col("landed_at")), flight_date())
    return (
        flights.select("landing_file", "landed_at", lag.alias("lag"))
        .groupBy("landing_file")
        .agg(
            F.min("landed_at").alias("landed_at"),
            F.count_if(F.col("lag") > max_lag_days).alias("late_rows"),
            F.count(F.lit(1)).alias("rows"),
            F.max("lag").cast("int").alias("max_lag_days"),
        )
        .where(F.col("late_rows") > 0)
    )


def _null_mask(columns: list[str]) -> Column:
    """Bit i set when column i is NULL, so hashes tell (NULL, x) from (x, NULL)."""
    bits = [F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint") for i, c in enumerate(columns)]
    return reduce(lambda a, b: a + b, bits)


def row_hashes(columns: list[str]) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of a row (positions of NULLs included)."""
    mask = _null_mask(columns)
    h1 = F.xxhash64(*[F.col(c) for c in columns], mask)
    h2 = F.xxhash64(F.lit("second-hash"), *[F.col(c) for c in columns], mask)
    return h1, h2


def row_fingerprint_parts(columns: list[str]) -> list[Column]:
    """Four 32-bit pieces of the two row hashes.

    Summing the pieces per file gives an order-independent fingerprint of
    the file's bag of rows (a multiset hash); 32-bit pieces keep the sums
    far from overflow."""
    parts = []
    for h in row_hashes(columns):
        parts.append(h.bitwiseAND(F.lit(_LOW32)))
        parts.append(F.shiftrightunsigned(h, 32))
    return parts


def file_fingerprints(flights: DataFrame, columns: list[str]) -> DataFrame:
    """One row per landing file: first landing time, row count and the four
    summed hash pieces (its bag-of-rows fingerprint)."""
    parts = row_fingerprint_parts(columns)
    return flights.select(
        "landing_file", "landed_at", *[p.alias(f"_p{i}") for i, p in enumerate(parts)]
    ).groupBy("landing_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(f"_p{i}").alias(f"_s{i}") for i in range(len(parts))],
    )


def _same_bags(flights: DataFrame, pairs: DataFrame, columns: list[str]) -> DataFrame:
    """Pairs (landing_file, original_file) whose bags of rows are equal.

    Only the files named in ``pairs`` are read.  Every row is numbered
    among the rows of its file with the same two row hashes (ordered by the
    columns, so equal rows pair up deterministically).  A pair holds when
    each row of the later file meets a row of the original with the same
    hashes and number and equal columns (NULL equal to NULL): the files
    have the same row count, so a one-to-one match means equal bags.  The
    join sorts on four narrow keys; wide rows are only compared once
    matched."""
    involved = pairs.select("landing_file").union(pairs.select("original_file"))
    scoped = rows_with_values(flights, involved, "landing_file")
    h1, h2 = row_hashes(columns)
    same_hashes = Window.partitionBy("landing_file", "_h1", "_h2").orderBy(*columns)
    numbered = scoped.select("landing_file", h1.alias("_h1"), h2.alias("_h2"), *columns).withColumn(
        "_k", F.row_number().over(same_hashes)
    )
    later = numbered.join(pairs.select("landing_file", "original_file"), "landing_file").alias("l")
    original = numbered.withColumnRenamed("landing_file", "original_file").alias("r")
    # (original_file, hashes, number) is unique on the original side, so the
    # join sorts on these four narrow keys and the columns are compared
    # afterwards, on the single candidate row each later row meets.
    keys = ["original_file", "_h1", "_h2", "_k"]
    met = later.join(original, [F.col(f"l.{k}") == F.col(f"r.{k}") for k in keys], "left")
    same_row = F.col("r._k").isNotNull() & reduce(
        lambda a, b: a & b, [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in columns]
    )
    matched = met.select(F.col("l.landing_file").alias("landing_file"), same_row.alias("_same")).groupBy(
        "landing_file"
    ).agg(F.bool_and("_same").alias("same"))
    return matched.where("same").select("landing_file")


def replayed_files(flights: DataFrame, columns: tuple[str, ...] = FLIGHT_COLUMNS) -> DataFrame:
    """Files whose bag of rows equals that of an earlier file, by
    (landed_at, landing_file), with the earliest such file as original.

    Each file is reduced to a row count plus a 128-bit multiset hash in one
    grouped pass (map-side partial sums) and files are grouped by that
    fingerprint, so only one small row per file is shuffled however many
    copies a content has.  The candidate pairs are then confirmed exactly,
    row by row, reading only the files involved."""
    cols = list(columns)
    spark = flights.sparkSession
    # Read twice below. Computed in place, each of the two would read every flight.
    prints = new_folder(spark, "file-fingerprints")
    file_fingerprints(flights, cols).write.parquet(prints)
    per_file = spark.read.parquet(prints)
    fingerprint = ["rows"] + [f"_s{i}" for i in range(4)]
    first = per_file.groupBy(*fingerprint).agg(F.min(F.struct("landed_at", "landing_file")).alias("_first"))
    found = (
        per_file.join(first, fingerprint, "inner")
        .where(F.col("landing_file") != F.col("_first.landing_file"))
        .select("landing_file", F.col("_first.landing_file").alias("original_file"), "rows")
    )
    # The candidate list (one row per replayed file) is read three times;
    # writing it once to the shared work folder computes it once.
    stored = new_folder(spark, "replay-candidates")
    found.write.parquet(stored)
    candidates = spark.read.parquet(stored)
    confirmed = _same_bags(flights, candidates, cols)
    return candidates.join(confirmed, "landing_file", "left_semi")
