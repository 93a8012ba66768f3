"""Column profiles: row, NULL, marker and distinct counts.

Counts over many columns are computed in one scan: NULL and marker counts
as one global aggregate unfolded into one row per column; distinct counts
by folding the columns into (column, value) pairs that are de-duplicated
or sketched map-side before a single shuffle.  Only per-task partial
states move.  Counts are never NULL: an empty input gives zeros.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.dates import pickup_date
from wayline.functions.rows import is_numeric_text


def _unfold(one_row: DataFrame, entries: list) -> DataFrame:
    return one_row.select(F.inline(F.array(*entries)))


def row_count(df: DataFrame) -> DataFrame:
    """One row: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def null_profile(df: DataFrame, column: str, alias: str) -> DataFrame:
    """One row: rows where ``column`` is NULL (a text marker is not NULL),
    and the total row count."""
    return df.agg(
        F.count_if(F.col(column).isNull()).alias(alias),
        F.count(F.lit(1)).alias("rows"),
    )


def distinct_profile(df: DataFrame, column: str, alias: str) -> DataFrame:
    """One row: exact distinct non-NULL values of ``column`` and the row count."""
    return df.agg(
        F.count_distinct(F.col(column)).alias(alias),
        F.count(F.lit(1)).alias("rows"),
    )


def key_grain_profile(
    trips: DataFrame,
    time_column: str = "tpep_pickup_datetime",
    zone_column: str = "pickup_zip",
) -> DataFrame:
    """Distinct pickup dates (non-NULL) and distinct (date, zone) pairs
    (NULL counting as a value).  The pairs are grouped once with map-side
    de-duplication; the date count then runs over that small result."""
    grain = trips.select(pickup_date(time_column).alias("pickup_date"), F.col(zone_column)).distinct()
    return grain.agg(
        F.count_distinct("pickup_date").alias("dt_count"),
        F.count(F.lit(1)).alias("rows"),
    )


def column_null_profile(df: DataFrame, columns: list[str], marker: str | None = None) -> DataFrame:
    """Per column: NULL count, total rows and, when ``marker`` is given, the
    count of string values exactly equal to it (0 for non-string columns)."""
    string_cols = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        if marker is not None:
            hit = F.count_if(F.col(c) == F.lit(marker)) if c in string_cols else F.lit(0).cast("bigint")
            aggs.append(hit.alias(f"_m{i}"))
    one = df.agg(*aggs)
    entries = []
    for i, c in enumerate(columns):
        fields = [F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count")]
        if marker is not None:
            fields.append(F.col(f"_m{i}").alias("na_count"))
        fields.append(F.col("_rows").alias("rows"))
        entries.append(F.struct(*fields))
    return _unfold(one, entries)


def _folds_by_type(df: DataFrame, columns: list[str]) -> list[DataFrame]:
    """Fold the columns into rows of (column_name, value), one fold per
    column type so values keep their own type (no casts).  Each fold
    streams 1 x columns rows per input row into a map-side aggregate."""
    by_type: dict[str, list[str]] = {}
    for c in columns:
        by_type.setdefault(df.schema[c].dataType.simpleString(), []).append(c)
    folds = []
    for value_type, cols in by_type.items():
        pairs = F.array(
            *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("value")) for c in cols]
        )
        folds.append(df.select(F.inline(pairs)))
    return folds


def _every_column(df: DataFrame, columns: list[str], per_column: DataFrame, value: str, zero) -> DataFrame:
    """Give every column a row (a column with no values, or an empty input,
    has no group); the frame of names is as small as the column list."""
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(per_column, "column_name", "left").select(
        "column_name", F.coalesce(F.col(value), F.lit(zero)).alias(value)
    )


def column_distinct_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: exact number of distinct non-NULL values.

    The columns are folded into (column_name, value) pairs; Spark
    de-duplicates the pairs map-side, shuffles the survivors once and
    counts per column - one scan for all columns, no per-column pass."""
    counted = reduce(
        lambda a, b: a.unionByName(b),
        [f.groupBy("column_name").agg(F.count_distinct("value").alias("distinct_count")) for f in _folds_by_type(df, columns)],
    )
    return _every_column(df, columns, counted, "distinct_count", 0)


# HyperLogLog++ precision: rsd 0.02 gives 4,096 registers, a standard error
# of about 1.6%, so an estimate lands within 5% of the exact count about
# 99.8% of the time (three standard errors); small counts are near exact.
APPROX_RSD = 0.02


def approx_distinct_profile(df: DataFrame, columns: list[str], rsd: float = APPROX_RSD) -> DataFrame:
    """Per column: HyperLogLog++ estimate of distinct non-NULL values.

    One fixed-size sketch per column is built map-side and only sketches
    are shuffled."""
    estimated = reduce(
        lambda a, b: a.unionByName(b),
        [
            f.groupBy("column_name").agg(F.approx_count_distinct("value", rsd).cast("double").alias("distinct_estimate"))
            for f in _folds_by_type(df, columns)
        ],
    )
    return _every_column(df, columns, estimated, "distinct_estimate", 0.0)


def approx_distinct_per_group(
    df: DataFrame, group: list, column: str, alias: str, rsd: float = APPROX_RSD
) -> DataFrame:
    """Per group: HyperLogLog++ estimate of distinct non-NULL ``column`` values."""
    return df.groupBy(*group).agg(F.approx_count_distinct(F.col(column), rsd).cast("double").alias(alias))


def value_profile(df: DataFrame, columns: list[str], non_numeric_only: tuple[str, ...] = ()) -> DataFrame:
    """Rows per (column_name, raw value), value exactly as stored and NULL
    its own value.  For the columns in ``non_numeric_only`` values that are
    an optionally signed run of digits are left out."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
    )
    exploded = df.select(F.inline(pairs))
    if non_numeric_only:
        keep = (~F.col("column_name").isin(*non_numeric_only)) | F.col("value").isNull() | (
            ~is_numeric_text(F.col("value"))
        )
        exploded = exploded.where(keep)
    return exploded.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def trip_quality_profile(trips: DataFrame, time_column: str = "tpep_pickup_datetime") -> DataFrame:
    """Per pickup date (NULL its own row): trips and the counts of the
    known defects of the trip feed - NULL and negative fares, zero
    distances, drop-offs before pickup and missing pickup zips.  One
    grouped pass of conditional counters, pre-aggregated map-side."""
    return trips.groupBy(pickup_date(time_column).alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("fare_amount").isNull()).alias("null_fares"),
        F.count_if(F.col("fare_amount") < 0).alias("negative_fares"),
        F.count_if(F.col("trip_distance") == 0).alias("zero_distances"),
        F.count_if(F.col("tpep_dropoff_datetime") < F.col(time_column)).alias("dropoffs_before_pickup"),
        F.count_if(F.col("pickup_zip").isNull()).alias("missing_pickup_zips"),
    )
