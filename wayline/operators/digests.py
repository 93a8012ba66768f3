"""Compare two large tables by digests and look only at what differs.

Every row goes to a bucket of its partition by its hash, and the hashes of a bucket are
summed, so the digest does not depend on the order of the rows or the layout of the
files. A digest table is small and can be stored with each state of a table. Comparing
two states then reads the rows of changed partitions only, and shuffles only those of
changed buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.operators.diff import bag_diff
from wayline.operators.files import row_fingerprint_parts, row_hashes

#: Buckets in which the rows of one partition are digested.
BUCKETS = 4096
_SUMS = [f"digest_{i}" for i in range(4)]


def _bucketed(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.withColumn("bucket", F.pmod(row_hashes(columns)[0], F.lit(BUCKETS)).cast("int"))


def bucket_digests(rows: DataFrame, columns: list[str], partition_column: str) -> DataFrame:
    """Row count and digest of every bucket, over ``columns``. -0.0 and 0.0 have equal digests."""
    parts = [p.alias(f"_p{i}") for i, p in enumerate(row_fingerprint_parts(columns))]
    hashed = _bucketed(rows, columns).select(F.col(partition_column).alias("held_in"), "bucket", *parts)
    sums = [F.sum(f"_p{i}").cast("decimal(38,0)").alias(s) for i, s in enumerate(_SUMS)]
    return hashed.groupBy("held_in", "bucket").agg(F.count(F.lit(1)).alias("rows"), *sums)


def changed_buckets(left: DataFrame, right: DataFrame) -> DataFrame:
    """The buckets ``held_in, bucket`` in which two digest tables differ."""
    tagged = left.withColumn("side", F.lit(1)).unionByName(right.withColumn("side", F.lit(-1)))
    differ = [F.sum(F.col(c) * F.col("side")) != 0 for c in ("rows", *_SUMS)]
    flags = [d.alias(f"d{i}") for i, d in enumerate(differ)]
    return tagged.groupBy("held_in", "bucket").agg(*flags).where(" OR ".join(f"d{i}" for i in range(len(flags)))).select("held_in", "bucket")


def diff_by_digest(
    left: DataFrame, right: DataFrame, columns: list[str], partition_column: str, left_digests: DataFrame, right_digests: DataFrame
) -> DataFrame:
    """``bag_diff`` of two tables, from the rows of changed buckets alone."""
    changed = changed_buckets(left_digests, right_digests)
    partitions = [r[0] for r in changed.select("held_in").distinct().collect()]  # as many as the tables have
    missing = F.col(partition_column).isNull() if None in partitions else F.lit(False)

    def rows(side: DataFrame) -> DataFrame:
        read = side.where(F.col(partition_column).isin([p for p in partitions if p is not None]) | missing)
        same = F.col(partition_column).eqNullSafe(F.col("held_in")) & (F.col("bucket") == F.col("changed"))
        return _bucketed(read, columns).join(changed.withColumnRenamed("bucket", "changed"), same, "left_semi")

    return bag_diff(rows(left), rows(right), columns)
