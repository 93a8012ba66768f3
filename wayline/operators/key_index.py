"""A stored index from row keys to the partitions that can hold them.

Looking for a few resent trips in a table partitioned by date means reading the key of
every stored row. The index keeps each (key, partition) pair once, partitioned by ranges
of the key, so that only the ranges with a wanted key are read. It may name a partition
that no longer holds a key, but never misses one: new pairs go in before the table
changes, and none are taken out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.operators.tables import overwrite_table, quote_table, replace_partitions, staging_name

#: Ranges into which the keys present at first are cut; later keys may add more.
RANGES = 256
_WIDTH = "wayline.key_width"


def _range_of(key: Column, width: int) -> Column:
    return F.floor(key / F.lit(width).cast("decimal(20,0)")).cast("bigint")


def _pairs(rows: DataFrame, key: str, partition_column: str, width: int) -> DataFrame:
    pairs = rows.select(F.col(key).cast("bigint").alias("key"), F.col(partition_column).alias("held_in"))
    return pairs.distinct().withColumn("key_range", _range_of(F.col("key"), width))


def build_key_index(rows: DataFrame, key: str, partition_column: str, index: str) -> None:
    """Replace the table ``index`` by the index of ``rows``; the key is a whole number."""
    least, most = rows.agg(F.min(key), F.max(key)).first()
    width = max(1, ((most or 0) - (least or 0)) // RANGES + 1)
    pairs = _pairs(rows, key, partition_column, width).hint("rebalance", "key_range")
    overwrite_table(pairs, index, partition_by=["key_range"])
    rows.sparkSession.sql(f"ALTER TABLE {quote_table(index)} SET TBLPROPERTIES ('{_WIDTH}' = '{width}')")


def _width(spark: SparkSession, index: str) -> int:
    return int(spark.sql(f"SHOW TBLPROPERTIES {quote_table(index)} ('{_WIDTH}')").first()["value"])


def indexed_rows(spark: SparkSession, index: str, keys: DataFrame, key: str) -> DataFrame:
    """The part of the index with the ranges in which ``keys`` fall."""
    wanted = keys.select(_range_of(F.col(key), _width(spark, index)).alias("r")).distinct().collect()  # ranges, not keys
    known = [r["r"] for r in wanted if r["r"] is not None]
    unknown = F.col("key_range").isNull() if len(known) < len(wanted) else F.lit(False)
    return spark.table(index).where(F.col("key_range").isin(known) | unknown)


def partitions_of(spark: SparkSession, index: str, keys: DataFrame, key: str, partition_column: str) -> DataFrame:
    """The partitions that can hold a row with one of ``keys``; a NULL key is nowhere."""
    wanted = keys.select(F.col(key).cast("bigint").alias("key"))
    found = indexed_rows(spark, index, keys, key).join(wanted, "key", "left_semi")
    return found.select(F.col("held_in").alias(partition_column)).distinct()


def add_to_index(index: str, rows: DataFrame, key: str, partition_column: str) -> None:
    """Add the keys of ``rows`` and their partitions; only the ranges they fall in are written."""
    spark = rows.sparkSession
    pairs = _pairs(rows, key, partition_column, _width(spark, index))
    merged = indexed_rows(spark, index, rows.select(key), key).unionByName(pairs).distinct()
    staging = staging_name(index, "stage")
    merged.write.format("parquet").saveAsTable(staging)  # it is built from the table that it replaces
    try:
        replace_partitions(spark.table(staging).hint("rebalance", "key_range"), index)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {quote_table(staging)}")
