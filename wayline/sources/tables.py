"""Table readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_source_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A source table kept as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stream_source_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The same table read as a stream: the rows present, then those of each file added later."""
    # a plain path must be a folder for a stream; a pattern may also match a single file
    pattern = f"{folder.rstrip('/')}/{name}.parque[t]"
    return spark.readStream.schema(read_source_table(spark, folder, name).schema).parquet(pattern)
