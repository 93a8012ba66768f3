"""Load stamps: when a row was loaded and which file it came from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_load_stamp(df: DataFrame, include_time: bool = True) -> DataFrame:
    """Add ``last_updated_time`` (the load's clock) or, with
    ``include_time=False``, ``last_updated_date``.  Spark evaluates the clock
    once per query (once per micro-batch for streams)."""
    if include_time:
        return df.withColumn("last_updated_time", F.current_timestamp())
    return df.withColumn("last_updated_date", F.current_date())


def with_source_file(df: DataFrame) -> DataFrame:
    """Add ``source_file``, the full path of the file each row was read from.

    It uses the hidden ``_metadata`` column of file scans, which survives
    limits and shuffles; a frame that does not come from a file scan raises
    a clear error instead of yielding empty names."""
    try:
        return df.withColumn("source_file", F.col("_metadata.file_path"))
    except Exception as err:
        raise ValueError("source_file needs a frame read directly from files") from err


def add_metadata_columns(df: DataFrame, include_time: bool = True) -> DataFrame:
    """Exactly one stamp column, then ``source_file``."""
    return with_source_file(with_load_stamp(df, include_time))
