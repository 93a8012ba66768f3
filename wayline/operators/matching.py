"""Rows whose value in one column occurs in another frame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rows_with_values(rows: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """The rows of ``rows`` whose ``column`` is among that of ``values``; NULL matches NULL.

    The least and greatest wanted value bound the scan, so partitions and row
    groups outside of them are skipped; a semi-join then keeps exactly the
    wanted values, however many there are."""
    wanted = values.select(F.col(column).alias("_wanted")).distinct()
    least, greatest = wanted.agg(F.min("_wanted"), F.max("_wanted")).first()
    bounded = rows.where(F.col(column).between(F.lit(least), F.lit(greatest)) | F.col(column).isNull())
    return bounded.join(wanted, F.col(column).eqNullSafe(F.col("_wanted")), "left_semi")
