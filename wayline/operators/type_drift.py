"""Files whose values would change the type that a column is read with."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.functions.rows import is_numeric_text

#: Types by how much they hold: a column gets the last one that any of its values needs.
VALUE_TYPES = ("int", "bigint", "double", "string")


def _rank(text: Column) -> Column:
    """The place in VALUE_TYPES of the narrowest type that holds a text; NULL for a missing value or ``NA``."""
    whole = is_numeric_text(text)
    return (
        F.when(text.isNull() | (text == "NA"), F.lit(None).cast("int"))
        .when(whole & text.try_cast("int").isNotNull(), 0)
        .when(whole & text.try_cast("bigint").isNotNull(), 1)
        .when(text.rlike(r"\A[+-]?[0-9]+(\.[0-9]+)?\z"), 2)
        .otherwise(3)
    )


def type_drift(rows: DataFrame, columns: list[str], file_column: str = "landing_file") -> DataFrame:
    """Per file and column, the values that need a wider type than most values of the column do.

    Returns ``usual_type`` (of most values of the column in all files), ``file_type`` (what
    the file alone would need) and ``rows``, the number of the file's wider values. Counts
    are merged per task, so only one row a file, column and type is shuffled."""
    values = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    ranked = rows.select(file_column, values).select(file_column, "column_name", _rank(F.col("value")).alias("rank"))
    counts = ranked.where("rank IS NOT NULL").groupBy(file_column, "column_name", "rank").agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.groupBy("column_name", "rank").agg(F.sum("rows").alias("total"))
    usual = totals.groupBy("column_name").agg(F.max_by("rank", F.struct("total", -F.col("rank"))).alias("usual"))
    name = lambda rank: F.element_at(F.array(*map(F.lit, VALUE_TYPES)), rank + 1)
    return (
        counts.join(usual, "column_name").where("rank > usual").groupBy(file_column, "column_name", "usual")
        .agg(F.max("rank").alias("widest"), F.sum("rows").alias("rows"))
        .select(file_column, "column_name", name(F.col("usual")).alias("usual_type"), name(F.col("widest")).alias("file_type"), "rows")
    )
