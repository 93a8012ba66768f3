"""Stored SQL text, run with bound parameters."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession


def load_sql(name: str) -> str:
    """Text of a SQL file shipped in ``wayline/sources/sql``."""
    return resources.files("wayline.sources").joinpath("sql", f"{name}.sql").read_text()


def run_sql_file(spark: SparkSession, name_or_path: str, **params) -> DataFrame:
    """Run stored SQL text; names and values are bound as parameters
    (``:name`` markers, ``IDENTIFIER(:table)`` for table names), never
    spliced into the text."""
    if name_or_path.endswith(".sql"):
        with open(name_or_path, encoding="utf-8") as fh:
            text = fh.read()
    else:
        text = load_sql(name_or_path)
    return spark.sql(text, args=params or None)


def run_sql_over_frames(spark: SparkSession, name: str, **frames: DataFrame) -> DataFrame:
    """Run stored SQL text whose ``{name}`` placeholders are DataFrames.

    Spark registers each frame under a private, query-scoped view name, so
    concurrent callers never share a view."""
    return spark.sql(load_sql(name), **frames)
