"""Bag comparison and duplicate detection.

A bag diff tags the rows of each side +1 / -1, unions them and sums the
tags per distinct whole row: one shuffle, pre-aggregated map-side, and the
result holds only rows whose multiplicity differs.  It is exact (no float
tolerance); NULL equals NULL because grouping treats NULLs as one value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class SchemaMismatch(ValueError):
    """The two sides of a comparison do not have the same columns and types."""


def _check_same_schema(left: DataFrame, right: DataFrame, columns: list[str]) -> None:
    lt = {f.name.lower(): f.dataType for f in left.schema.fields}
    rt = {f.name.lower(): f.dataType for f in right.schema.fields}
    for c in columns:
        if c.lower() not in lt or c.lower() not in rt:
            raise SchemaMismatch(f"column {c!r} is missing on one side")
        if lt[c.lower()] != rt[c.lower()]:
            raise SchemaMismatch(f"column {c!r}: {lt[c.lower()]} vs {rt[c.lower()]}")


def _sign_flags(df: DataFrame, columns: list[str]) -> dict[str, Column]:
    """For every floating-point column, whether it holds -0.0, which grouping takes for 0.0."""
    floats = {f.name.lower() for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    return {
        c: F.when(F.col(c) == 0, F.col(c).cast("string").startswith("-")).otherwise(False)
        for c in columns
        if c.lower() in floats
    }


def _group_exact(df: DataFrame, columns: list[str], *aggregates: Column) -> DataFrame:
    """Aggregates per distinct row over ``columns``, with -0.0 and 0.0 apart."""
    flags = _sign_flags(df, columns)
    names = {c: f"_negative_zero_{i}" for i, c in enumerate(flags)}
    grouped = df.withColumns({names[c]: flag for c, flag in flags.items()}) if flags else df
    grouped = grouped.groupBy(*columns, *names.values()).agg(*aggregates)
    restored = {c: F.when(F.col(n), F.lit(-0.0).cast(df.schema[c].dataType)).otherwise(F.col(c)) for c, n in names.items()}
    return (grouped.withColumns(restored) if restored else grouped).drop(*names.values())


def bag_diff(left: DataFrame, right: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows whose count differs between ``left`` and ``right``, with
    ``diff`` = left count - right count (never 0).  Empty means equal bags."""
    columns = list(columns or left.columns)
    _check_same_schema(left, right, columns)
    tagged = left.select(*columns, F.lit(1).cast("bigint").alias("_side")).unionByName(
        right.select(*columns, F.lit(-1).cast("bigint").alias("_side"))
    )
    return (
        _group_exact(tagged, columns, F.sum("_side").alias("diff"))
        .where(F.col("diff") != 0)
    )


def duplicate_rows(df: DataFrame, columns: list[str], alias: str = "copies") -> DataFrame:
    """Distinct rows (over ``columns``) occurring at least twice, with their
    number of occurrences.

    A count per row hash first tells which rows can have copies, so only their
    hashes are held in memory; those rows alone are then grouped whole, which
    keeps different rows with the same hash apart."""
    hashed = df.withColumn("_row_hash", F.xxhash64(*columns))
    repeated = hashed.groupBy("_row_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n >= 2").select("_row_hash")
    # the few repeated hashes are the side to hash; the whole rows stream past, unsorted
    candidates = hashed.join(repeated.hint("shuffle_hash"), "_row_hash", "left_semi")
    return (
        _group_exact(candidates, columns, F.count(F.lit(1)).alias(alias))
        .where(F.col(alias) >= 2)
    )


def duplicate_keys(df: DataFrame, key: str, columns: list[str] | None = None) -> DataFrame:
    """Keys occurring at least twice: ``copies`` (rows) and ``identical``
    (all the key's rows are equal in every column).

    Rows are first grouped whole (map-side de-duplication), then per key the
    number of distinct variants is counted, so a hot key never gathers its
    raw rows in one task."""
    columns = list(columns or df.columns)
    variants = _group_exact(df, columns, F.count(F.lit(1)).alias("_n"))
    return (
        variants.groupBy(key)
        .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("_variants"))
        .where(F.col("copies") >= 2)
        .select(key, "copies", (F.col("_variants") == 1).alias("identical"))
    )
