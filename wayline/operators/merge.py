"""Applying redeliveries to a stored, date-partitioned table.

Stored trips are partitioned by pickup date, so a redelivery only rewrites
the partitions it touches: replacing whole dates is a dynamic partition
overwrite, and an upsert by key rewrites just the dates that hold either an
old or a new version of a redelivered key.  An upsert's rewritten
partitions are built from the table itself, so they are first written to a
staging table: that cuts the lineage back to the table being overwritten
and keeps a failed run from touching it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.operators.key_index import add_to_index, partitions_of
from wayline.operators.tables import quote_table, replace_partitions, staging_name
from wayline.workspace import quote_identifier


def _gathered(rows: DataFrame, table: str) -> DataFrame:
    """``rows`` gathered by the table's partitions, so a small partition gets one file."""
    columns = [c.name for c in rows.sparkSession.catalog.listColumns(table) if c.isPartition]
    return rows.hint("rebalance", *columns)


def _stage(df: DataFrame, table: str) -> tuple[DataFrame, str]:
    spark = df.sparkSession
    staging = staging_name(table, "stage")
    df.write.format("parquet").saveAsTable(staging)
    return spark.table(staging), staging


def in_partitions(rows: DataFrame, column: str, partitions: list) -> DataFrame:
    """The rows of ``rows`` in the given partitions; no other is read."""
    missing = F.col(column).isNull() if None in partitions else F.lit(False)
    return rows.where(F.col(column).isin([p for p in partitions if p is not None]) | missing)


def overwrite_from_stage(rows: DataFrame, table: str, touched: list, column: str) -> None:
    """Make ``rows`` the whole content of the ``touched`` partitions of ``table``.

    A partition overwrite only replaces partitions that still have rows; those
    left without any are dropped afterwards."""
    spark = rows.sparkSession
    staged, staging = _stage(_gathered(rows, table), table)
    try:
        kept = {r[0] for r in staged.select(column).distinct().collect()}
        replace_partitions(_gathered(staged, table), table)
        for value in touched:
            if value not in kept:
                drop_partition(spark, table, column, None if value is None else str(value))
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {quote_table(staging)}")


def drop_partition(spark: SparkSession, table: str, column: str, value: str | None) -> None:
    """Remove one partition of a table partitioned by ``column``, if it is there."""
    literal = "null" if value is None else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    spark.sql(f"ALTER TABLE {quote_table(table)} DROP IF EXISTS PARTITION ({quote_identifier(column)} = {literal})")


def replace_whole_partitions(rows: DataFrame, table: str) -> None:
    """Replace every partition present in ``rows`` by exactly ``rows``;
    partitions absent from ``rows`` stay untouched.  Idempotent.

    ``rows`` must not read ``table`` itself (a redelivery, or rows derived
    from another table); Spark writes the new partitions to a staging folder
    and swaps them in only when every task has succeeded."""
    replace_partitions(_gathered(rows, table), table)


def upsert_by_key(
    table: str,
    updates: DataFrame,
    key: str,
    partition_column: str,
    index: str | None = None,
) -> None:
    """Merge ``updates`` into ``table`` by ``key``: every stored row of an
    updated key gives way to the key's update row(s); new keys are inserted;
    other rows stay.  ``updates`` must carry the partition column.

    Only partitions that hold an old or a new version of an updated key are
    rewritten. To find the old versions, the keys of the whole table are read
    once, or with a key ``index`` of the table (see ``key_index``) only its
    part for the updated keys.  Idempotent: merging the same updates again
    gives the same table."""
    spark = updates.sparkSession
    stored = spark.table(table)
    keys = updates.select(key).distinct()
    if index:
        old_versions = partitions_of(spark, index, keys, key, partition_column)
    else:
        old_versions = stored.join(keys, key, "left_semi").select(partition_column)
    # the values of a partition column, which the catalog lists too
    touched = [r[0] for r in old_versions.union(updates.select(partition_column)).distinct().collect()]
    if index:
        add_to_index(index, updates, key, partition_column)
    kept = in_partitions(stored, partition_column, touched).join(keys, key, "left_anti").select(*stored.columns)
    overwrite_from_stage(kept.unionByName(updates.select(*stored.columns)), table, touched, partition_column)
