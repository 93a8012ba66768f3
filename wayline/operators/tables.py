"""Table sinks: overwrite, append, partition replacement and reset.

Tables are catalog tables in a columnar format (parquet unless ``fmt`` says
otherwise).  Overwrites write a staging table first and then swap names, so
a failed run leaves the previous table readable.  Appends match columns by
name and refuse extra columns.  Writers assume one writer per table.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.workspace import path_exists, quote_identifier


#: Mark of the copies that an overwrite sets aside, and the property of those that are not to be restored.
_RETIRED = "old"
_OBSOLETE = "wayline.obsolete"


class ExtraColumns(ValueError):
    """An append carries columns the target table does not have."""


class HiddenAppend(RuntimeError):
    """A batch append into a table fed by a streaming file sink; readers of
    that table only see files in the sink's log, so the rows would vanish."""


def split_name(table: str) -> tuple[str | None, str]:
    """Split a qualified table name into (database or None, table)."""
    parts = table.split(".")
    if len(parts) == 1:
        return None, parts[0]
    return ".".join(parts[:-1]), parts[-1]


def quote_table(table: str) -> str:
    """Back-quote every part of a qualified table name."""
    return ".".join(quote_identifier(p) for p in table.split("."))


def table_exists(spark: SparkSession, table: str) -> bool:
    """Whether the catalog knows the table."""
    return spark.catalog.tableExists(table)


def table_location(spark: SparkSession, table: str) -> str | None:
    """The folder of a table, from its catalog entry."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_table(table)}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"] if rows else None


def is_stream_fed(spark: SparkSession, table: str) -> bool:
    """True when a streaming file sink writes this table (it keeps a
    ``_spark_metadata`` log that readers trust over the folder listing)."""
    if not table_exists(spark, table):
        return False
    location = table_location(spark, table)
    return bool(location) and path_exists(spark, f"{location.rstrip('/')}/_spark_metadata")


def ensure_database(spark: SparkSession, database: str) -> None:
    """Create the database if it is missing (name bound as a parameter)."""
    spark.sql("CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:db)", args={"db": database})


def reset_table(spark: SparkSession, table: str) -> None:
    """Create the table's database if missing and drop the table if present.
    Names are bound as parameters; safe to repeat. A copy left by a stopped
    overwrite stays, but is no longer restored."""
    database, _ = split_name(table)
    if database:
        ensure_database(spark, database)
    for copy in _retired_copies(spark, table):
        spark.sql(f"ALTER TABLE {quote_table(copy)} SET TBLPROPERTIES ('{_OBSOLETE}' = 'true')")
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:t)", args={"t": table})


def staging_name(table: str, tag: str) -> str:
    """A unique sibling name for a staging or retired copy of ``table``."""
    database, name = split_name(table)
    staged = f"{name}__{tag}_{uuid.uuid4().hex[:10]}"
    return f"{database}.{staged}" if database else staged


def _retired_copies(spark: SparkSession, table: str) -> list[str]:
    """Copies set aside by overwrites that stopped before dropping them, the oldest first; not those marked obsolete."""
    database, name = split_name(table)
    if database and not spark.catalog.databaseExists(database):
        return []
    tables = spark.catalog.listTables(database) if database else spark.catalog.listTables()
    found = sorted(t.name for t in tables if t.name.lower().startswith(f"{name}__{_RETIRED}_".lower()))
    copies = [f"{database}.{n}" if database else n for n in found]
    return [c for c in copies if not spark.sql(f"SHOW TBLPROPERTIES {quote_table(c)}").where(F.col("key") == _OBSOLETE).count()]


def restore_table(spark: SparkSession, table: str) -> bool:
    """Bring back a table that a stopped overwrite has left without its name; whether there was one.

    An overwrite sets the old table aside before the new one takes its name. Where a
    run ends between the two, the copy is the last complete state of the table."""
    if table_exists(spark, table):
        return False
    copies = _retired_copies(spark, table)
    if copies:
        _rename(spark, copies[-1], table)
    return bool(copies)


def overwrite_table(
    df: DataFrame,
    table: str,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
) -> None:
    """Replace ``table`` with ``df``.

    The rows are written to a staging table first; only after that write
    succeeds are names swapped, so a failure leaves the old table intact. A
    table that an earlier, stopped run left without its name is restored first.
    Partitioned tables are created with dynamic partition overwrite, so a
    later ``replace_partitions`` rewrites only the partitions it carries."""
    spark = df.sparkSession
    restore_table(spark, table)
    staging = staging_name(table, "next")
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.saveAsTable(staging)
    retired = None
    if table_exists(spark, table):
        retired = staging_name(table, f"{_RETIRED}_{time.time_ns():020d}")
        _rename(spark, table, retired)
    try:
        _rename(spark, staging, table)
    except Exception:
        if retired:
            _rename(spark, retired, table)
        raise
    if retired:
        spark.sql(f"DROP TABLE IF EXISTS {quote_table(retired)}")


def _rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a table; for a partitioned table, re-sync the partition list
    with the moved folder (some catalogs keep the old partition paths)."""
    # The new name stays in the same catalog and may not name it.
    new_name = ".".join(target.split(".")[-2:])
    spark.sql(f"ALTER TABLE {quote_table(source)} RENAME TO {quote_table(new_name)}")
    if any(c.isPartition for c in spark.catalog.listColumns(target)):
        spark.sql(f"REPAIR TABLE {quote_table(target)} SYNC PARTITIONS")


def align_to_table(df: DataFrame, columns: list[str]) -> DataFrame:
    """Reorder ``df`` to ``columns`` matching names case-insensitively;
    refuse extra columns and report missing ones."""
    by_lower = {c.lower(): c for c in df.columns}
    wanted = {c.lower() for c in columns}
    extra = [c for c in df.columns if c.lower() not in wanted]
    if extra:
        raise ExtraColumns(f"columns not in the table: {extra}")
    missing = [c for c in columns if c.lower() not in by_lower]
    if missing:
        raise ValueError(f"columns missing from the append: {missing}")
    return df.select(*[df[by_lower[c.lower()]].alias(c) for c in columns])


def append_table(
    df: DataFrame,
    table: str,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
) -> None:
    """Append ``df`` to ``table``, creating it if missing.  Columns match by
    name, ignoring case; an append with extra columns is refused before
    anything is written.  No de-duplication."""
    spark = df.sparkSession
    if not table_exists(spark, table) and not restore_table(spark, table):
        writer = df.write.format(fmt).mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
        writer.saveAsTable(table)
        return
    if is_stream_fed(spark, table):
        raise HiddenAppend(f"{table} is fed by a streaming file sink; batch rows would be hidden")
    aligned = align_to_table(df, spark.table(table).columns)
    aligned.write.insertInto(table, overwrite=False)


def _overwrites_dynamically(spark: SparkSession, table: str) -> bool:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_table(table)}").where(
        "col_name = 'Storage Properties'"
    ).collect()
    return bool(rows) and "partitionOverwriteMode=dynamic" in rows[0]["data_type"]


def replace_partitions(df: DataFrame, table: str) -> None:
    """Overwrite exactly the partitions present in ``df`` (dynamic partition
    overwrite); every other partition is left untouched.  Refuses a table
    not created for it, where an overwrite would replace everything."""
    spark = df.sparkSession
    if not _overwrites_dynamically(spark, table):
        raise ValueError(f"{table} was not created with dynamic partition overwrite")
    aligned = align_to_table(df, spark.table(table).columns)
    aligned.write.insertInto(table, overwrite=True)
