"""Checkpointed append of a stream into a table.

The file sink writes each micro-batch's files and then records them in the
table's ``_spark_metadata`` log; the checkpoint records which input files
each batch consumed.  Together they give exactly-once appends across
restarts.  A table and its checkpoint are a pair: a fresh checkpoint aimed
at a table that already holds streamed rows would silently skip batch ids
the log has seen, and a stream started on a table filled by batch loads
would hide those rows from readers - both are refused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wayline.operators.tables import is_stream_fed, table_exists
from wayline.workspace import path_exists, qualified_path


class CheckpointMismatch(RuntimeError):
    """A checkpoint does not belong to the table it is aimed at."""


# Formats that Spark's file sink writes. Readers of such a table trust the sink's log and see no other rows.
FILE_SINK_FORMATS: tuple[str, ...] = ("parquet", "orc", "avro", "json", "csv", "text")

# Table property recording the checkpoint that feeds a streamed table.
CHECKPOINT_PROPERTY = "wayline.stream_checkpoint"


def checkpoint_started(spark: SparkSession, checkpoint_location: str) -> bool:
    """A query has run on this checkpoint (Spark writes its ``metadata``
    file when a query first starts, before any batch)."""
    return path_exists(spark, f"{checkpoint_location.rstrip('/')}/metadata")


def _recorded_checkpoint(spark: SparkSession, table: str) -> str | None:
    rows = (
        spark.sql("SHOW TBLPROPERTIES IDENTIFIER(:t)", args={"t": table})
        .where(f"key = '{CHECKPOINT_PROPERTY}'")
        .collect()
    )
    return rows[0]["value"] if rows else None


def guard_checkpoint(spark: SparkSession, table: str, checkpoint_location: str, fmt: str = "parquet") -> None:
    """Refuse a table/checkpoint pair that would lose or hide rows:
    a fresh checkpoint on a table that already holds streamed rows (its
    batch ids would be skipped), a checkpoint that belongs to another table
    or whose table is gone (earlier batches would be missing), and a stream
    into a table filled by batch loads (those rows would be hidden). In a
    format that is not written by the file sink, batch rows stay visible, so
    only a checkpoint without progress on an already streamed table is refused."""
    if not checkpoint_location:
        raise ValueError("a checkpoint location is required")
    location = qualified_path(spark, checkpoint_location)
    started = checkpoint_started(spark, location)
    if not table_exists(spark, table):
        if started:
            raise CheckpointMismatch(f"{location} has progress but {table} does not exist")
        return
    recorded = _recorded_checkpoint(spark, table)
    if recorded is not None and recorded != location:
        raise CheckpointMismatch(f"{table} is fed through {recorded}, not {location}")
    if is_stream_fed(spark, table) or (recorded is not None and fmt not in FILE_SINK_FORMATS):
        if not started:
            raise CheckpointMismatch(
                f"{table} already holds streamed rows; a new checkpoint would skip batches its log has seen"
            )
    elif fmt in FILE_SINK_FORMATS and spark.table(table).limit(1).count():
        raise CheckpointMismatch(f"{table} holds batch-loaded rows that a streaming sink would hide")


def start_table_stream(
    df: DataFrame,
    table: str,
    checkpoint_location: str,
    trigger: dict | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Append every micro-batch of ``df`` to ``table`` (created if missing)
    and return the running query's handle.  The table records its
    checkpoint so later starts can be checked against it."""
    spark = df.sparkSession
    guard_checkpoint(spark, table, checkpoint_location, fmt)
    writer = (
        df.writeStream.format(fmt)
        .outputMode("append")
        .option("checkpointLocation", checkpoint_location)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    query = writer.toTable(table)
    spark.sql(
        f"ALTER TABLE IDENTIFIER(:t) SET TBLPROPERTIES ('{CHECKPOINT_PROPERTY}' = :cp)",
        args={"t": table, "cp": qualified_path(spark, checkpoint_location)},
    )
    return query


def drain_new_files(
    df: DataFrame,
    table: str,
    checkpoint_location: str,
    fmt: str = "parquet",
) -> None:
    """One scheduled run: append everything that arrived since the last run
    (the checkpoint remembers consumed files), then stop."""
    query = start_table_stream(df, table, checkpoint_location, trigger={"availableNow": True}, fmt=fmt)
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"draining into {table} failed: {error}")
