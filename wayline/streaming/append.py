"""One append entry point for batch and streaming frames.

Tables fed through it carry a ``load_id`` partition column naming the load
that wrote each row: ``batch-<uuid>`` for a batch append, ``<writer>-<batch
id>`` for a streamed micro-batch, where the writer id is derived from the
checkpoint path.  A micro-batch overwrites exactly its own partition, so a
batch replayed after a failure replaces what its first attempt wrote
instead of adding it again, and batch and streamed rows stay visible side
by side.  Readers select the data columns.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wayline.operators.tables import (
    HiddenAppend,
    append_table,
    is_stream_fed,
    quote_table,
    replace_partitions,
    table_exists,
)
from wayline.streaming.sinks import CheckpointMismatch, checkpoint_started
from wayline.workspace import qualified_path

LOAD_COLUMN = "load_id"

# The loads that hold merged streamed and merged batch loads.
MERGED_LOADS = ("stream-merged", "batch-merged")


def _writer_id(spark: SparkSession, checkpoint_location: str) -> str:
    location = qualified_path(spark, checkpoint_location)
    return "stream-" + hashlib.sha1(location.encode()).hexdigest()[:12]


def _guard_streamed_loads(spark: SparkSession, table: str, checkpoint_location: str) -> None:
    """Refuse a checkpoint without progress on a table that holds streamed loads.

    It would read files again that are already in the table, and a recreated
    one would also count its batches from 0 and overwrite earlier loads."""
    if not table_exists(spark, table) or checkpoint_started(spark, qualified_path(spark, checkpoint_location)):
        return
    loads = spark.sql(f"SHOW PARTITIONS {quote_table(table)}").where(F.col("partition").contains(f"{LOAD_COLUMN}=stream-"))
    if loads.limit(1).count():
        raise CheckpointMismatch(f"{table} already holds streamed loads, but {checkpoint_location} has no progress")


def _write_load(rows: DataFrame, table: str, load_id: str, fmt: str = "parquet") -> None:
    tagged = rows.withColumn(LOAD_COLUMN, F.lit(load_id))
    spark = rows.sparkSession
    if not table_exists(spark, table):
        append_table(tagged, table, partition_by=[LOAD_COLUMN], fmt=fmt)
    else:
        replace_partitions(tagged, table)


def append_micro_batch(
    batch: DataFrame, table: str, checkpoint_location: str, batch_id: int, fmt: str = "parquet"
) -> None:
    """Write one micro-batch as the load ``<writer>-<batch_id>``, replacing
    whatever an earlier attempt of the same batch wrote."""
    _write_load(batch, table, f"{_writer_id(batch.sparkSession, checkpoint_location)}-{batch_id}", fmt)


def append_frame(
    df: DataFrame,
    table: str,
    checkpoint_location: str | None = None,
    fmt: str = "parquet",
    shape: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    trigger: dict | None = None,
) -> StreamingQuery | None:
    """Append ``df`` to ``table``: a batch frame is written at once; a
    streaming frame (checkpoint required) starts a query whose micro-batches
    are appended idempotently, and its handle is returned.  An append into a
    table fed by a streaming file sink is refused, since readers would never
    see it.  ``shape`` turns each batch into the rows to write, for example
    totals per file, and a missing table is created in format ``fmt``.
    Micro-batches are written from the stream's own session, so a
    reader in this session refreshes the table (``spark.catalog.refreshTable``)
    before reading it."""
    spark = df.sparkSession
    if is_stream_fed(spark, table):
        raise HiddenAppend(f"{table} is fed by a streaming file sink; appended rows would be hidden")
    if not df.isStreaming:
        _write_load(shape(df), table, f"batch-{uuid.uuid4().hex}", fmt)
        return None
    if not checkpoint_location:
        raise ValueError("a streaming append needs a checkpoint location")
    _guard_streamed_loads(spark, table, checkpoint_location)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        append_micro_batch(shape(batch), table, checkpoint_location, batch_id, fmt)

    writer = df.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_location)
    return (writer.trigger(**trigger) if trigger else writer).start()


def merged_loads(spark: SparkSession, table: str) -> Column | None:
    """The ``load_id`` under which each row goes when loads are merged, or None if there are none to merge.

    The newest load of each stream keeps its id: a stream that stopped between
    writing and committing it writes it again, and must find it to replace."""
    loads = [row[0].split("=", 1)[1] for row in spark.sql(f"SHOW PARTITIONS {quote_table(table)}").toLocalIterator()]
    newest: dict[str, int] = {}
    for writer, _, batch in (load.rpartition("-") for load in loads if load.startswith("stream-")):
        if batch.isdigit():
            newest[writer] = max(int(batch), newest.get(writer, -1))
    kept = [f"{writer}-{batch}" for writer, batch in newest.items()]
    if not set(loads) - {*kept, *MERGED_LOADS}:
        return None
    load = F.col(LOAD_COLUMN)
    streamed, batched = (F.lit(name) for name in MERGED_LOADS)
    return F.when(load.isin(kept), load).when(load.startswith("stream-"), streamed).otherwise(batched)
