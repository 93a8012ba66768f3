"""Running counts of flights per delay label over a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wayline.operators.aggregates import label_counters, unfold_label_counters
from wayline.functions.delay import delay_type_column
from wayline.operators.tables import overwrite_table


def start_delay_type_counts(
    flights: DataFrame, table: str, checkpoint_location: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep ``table`` equal to the number of flights per delay_type seen so
    far (NULL its own row).

    The label domain is closed, so the running state is one row of six
    counters - a keyless streaming aggregate kept in the checkpoint's state
    store, which survives restarts.  Each trigger replaces the small result
    table with the unfolded counts, from the stream's own session; a reader
    in this session refreshes the table before reading it."""
    if not checkpoint_location:
        raise ValueError("a checkpoint location is required")
    counters = flights.agg(*label_counters(delay_type_column()))

    def publish(batch: DataFrame, batch_id: int) -> None:
        overwrite_table(unfold_label_counters(batch, []), table)

    writer = (
        counters.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_location)
        .foreachBatch(publish)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
