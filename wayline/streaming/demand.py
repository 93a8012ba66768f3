"""Running demand per pickup zip and hour over a stream of trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wayline.functions.dates import hour_start
from wayline.layout import TRIP_COLUMNS
from wayline.operators.tables import overwrite_table


def trip_demand(trips: DataFrame) -> DataFrame:
    """Trips and fares per (pickup hour, pickup zip); trips equal in every column count once.

    -0.0 is turned into 0.0 first, because a stream's state compares bytes."""
    signless = {c: F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)) for c in ("trip_distance", "fare_amount")}
    once = trips.select(*TRIP_COLUMNS).withColumns(signless).dropDuplicates()
    return once.groupBy(hour_start("tpep_pickup_datetime").alias("pickup_hour"), "pickup_zip").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("fare_amount")
    )


def start_trip_demand(
    trips: DataFrame, table: str, checkpoint_location: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep ``table`` equal to the demand of all trips seen so far.

    A trip may be sent again at any time, so there is no watermark and none is
    dropped as late: the checkpoint's state holds every distinct trip, spread
    over the shuffle partitions. Large feeds should keep that state on disk
    with Spark's RocksDB state store. Each trigger replaces the table, which
    has one row per hour and zip, so a repeated micro-batch changes nothing.
    A reader in this session refreshes the table before reading it."""
    if not checkpoint_location:
        raise ValueError("a checkpoint location is required")

    def publish(batch: DataFrame, batch_id: int) -> None:
        overwrite_table(batch, table)

    writer = (
        trip_demand(trips).writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_location)
        .foreachBatch(publish)
    )
    return (writer.trigger(**trigger) if trigger else writer).start()
