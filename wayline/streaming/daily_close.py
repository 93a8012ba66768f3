"""Publish each flight date's figures once, when no more flights of it are expected.

Flights arrive in the order in which their files landed. A row that lands more than a few
days after its flight date is late: it is set aside and changes no published figure. All
other rows are kept until their date is closed, so what is kept covers the open dates only,
however long the stream runs.

The rows of a batch go to partitions named for the batch, and a date is published in one
write. A batch that is repeated after a failure therefore replaces its own rows, and
leaves alone what it had published before.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wayline.functions.dates import flight_date
from wayline.layout import FLIGHT_COLUMNS
from wayline.operators.diff import duplicate_rows
from wayline.operators.merge import drop_partition
from wayline.operators.tables import overwrite_table, replace_partitions, table_exists


@dataclass(frozen=True)
class DailyClose:
    """The tables of one stream, all in ``database``."""

    database: str
    grace_days: int = 7

    @property
    def published(self) -> str:
        """``flight_date, flights, cancelled`` of every closed date with flights that came in time."""
        return f"{self.database}.flights_daily"

    @property
    def late(self) -> str:
        """Late rows as they came, with ``batch``."""
        return f"{self.database}.flights_late"

    @property
    def open(self) -> str:
        """Rows of dates that are not closed yet, in slots named for date and batch."""
        return f"{self.database}.flights_open"

    @property
    def latest(self) -> str:
        """One row: the latest landing date seen."""
        return f"{self.database}.flights_landed"

    def prepare(self, flights: DataFrame) -> None:
        """Create the tables that are missing."""
        spark = flights.sparkSession
        rows = spark.createDataFrame([], flights.schema)
        layouts = {
            self.late: (rows.withColumn("batch", F.lit(0).cast("bigint")), ["batch"]),
            self.open: (rows.withColumns({"flight_date": flight_date(), "slot": F.lit("")}), ["slot"]),
            self.published: (spark.createDataFrame([], "flights long, cancelled long, flight_date date"), ["flight_date"]),
            self.latest: (spark.createDataFrame([], "landed date"), None),
        }
        for table, (empty, partition_by) in layouts.items():
            if not table_exists(spark, table):
                overwrite_table(empty, table, partition_by=partition_by)

    def take_in(self, batch: DataFrame, batch_id: int) -> None:
        """Set late rows aside, keep the others, and publish the dates that are now closed."""
        spark = batch.sparkSession
        dated = batch.withColumn("flight_date", flight_date())
        late = F.datediff(F.to_date("landed_at"), "flight_date") > self.grace_days
        replace_partitions(dated.where(late).drop("flight_date").withColumn("batch", F.lit(batch_id).cast("bigint")), self.late)

        done = F.broadcast(spark.table(self.published).select("flight_date"))  # one row a date
        slot = F.concat_ws("_", F.col("flight_date").cast("string"), F.lit(str(batch_id)))
        in_time = dated.where(~late).join(done, "flight_date", "left_anti").withColumn("slot", slot)
        replace_partitions(in_time.hint("rebalance", "slot"), self.open)

        seen = spark.table(self.latest).union(batch.select(F.to_date("landed_at")))
        latest = seen.agg(F.max("landed").alias("landed")).first()["landed"]
        overwrite_table(spark.createDataFrame([(latest,)], "landed date"), self.latest)

        kept = spark.table(self.open)
        closed = kept.where(F.datediff(F.lit(latest), "flight_date") > self.grace_days)
        slots = [r["slot"] for r in closed.select("slot").distinct().collect()]
        if slots:
            flights = closed.where(F.col("slot").isin(slots)).join(done, "flight_date", "left_anti")
            replace_partitions(_distinct_flights(flights).coalesce(1), self.published)
        for name in slots:
            drop_partition(spark, self.open, "slot", name)

    def figures(self, spark: SparkSession) -> DataFrame:
        """Every closed flight date: flights and cancellations that came in time, and how many rows were late."""
        for table in (self.published, self.late):
            spark.catalog.refreshTable(table)
        late = spark.table(self.late).groupBy(flight_date().alias("flight_date")).agg(F.count(F.lit(1)).alias("late_rows"))
        counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("flights", "cancelled", "late_rows")]
        return spark.table(self.published).join(late, "flight_date", "full").select("flight_date", *counts)


def _distinct_flights(flights: DataFrame) -> DataFrame:
    """Flights and cancellations per flight date, equal rows counted once: all rows, less the further copies of repeated ones."""
    columns = ["flight_date", *FLIGHT_COLUMNS]
    rows = flights.select("flight_date", "Cancelled", F.lit(1).cast("bigint").alias("_n"))
    further = duplicate_rows(flights.select(*columns), columns, "_copies").select("flight_date", "Cancelled", 1 - F.col("_copies"))
    return rows.groupBy("flight_date", "Cancelled").agg(F.sum("_n").alias("_n")).union(further).groupBy("flight_date").agg(
        F.sum("_n").alias("flights"), F.sum(F.when(F.col("Cancelled") == 1, F.col("_n")).otherwise(0)).alias("cancelled")
    )


def start_daily_close(flights: DataFrame, close: DailyClose, checkpoint_location: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the tables of ``close`` up to date with a stream of flights that have ``landed_at``."""
    if not checkpoint_location:
        raise ValueError("a checkpoint location is required")
    close.prepare(flights)
    writer = flights.writeStream.option("checkpointLocation", checkpoint_location).foreachBatch(close.take_in)
    return (writer.trigger(**trigger) if trigger else writer).start()
