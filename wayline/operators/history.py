"""Every version of every row across deliveries, with the deliveries between which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.operators.merge import in_partitions, overwrite_from_stage
from wayline.operators.tables import overwrite_table, table_exists


def take_in_delivery(table: str, rows: DataFrame, delivery: int, partition_column: str) -> None:
    """Bring a history table up to date with a delivery that replaces whole partitions.

    A version is a distinct row (NULL equals NULL). It is valid from the first delivery
    that holds it until the one that brings its partition without it (``valid_to``, NULL
    while it holds). The first delivery creates the table. Later ones read and rewrite
    only the partitions they bring, and taking in the latest one again changes nothing."""
    spark = rows.sparkSession
    versions = rows.distinct().withColumns({"valid_from": F.lit(delivery), "valid_to": F.lit(None).cast("int")})
    if not table_exists(spark, table):
        overwrite_table(versions.hint("rebalance", partition_column), table, partition_by=[partition_column])
        return
    brought = [r[0] for r in rows.select(partition_column).distinct().collect()]  # partitions, which the catalog lists too
    known = in_partitions(spark.table(table), partition_column, brought).withColumn("brought", F.lit(False))
    grouped = known.unionByName(versions.withColumn("brought", F.lit(True))).groupBy(*rows.columns).agg(
        F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("ended"), F.max("brought").alias("brought")
    )
    ended = F.when(~F.col("brought"), F.coalesce("ended", F.lit(delivery))).alias("valid_to")
    merged = grouped.select(*rows.columns, "valid_from", ended).select(*spark.table(table).columns)
    overwrite_from_stage(merged, table, brought, partition_column)
