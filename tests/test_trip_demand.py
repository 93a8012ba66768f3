"""Hourly demand over a stream of trips that is stopped and restarted."""

import datetime as dt

from tests.test_redelivery_run import SCHEMA, _trip
from wayline.sources.tables import stream_source_table
from wayline.streaming import start_trip_demand
from wayline.workspace import fresh_database


def test_totals_survive_a_restart_and_resent_trips_count_once(spark, scratch_dir):
    table = f"{fresh_database(spark, 'demand_tests')}.demand"
    path = f"{scratch_dir}/trips.parquet"
    free, refunded = _trip(4, 1, 7, 0.0), _trip(4, 1, 7, -0.0)  # equal but for the sign of zero
    unclocked = (5, None, None, None, None, None, None)
    batches = [[_trip(1, 1, 7, 10.0), free, unclocked], [_trip(1, 1, 7, 10.0), refunded, unclocked, _trip(1, 1, 7, 3.0)]]
    for rows in batches:
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(path)
        trips = stream_source_table(spark, scratch_dir, "trips")
        start_trip_demand(trips, table, f"{scratch_dir}/ckpt", {"availableNow": True}).awaitTermination()
    spark.catalog.refreshTable(table)
    totals = {(r.pickup_hour, r.pickup_zip): (r.trips, r.fare_amount) for r in spark.table(table).collect()}
    assert totals == {(dt.datetime(2024, 1, 1, 9), 7): (3, 13.0), (None, None): (1, None)}
