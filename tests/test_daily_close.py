"""Flight dates are published once, whatever the batches, restarts and repeats."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_bag
from tests.flight_rows import SCHEMA_DDL, flight
from wayline.plans.flight_reference_sql import FLIGHT_DAILY_CLOSE_SQL
from wayline.sources import read_source_table
from wayline.streaming.daily_close import DailyClose, _distinct_flights, start_daily_close
from wayline.workspace import fresh_database, new_folder


def test_batches_restarts_and_a_repeated_batch(spark, odd_dir, monkeypatch):
    flights = read_source_table(spark, odd_dir, "flight_records")
    landing, close = new_folder(spark, "landing"), DailyClose(fresh_database(spark))
    checkpoint = new_folder(spark, "close-ckpt")
    cuts = flights.select(F.percentile(F.unix_date(F.to_date("landed_at")), F.array(F.lit(0.3), F.lit(0.6)))).first()[0]
    published, days = {}, F.unix_date(F.to_date("landed_at"))
    for wave, (low, high) in enumerate(zip([0, *cuts], [*cuts, 1e9])):
        flights.where((days > low) & (days <= high)).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(flights.schema).parquet(landing)
        if wave == 1:  # the run ends after publishing, before the kept rows are removed
            with monkeypatch.context() as m:
                m.setattr("wayline.streaming.daily_close.drop_partition", lambda *a: 1 / 0)
                with pytest.raises(Exception, match="ZeroDivisionError"):
                    start_daily_close(stream, close, checkpoint, {"availableNow": True}).awaitTermination()
        start_daily_close(stream, close, checkpoint, {"availableNow": True}).awaitTermination()
        now = {r["flight_date"]: (r["flights"], r["cancelled"]) for r in close.figures(spark).collect()}
        assert published.items() <= now.items() and len(now) > len(published)
        published = now
        spark.catalog.refreshTable(close.open)
        latest = flights.where(days <= high).agg(F.max(F.to_date("landed_at"))).first()[0]
        kept = spark.table(close.open).select("flight_date").distinct().collect()
        assert all((latest - r[0]).days <= 7 for r in kept)
    assert_same_bag(close.figures(spark), odd_dir, FLIGHT_DAILY_CLOSE_SQL)
    late = spark.table(close.late).drop("batch")
    assert late.columns == flights.columns and late.exceptAll(flights).isEmpty() and late.count() > 0


def test_a_checkpoint_is_required(spark, odd_dir):
    with pytest.raises(ValueError, match="checkpoint"):
        start_daily_close(read_source_table(spark, odd_dir, "flight_records"), DailyClose("x"), "")


def test_equal_flights_count_once(spark):
    numbers = [(1, 0), (1, 0), (1, 0), (2, 1), (2, 1), (3, 1), (4, None), (4, None)]
    rows = spark.createDataFrame([flight(FlightNum=n, Cancelled=c) for n, c in numbers], SCHEMA_DDL)
    figures = _distinct_flights(rows.withColumn("flight_date", F.lit("2024-05-06").cast("date")))
    assert [tuple(r)[1:] for r in figures.collect()] == [(4, 2)]
    assert "Join LeftSemi" in figures._jdf.queryExecution().optimizedPlan().toString()
