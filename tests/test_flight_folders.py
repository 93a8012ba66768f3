"""Folders left by other jobs, file-by-file audits, and upkeep of a streamed table."""

import datetime as dt
import gzip
import os

import pytest

from tests.flight_rows import csv_line, flight, write_file
from wayline.layout import FLIGHT_COLUMNS
from wayline.operators.tables import append_table, table_location
from wayline.plans import flight_jobs
from wayline.streaming.sinks import CHECKPOINT_PROPERTY, CheckpointMismatch, guard_checkpoint
from wayline.workspace import fresh_database, qualified_path


def _line(number, **columns):
    return csv_line(flight(FlightNum=number, **columns))


def _data_files(spark, table):
    root = table_location(spark, table).replace("file:", "")
    return [f for _, _, names in os.walk(root) for f in names if f.endswith(".parquet")]


def test_part_files_load_into_orc_by_batch_and_by_restarted_stream(spark, scratch_dir):
    folder = f"{scratch_dir}/parts"
    write_file(folder, "part-00000", [_line(1), _line(2)])
    write_file(folder, "_SUCCESS", [])
    database = fresh_database(spark, "parts_tests")
    flight_jobs.flight_incremental_load(spark, folder, f"{database}.streamed", fmt="orc")
    with gzip.open(f"{folder}/part-00001.gz", "wt") as fh:
        fh.write(_line(3) + "\n")
    streamed = flight_jobs.flight_incremental_load(spark, folder, f"{database}.streamed", fmt="orc")
    loaded = flight_jobs.flight_full_load_job(spark, folder, f"{database}.loaded", fmt="orc")
    assert sorted(r.FlightNum for r in streamed.collect()) == sorted(r.FlightNum for r in loaded.collect()) == [1, 2, 3]
    for name in ("streamed", "loaded"):
        provider = spark.sql(f"DESCRIBE TABLE EXTENDED {database}.{name}").where("col_name = 'Provider'").first()
        assert provider["data_type"].lower() == "orc"


def test_a_format_with_its_own_log_takes_batch_rows_and_restarts(spark, scratch_dir):
    table = f"{fresh_database(spark, 'log_tests')}.flights"
    checkpoint = f"{scratch_dir}/ckpt"
    append_table(spark.range(3), table)
    guard_checkpoint(spark, table, checkpoint, fmt="logged")
    with pytest.raises(CheckpointMismatch):
        guard_checkpoint(spark, table, checkpoint)
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{CHECKPOINT_PROPERTY}' = '{qualified_path(spark, checkpoint)}')")
    with pytest.raises(CheckpointMismatch):  # the checkpoint was removed or recreated
        guard_checkpoint(spark, table, checkpoint, fmt="logged")
    write_file(checkpoint, "metadata", ["{}"])
    guard_checkpoint(spark, table, checkpoint, fmt="logged")


def test_audit_counts_each_file_once_over_restarts(spark, scratch_dir):
    landing, checkpoint = f"{scratch_dir}/my land", f"{scratch_dir}/ckpt"
    table = f"{fresh_database(spark, 'audit_tests')}.file_labels"
    write_file(landing, "05/a.csv", [_line(1), _line(1), _line(2, NASDelay="3")])
    flight_jobs.flight_label_audit(spark, landing, table, checkpoint)
    write_file(landing, "05/b+c.csv", [_line(1), _line(4, IsDepDelayed="YES")])
    for _ in range(2):
        audit = flight_jobs.flight_label_audit(spark, landing, table, checkpoint)
    assert sorted(map(tuple, audit.collect())) == [("05/a.csv", 3, 0, 1, 0, 0, 0, 2), ("05/b+c.csv", 2, 0, 0, 0, 0, 1, 1)]


def test_maintenance_removes_replays_merges_files_and_lets_loads_go_on(spark, scratch_dir):
    landing, checkpoint = f"{scratch_dir}/landing", f"{scratch_dir}/ckpt"
    table = f"{fresh_database(spark, 'upkeep_tests')}.flights_raw"
    files = {
        "a.csv": [_line(1), _line(1), _line(2)],
        "b.csv": [_line(2), _line(1), _line(1)],  # a.csv in another order, landed before it
        "c.csv": [_line(1), _line(2), _line(2)],  # the same distinct lines, repeated differently
        "d.csv": [_line(7)],
    }
    for name, lines in files.items():
        write_file(landing, name, lines)
    days = {"b.csv": 1, "a.csv": 2, "c.csv": 3, "d.csv": 4, "e.csv": 5, "f.csv": 6}
    arrivals = spark.createDataFrame([(f, dt.datetime(2024, 1, d)) for f, d in days.items()], "landing_file string, landed_at timestamp_ntz")

    def rows(frame):
        return sorted((r.landing_file, r.FlightNum) for r in frame.collect())

    flight_jobs.flight_traced_load(spark, landing, table, checkpoint, max_files_per_trigger=1)
    before = _data_files(spark, table)
    kept = flight_jobs.flight_table_maintenance(spark, landing, table, arrivals)
    expected = [("b.csv", 1), ("b.csv", 1), ("b.csv", 2), ("c.csv", 1), ("c.csv", 2), ("c.csv", 2), ("d.csv", 7)]
    assert kept.columns == [*FLIGHT_COLUMNS, "landing_file"] and rows(kept) == expected
    after = _data_files(spark, table)
    assert len(after) < len(before)
    assert rows(flight_jobs.flight_table_maintenance(spark, landing, table, arrivals)) == expected
    assert _data_files(spark, table) == after  # nothing to do, nothing written

    write_file(landing, "e.csv", [_line(7)])
    write_file(landing, "f.csv", [_line(8)])
    flight_jobs.flight_traced_load(spark, landing, table, checkpoint)
    assert rows(flight_jobs.flight_table_maintenance(spark, landing, table, arrivals)) == [*expected, ("f.csv", 8)]
