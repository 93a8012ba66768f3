"""The command-line entry point."""

import os

from wayline import cli


def test_lists_jobs(capsys):
    assert cli.main(["--list"]) == 0
    listed = capsys.readouterr().out
    assert "trip_summary_job" in listed and "delay_type_counts" in listed


def test_runs_a_job_to_an_output_folder(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "counts")
    assert cli.main(["delay_type_counts", small_dir, "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["delay_type", "flights"]
    total = sum(r.flights for r in written.collect())
    assert total == spark.read.parquet(os.path.join(small_dir, "flight_records.parquet")).count()
