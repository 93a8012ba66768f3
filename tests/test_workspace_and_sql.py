"""Work folder, fresh databases and stored SQL text."""

import os

from wayline.sources.sql_text import load_sql, run_sql_file, run_sql_over_frames
from wayline.workspace import fresh_database, new_folder, work_root


def test_fresh_databases_live_under_the_work_root(spark):
    root = work_root(spark)
    first, second = fresh_database(spark, "probe"), fresh_database(spark, "probe")
    assert first != second
    location = spark.sql(f"DESCRIBE DATABASE {first}").where("info_name = 'Location'").first()["info_value"]
    assert location.replace("file:", "").startswith(root.replace("file:", ""))
    assert new_folder(spark, "x") != new_folder(spark, "x")


def test_stored_sql_binds_the_table_name(spark, small_dir):
    spark.read.parquet(os.path.join(small_dir, "taxi_trips.parquet")).createOrReplaceTempView("probe_trips")
    assert "IDENTIFIER(:table)" in load_sql("trip_count")
    rows = run_sql_file(spark, "trip_count", table="probe_trips").first().rows
    assert rows == spark.table("probe_trips").count()


def test_sql_from_a_file_path(spark, scratch_dir):
    path = os.path.join(scratch_dir, "one.sql")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("SELECT :n + 1 AS m")
    assert run_sql_file(spark, path, n=41).first().m == 42


def test_sql_over_frames_uses_private_views(spark, small_dir):
    trips = spark.read.parquet(os.path.join(small_dir, "taxi_trips.parquet"))
    summary = run_sql_over_frames(spark, "trip_summary", trips=trips)
    assert summary.columns == ["pickup_date", "pickup_zip", "trip_distance", "fare_amount"]
    assert not [t for t in spark.catalog.listTables() if t.name == "trips"]


class _Context:
    """A stand-in SparkContext holding only what work_root reads."""

    def __init__(self, master, directory=None):
        self.master, self.directory = master, directory

    def getCheckpointDir(self):
        return self.directory

    def setCheckpointDir(self, path):
        self.directory = path + "/uuid"


class _Conf:
    def __init__(self, value=None):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" and self.value else default


class _Session:
    def __init__(self, master, directory=None, setting=None):
        self.sparkContext, self.conf = _Context(master, directory), _Conf(setting)


def test_work_root_prefers_the_session_setting():
    assert work_root(_Session("yarn", directory="hdfs:///shared/ck/abc")) == "hdfs:///shared/ck/abc"
    assert work_root(_Session("yarn", setting="hdfs:///shared/other/")) == "hdfs:///shared/other"


def test_work_root_falls_back_only_in_local_mode():
    import pytest

    local = _Session("local[4]")
    root = work_root(local)
    assert root.endswith("/uuid") and os.path.isdir(root[: -len("/uuid")])
    with pytest.raises(RuntimeError):
        work_root(_Session("yarn"))
