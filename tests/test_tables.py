"""Table sinks: overwrite, append by name, reset, partition replacement."""

import uuid

import pytest
from pyspark.sql import functions as F

from wayline.operators.tables import (
    ExtraColumns,
    append_table,
    overwrite_table,
    replace_partitions,
    reset_table,
)


def _name(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS table_tests")
    return f"table_tests.t_{uuid.uuid4().hex[:8]}"


def test_overwrite_replaces_and_rerun_keeps_one_copy(spark):
    table = _name(spark)
    overwrite_table(spark.range(5), table)
    overwrite_table(spark.range(3), table)
    overwrite_table(spark.range(3), table)
    assert sorted(r.id for r in spark.table(table).collect()) == [0, 1, 2]


def test_failed_overwrite_leaves_previous_table(spark):
    table = _name(spark)
    overwrite_table(spark.range(4), table)
    failing = spark.range(10).select((F.lit(1) / (F.col("id") - 7)).cast("long").alias("id"))
    with pytest.raises(Exception):
        overwrite_table(failing, table)  # division by zero on one row under ANSI mode
    assert spark.table(table).count() == 4


def test_partitioned_overwrite_reads_back_after_swap(spark):
    table = _name(spark)
    df = spark.range(9).withColumn("p", F.col("id") % 3)
    overwrite_table(df, table, partition_by=["p"])
    overwrite_table(df.where("id < 6"), table, partition_by=["p"])
    assert spark.table(table).count() == 6


def test_append_matches_by_name_and_refuses_extra_columns(spark):
    table = _name(spark)
    append_table(spark.createDataFrame([(1, "a")], "n int, s string"), table)
    append_table(spark.createDataFrame([("b", 2)], "S string, N int"), table)
    assert sorted(tuple(r) for r in spark.table(table).collect()) == [(1, "a"), (2, "b")]
    with pytest.raises(ExtraColumns):
        append_table(spark.createDataFrame([(3, "c", 0)], "n int, s string, x int"), table)
    assert spark.table(table).count() == 2


def test_reset_is_safe_to_repeat(spark):
    table = f"reset_db_{uuid.uuid4().hex[:6]}.flights"
    reset_table(spark, table)
    append_table(spark.range(3), table)
    reset_table(spark, table)
    reset_table(spark, table)
    assert not spark.catalog.tableExists(table)
    append_table(spark.range(2), table)
    assert spark.table(table).count() == 2


def test_replace_partitions_touches_only_given_partitions(spark):
    table = _name(spark)
    overwrite_table(spark.range(9).withColumn("p", F.col("id") % 3), table, partition_by=["p"])
    replace_partitions(spark.createDataFrame([(100, 1)], "id long, p long"), table)
    got = sorted((r.p, r.id) for r in spark.table(table).collect())
    assert got == [(0, 0), (0, 3), (0, 6), (1, 100), (2, 2), (2, 5), (2, 8)]


def test_replace_partitions_refuses_a_table_without_dynamic_mode(spark):
    table = _name(spark)
    spark.range(3).withColumn("p", F.col("id")).write.partitionBy("p").saveAsTable(table)
    with pytest.raises(ValueError):
        replace_partitions(spark.createDataFrame([(9, 1)], "id long, p long"), table)
    assert spark.table(table).count() == 3


def test_catalog_qualified_names(spark):
    table = f"spark_catalog.qualified_{uuid.uuid4().hex[:6]}.flights"
    reset_table(spark, table)
    append_table(spark.range(3), table)
    append_table(spark.range(2), table)
    assert spark.table(table).count() == 5
    overwrite_table(spark.range(1), table)
    assert spark.table(table).count() == 1
    reset_table(spark, table)
    assert not spark.catalog.tableExists(table)


def test_overwrites_leave_no_staging_tables_behind(spark):
    database = f"clean_{uuid.uuid4().hex[:6]}"
    spark.sql(f"CREATE DATABASE {database}")
    table = f"{database}.summary"
    overwrite_table(spark.range(3), table)
    overwrite_table(spark.range(2).withColumn("p", F.col("id") % 2), table, partition_by=["p"])
    failing = spark.range(10).select((F.lit(1) / (F.col("id") - 7)).cast("long").alias("id"))
    with pytest.raises(Exception):
        overwrite_table(failing, table)
    assert [t.name for t in spark.catalog.listTables(database) if not t.isTemporary] == ["summary"]
    assert spark.table(table).count() == 2


def test_a_run_stopped_between_the_renames_loses_no_table(spark, monkeypatch):
    from wayline.operators import tables
    from wayline.workspace import fresh_database

    class Stopped(BaseException):
        """Ends the run where no handler looks."""

    table = f"{fresh_database(spark)}.summary"
    tables.overwrite_table(spark.range(3), table, partition_by=None)
    rename = tables._rename

    def stop_second(session, source, target):
        if target == table:
            raise Stopped
        rename(session, source, target)

    monkeypatch.setattr(tables, "_rename", stop_second)
    with pytest.raises(Stopped):
        tables.overwrite_table(spark.range(5), table)
    monkeypatch.setattr(tables, "_rename", rename)
    assert not tables.table_exists(spark, table)
    tables.append_table(spark.range(3, 4), table)
    assert sorted(r.id for r in spark.table(table).collect()) == [0, 1, 2, 3]
    assert tables.restore_table(spark, table) is False

    monkeypatch.setattr(tables, "_rename", stop_second)
    with pytest.raises(Stopped):
        tables.overwrite_table(spark.range(5), table)
    monkeypatch.setattr(tables, "_rename", rename)
    tables.reset_table(spark, table)  # a reset table starts empty
    tables.append_table(spark.range(9, 10), table)
    assert [r.id for r in spark.table(table).collect()] == [9]
