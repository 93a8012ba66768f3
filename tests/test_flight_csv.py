"""Reading landed flight files with the declared schema."""

from tests.flight_rows import csv_line, flight, write_file
from wayline.layout import FLIGHT_COLUMNS, flight_schema
from wayline.plans.flight_jobs import flight_schema_check
from wayline.sources import flight_csv
from wayline.sources.flight_csv import inferred_flight_layout, read_flight_csv
from wayline.functions.stamps import with_source_file


def test_declared_schema_has_31_typed_columns():
    schema = flight_schema()
    assert len(schema.fields) == 31
    assert [f.name for f in schema.fields] == list(FLIGHT_COLUMNS)
    assert sum(f.dataType.simpleString() == "int" for f in schema.fields) == 10
    assert all(f.nullable for f in schema.fields)


def test_permissive_read_of_odd_lines(spark, scratch_dir):
    # Deliberately malformed lines, made up for this test.
    good = csv_line(flight(FlightNum=1))
    na_in_int = csv_line(flight(FlightNum=2)).replace(",1505,", ",NA,", 1)
    empty_field = csv_line(flight(FlightNum=3, DepTime=None))
    short = ",".join(good.split(",")[:10])
    long = good + ",extra,fields"
    write_file(scratch_dir, "landing/2024/01/01/a.csv", [good, "", na_in_int, empty_field])
    write_file(scratch_dir, "landing/2024/01/02/b.csv", [short, long])
    df = read_flight_csv(spark, scratch_dir)
    rows = {r.FlightNum: r for r in df.collect()}
    assert df.count() == 5  # the blank line is skipped
    assert rows[2].CRSDepTime is None  # NA in an int column becomes NULL
    assert rows[2].DepTime == "1502"
    assert rows[3].DepTime is None  # an empty field is NULL
    assert rows[2].WeatherDelay == "NA"  # NA text is kept as text
    short_row = [r for r in df.collect() if r.TailNum is None]
    assert short_row, "a short row is padded with NULLs"


def test_header_line_loads_as_a_row_when_headerless(spark, scratch_dir):
    header = ",".join(FLIGHT_COLUMNS)
    write_file(scratch_dir, "landing/x.csv", [header, csv_line(flight(FlightNum=7))])
    df = read_flight_csv(spark, scratch_dir)
    assert df.count() == 2
    names = df.where("FlightNum IS NULL").first()
    assert names.DepTime == "DepTime" and names.Year is None


def test_source_file_names_each_row_file(spark, scratch_dir):
    write_file(scratch_dir, "landing/2024/03/05/f1.csv", [csv_line(flight(FlightNum=1))])
    write_file(scratch_dir, "landing/2024/03/06/f2.csv", [csv_line(flight(FlightNum=2))])
    rows = with_source_file(read_flight_csv(spark, scratch_dir)).limit(5).collect()
    by_num = {r.FlightNum: r.source_file for r in rows}
    assert by_num[1].endswith("landing/2024/03/05/f1.csv")
    assert by_num[2].endswith("landing/2024/03/06/f2.csv")


def test_inferred_layout_types(spark, scratch_dir):
    header = ",".join(FLIGHT_COLUMNS)
    write_file(scratch_dir, "a.csv", [header, csv_line(flight(FlightNum=1)), csv_line(flight(FlightNum=2))])
    write_file(scratch_dir, "b.csv", [header, csv_line(flight(FlightNum=3, DepTime="NA"))])
    layout = {r.column_name: r.inferred_type for r in inferred_flight_layout(spark, scratch_dir).collect()}
    assert layout["FlightNum"] == "int"
    assert layout["DepTime"] == "string"  # 'NA' makes the column text
    assert layout["ArrDelay"] == "int"  # only integers in these files
    assert layout["TailNum"] == "string"
    assert len(layout) == 31


def test_schema_check_flags_a_wrong_type(spark):
    df = spark.createDataFrame([flight()], ", ".join(
        f"{n} {'string' if n == 'Year' else t}" for n, t in __import__("wayline.layout").layout.FLIGHT_LAYOUT
    ))
    df.write.mode("overwrite").saveAsTable("schema_probe")
    report = {r.position: r.passed for r in flight_schema_check(spark, "schema_probe").collect()}
    assert report[1] is False and all(report[i] for i in range(2, 32))


def test_files_of_any_name_are_read(spark, scratch_dir):
    import gzip

    write_file(scratch_dir, "part-00000", [csv_line(flight(FlightNum=1))])
    write_file(scratch_dir, "b.CSV", [csv_line(flight(FlightNum=2))])
    with gzip.open(f"{scratch_dir}/c.csv.gz", "wt") as file:
        file.write(csv_line(flight(FlightNum=3)))
    assert {r.FlightNum for r in read_flight_csv(spark, scratch_dir).collect()} == {1, 2, 3}
    assert {r.FlightNum for r in read_flight_csv(spark, scratch_dir, name_pattern="part-*").collect()} == {1}


def test_integers_beyond_64_bits_are_inferred_as_double(spark, scratch_dir):
    write_file(scratch_dir, "a.csv", ["n", "1" * 25, "2"])
    assert inferred_flight_layout(spark, scratch_dir).first()["inferred_type"] == "double"


def test_file_reconciliation_in_a_folder_with_blanks_and_plus_signs(spark, scratch_dir):
    from wayline.plans.flight_jobs import flight_load_reconciliation_by_file, flight_stamped_load

    folder = f"{scratch_dir}/my land+ing"
    write_file(folder, "a b+c.csv", [csv_line(flight())])
    flight_stamped_load(spark, folder, "stamped_probe")
    assert [(r.landing_file, r.passed) for r in flight_load_reconciliation_by_file(spark, folder, "stamped_probe").collect()] == [("a b+c.csv", True)]


def test_a_line_break_after_digits_is_no_number(spark):
    from pyspark.sql import functions as F
    from wayline.functions.rows import is_numeric_text

    df = spark.createDataFrame([("12",), ("12\n",), ("-3",)], "v string")
    assert [r[0] for r in df.select(is_numeric_text(F.col("v"))).collect()] == [True, False, True]


def test_quarantine_and_loaded_rows_add_up_to_the_folder(spark, scratch_dir):
    from wayline.plans.flight_jobs import header_row_quarantine_load

    header = ",".join(FLIGHT_COLUMNS)
    write_file(scratch_dir, "a.csv", [header, csv_line(flight(FlightNum=1)), header])
    loaded = header_row_quarantine_load(spark, scratch_dir, "clean_probe", "quarantine_probe")
    assert [r.FlightNum for r in loaded.collect()] == [1]
    assert [r.DepTime for r in spark.table("quarantine_probe").collect()] == ["DepTime", "DepTime"]


def test_a_stream_lists_many_files_in_a_task(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(flight_csv, "_LISTING_TASKS", 1)
    spark.conf.unset(flight_csv._LISTING_SETTING)
    files = 60 + spark.sparkContext.defaultParallelism
    for n in range(files):
        write_file(f"{scratch_dir}/landing", f"{n}.csv", [csv_line(flight(FlightNum=n))])
    try:
        stream = flight_csv.flight_file_stream(spark, f"{scratch_dir}/landing")
        query = stream.writeStream.format("noop").option("checkpointLocation", f"{scratch_dir}/ckpt").start()
        query.processAllAvailable()
        query.stop()
        assert query.recentProgress[0]["numInputRows"] == files
        tracker = spark.sparkContext.statusTracker()
        stages = [s for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
        assert stages and max(tracker.getStageInfo(s).numTasks for s in stages) < files
    finally:
        spark.conf.unset(flight_csv._LISTING_SETTING)
