"""Flight load jobs: CSV folder -> table, with optional labelling and load
stamps, plus the checks that reconcile a loaded table with its folder.

Every job takes the folder path and fully qualified table names; loads
append (the table is created when missing) and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.functions.dates import flight_date
from wayline.functions.delay import delay_type_column, with_delay_type
from wayline.functions.rows import is_header_row, whole_number
from wayline.functions.stamps import add_metadata_columns, with_source_file
from wayline.layout import FLIGHT_COLUMNS, FLIGHT_LAYOUT
from wayline.operators.aggregates import CAUSE_MINUTES, LABEL_COUNT_COLUMNS, label_count_columns
from wayline.operators.caps import any_rows
from wayline.operators.checks import compare_metrics, raise_if_failed
from wayline.operators.files import replayed_files
from wayline.operators.matching import rows_with_values
from wayline.operators.tables import append_table, overwrite_table, reset_table, table_exists
from wayline.sources.flight_csv import flight_file_stream, read_flight_csv
from wayline.streaming.append import LOAD_COLUMN, append_frame, merged_loads
from wayline.streaming.sinks import CHECKPOINT_PROPERTY, drain_new_files
from wayline.workspace import new_folder, qualified_path

# Table property naming the folder that records which files a table has loaded.
FILE_LOG_PROPERTY = "wayline.loaded_files_log"

RAW_LOAD_CAP = 1_000


def read_flights_table(spark: SparkSession, table: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """The 31 flight columns of ``table`` (then ``extra`` columns), in layout order.

    The table is refreshed first: a stream's micro-batches are written from
    the stream's own session, so this session may hold an old file list."""
    spark.catalog.refreshTable(table)
    return spark.table(table).select(*FLIGHT_COLUMNS, *extra)


def flight_raw_load_job(
    spark: SparkSession, folder: str, table: str, cap: int | None = RAW_LOAD_CAP, fmt: str = "parquet"
) -> DataFrame:
    """Append ``cap`` rows of the folder (any rows; all of them when
    ``cap`` is None) to ``table``, read by position with the declared
    schema.  Nothing is de-duplicated, labelled or stamped; a rerun appends
    another batch.  A missing table is created in format ``fmt``."""
    rows = read_flight_csv(spark, folder)
    if cap is not None:
        rows = any_rows(rows, cap)
    append_table(rows, table, fmt=fmt)
    return read_flights_table(spark, table)


def flight_full_load_job(spark: SparkSession, folder: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Append every row of the folder to ``table``."""
    return flight_raw_load_job(spark, folder, table, cap=None, fmt=fmt)


def _table_property(spark: SparkSession, table: str, key: str) -> str | None:
    if not spark.catalog.tableExists(table):
        return None
    rows = spark.sql("SHOW TBLPROPERTIES IDENTIFIER(:t)", args={"t": table}).where(F.col("key") == key).collect()
    return rows[0]["value"] if rows else None


def flight_incremental_load(
    spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Append every file of the folder whose path the table has not loaded
    yet; rerunning adds nothing for files already loaded.

    The unit is the file path: the run is a streaming drain whose
    checkpoint logs every consumed path, and the table records where that
    log lives in a table property, so the next run picks it up.  A file
    redelivered under a new name is a new file; repeated lines stay.  With
    ``max_files_per_trigger`` a large backlog is taken in bounded batches."""
    # a first run that broke off has recorded the checkpoint, but not yet the log
    log = (
        _table_property(spark, table, FILE_LOG_PROPERTY)
        or _table_property(spark, table, CHECKPOINT_PROPERTY)
        or new_folder(spark, "loaded-files")
    )
    drain_new_files(flight_file_stream(spark, folder, max_files_per_trigger), table, log, fmt)
    spark.sql(
        f"ALTER TABLE IDENTIFIER(:t) SET TBLPROPERTIES ('{FILE_LOG_PROPERTY}' = :log)",
        args={"t": table, "log": log},
    )
    return read_flights_table(spark, table)


def flight_table_reset(spark: SparkSession, table: str) -> None:
    """Create the table's database if missing and drop the table; safe to
    repeat.  A following load starts from an empty table."""
    reset_table(spark, table)


def load_metrics(df: DataFrame) -> DataFrame:
    """Row count, NULL departure times (``NA`` is text, not NULL) and
    distinct non-NULL departure-time values, as one row."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("DepTime").isNull()).alias("null_deptime_count"),
        F.count_distinct("DepTime").alias("distinct_deptime"),
    )


def flight_load_reconciliation(spark: SparkSession, folder: str, table: str, fail: bool = True) -> DataFrame:
    """Rows and NULL departure times of ``table`` against a fresh,
    uncapped read of the folder."""
    report = compare_metrics(
        load_metrics(spark.table(table)),
        load_metrics(read_flight_csv(spark, folder)),
        ["rows", "null_deptime_count"],
        key="metric",
        left_name="table_value",
        right_name="source_value",
    )
    return raise_if_failed(report, "flight load reconciliation") if fail else report


def flight_load_test_run(spark: SparkSession, folder: str, table: str, fail: bool = True) -> DataFrame:
    """Reset the table, load the whole folder, then check rows, NULL and
    distinct departure times against a fresh read; raises on a mismatch."""
    flight_table_reset(spark, table)
    flight_full_load_job(spark, folder, table)
    report = compare_metrics(
        load_metrics(read_flight_csv(spark, folder)),
        load_metrics(spark.table(table)),
        ["rows", "null_deptime_count", "distinct_deptime"],
        key="check",
        left_name="expected",
        right_name="actual",
    )
    return raise_if_failed(report, "flight load test run") if fail else report


def flight_stamped_load(spark: SparkSession, folder: str, table: str, include_time: bool = True) -> DataFrame:
    """Append the folder with one load stamp (time, or date when
    ``include_time`` is False) and the source file path of every row."""
    stamped = add_metadata_columns(read_flight_csv(spark, folder), include_time)
    append_table(stamped, table)
    stamp = "last_updated_time" if include_time else "last_updated_date"
    return read_flights_table(spark, table, (stamp, "source_file"))


def flight_labelled_batch_load(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Append the folder labelled with delay_type, then stamped with the
    load time and source file."""
    labelled = add_metadata_columns(with_delay_type(read_flight_csv(spark, folder)), include_time=True)
    append_table(labelled, table)
    return read_flights_table(spark, table, ("delay_type", "last_updated_time", "source_file"))


def header_row_quarantine_load(spark: SparkSession, folder: str, table: str, quarantine_table: str) -> DataFrame:
    """Rows that merely repeat the column names go to ``quarantine_table``;
    all others are appended to ``table``."""
    rows = read_flight_csv(spark, folder)
    header = is_header_row()
    append_table(rows.where(header), quarantine_table)
    append_table(rows.where(~header), table)
    return read_flights_table(spark, table)


def _relative_to(root_uri: str, path: Column) -> Column:
    """``path`` below ``root_uri`` as a relative path (unchanged if outside)."""
    prefix = root_uri.rstrip("/") + "/"
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))  # file paths are encoded, but keep their plus signs
    path = F.when(path.contains("%"), decoded).otherwise(path)  # few paths have anything to decode
    return F.when(path.startswith(prefix), path.substr(F.lit(len(prefix) + 1), F.length(path))).otherwise(path)


def flight_load_reconciliation_by_file(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Per landed file: rows and NULL departure times in a fresh read of the
    folder against the same counts in a stamped table.  Files with no rows
    in the table appear with table counts 0 (and the reverse)."""
    fresh = read_flight_csv(spark, folder).select(F.col("_metadata.file_path").alias("source_file"), "DepTime")
    per_file = fresh.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("file_rows"),
        F.count_if(F.col("DepTime").isNull()).alias("file_null_deptime"),
    )
    per_table = spark.table(table).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("table_rows"),
        F.count_if(F.col("DepTime").isNull()).alias("table_null_deptime"),
    )
    joined = per_file.join(per_table, "source_file", "full_outer")
    counts = ["file_rows", "table_rows", "file_null_deptime", "table_null_deptime"]
    filled = joined.select(
        "source_file", *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in counts]
    )
    root = qualified_path(spark, folder)
    return filled.select(
        _relative_to(root, F.col("source_file")).alias("landing_file"),
        *counts,
        ((F.col("file_rows") == F.col("table_rows")) & (F.col("file_null_deptime") == F.col("table_null_deptime"))).alias(
            "passed"
        ),
    )


def flight_schema_check(spark: SparkSession, table: str) -> DataFrame:
    """The table's columns against the declared layout, position by
    position: same name (ignoring case) and same type."""
    fields = spark.table(table).schema.fields
    rows = []
    for i, (name, expected) in enumerate(FLIGHT_LAYOUT):
        actual = fields[i] if i < len(fields) else None
        actual_type = actual.dataType.simpleString() if actual is not None else None
        passed = actual is not None and actual.name.lower() == name.lower() and actual_type == expected
        rows.append((i + 1, name, expected, actual_type, passed))
    return spark.createDataFrame(
        rows, "position int, column_name string, expected_type string, actual_type string, passed boolean"
    )


# Text columns that the clean table keeps as whole numbers.
CLEAN_NUMBERS: tuple[str, ...] = (
    "DepTime", "ArrTime", "ActualElapsedTime", "AirTime", "ArrDelay", "DepDelay", "Distance", "TaxiIn", "TaxiOut",
    *CAUSE_MINUTES,
)


def typed_flights(flights: DataFrame) -> DataFrame:
    """The 31 flight columns with numbers as int, then ``flight_date`` and the
    ``delay_type`` judged on the raw text."""
    columns = [whole_number(c).alias(c) if c in CLEAN_NUMBERS else F.col(c) for c in FLIGHT_COLUMNS]
    return flights.select(*columns, flight_date().alias("flight_date"), delay_type_column().alias("delay_type"))


def flight_clean_job(flights: DataFrame, clean_table: str, rejected_table: str) -> DataFrame:
    """Add landed flights to the typed table that reports read, each distinct
    flight once; rows without a flight date go to ``rejected_table`` unchanged.

    Both appends add only what the table lacks, so a rerun adds nothing, a run
    over the new files alone is enough, and a run that broke off between the
    two tables is mended by the next one. The clean table is partitioned by
    flight date; only the dates of the incoming flights are compared."""
    spark = flights.sparkSession
    dated = flight_date().isNotNull()
    clean = typed_flights(flights.where(dated))
    if table_exists(spark, clean_table):
        stored = spark.table(clean_table).select(*clean.columns)
        clean = clean.subtract(rows_with_values(stored, clean, "flight_date"))
    else:
        clean = clean.distinct()
    append_table(clean.hint("rebalance", "flight_date"), clean_table, partition_by=["flight_date"])
    rejected = flights.where(~dated)
    if table_exists(spark, rejected_table):
        rejected = rejected.exceptAll(spark.table(rejected_table).select(*rejected.columns))
    append_table(rejected, rejected_table)
    return read_flights_table(spark, clean_table, ("flight_date", "delay_type"))


def flight_label_audit(spark: SparkSession, folder: str, table: str, checkpoint_location: str) -> DataFrame:
    """Stream the new files of the folder and keep rows and delay labels per
    file in ``table``; return the counts of all files so far.

    A file is never split between micro-batches, so each batch counts its own
    files for good and the stream keeps no state. A repeated batch replaces
    what its first attempt wrote, so no file counts twice."""
    labelled = with_source_file(with_delay_type(flight_file_stream(spark, folder))).select("source_file", "delay_type")

    def per_file(batch: DataFrame) -> DataFrame:
        return batch.groupBy("source_file").agg(*label_count_columns(F.col("delay_type")))

    append_frame(labelled, table, checkpoint_location, shape=per_file, trigger={"availableNow": True}).awaitTermination()
    spark.catalog.refreshTable(table)
    landing_file = _relative_to(qualified_path(spark, folder), F.col("source_file")).alias("landing_file")
    return spark.table(table).select(landing_file, "flights", *LABEL_COUNT_COLUMNS)


def flight_traced_load(
    spark: SparkSession, folder: str, table: str, checkpoint_location: str, max_files_per_trigger: int | None = None
) -> None:
    """Stream the new files of the folder into ``table``, each row with its source file."""
    rows = with_source_file(flight_file_stream(spark, folder, max_files_per_trigger))
    append_frame(rows, table, checkpoint_location, trigger={"availableNow": True}).awaitTermination()


def flight_table_maintenance(spark: SparkSession, folder: str, table: str, arrivals: DataFrame) -> DataFrame:
    """Remove the rows of files that repeat an earlier file, and merge small data files.

    ``arrivals`` tells when each file landed (landing_file, landed_at), which
    decides whose copy stays; a file it does not list counts as landed first. The table is the one that ``flight_traced_load``
    feeds, with no load running meanwhile. It is written anew beside the old
    one and swapped in, so a failed run leaves it as it was. Loads are merged
    apart from the newest of each stream, which a restart may write again. The
    streams' checkpoints still list the removed files, so they are not loaded
    again. With no repeated file and nothing left to merge, nothing is written."""
    spark.catalog.refreshTable(table)
    named = _relative_to(qualified_path(spark, folder), F.col("source_file"))
    stored = spark.table(table).withColumn("landing_file", named)
    landed = arrivals.groupBy("landing_file").agg(F.min("landed_at").alias("landed_at"))
    replays = replayed_files(stored.join(F.broadcast(landed), "landing_file", "left"))  # one row a file; the flights stay where they are
    merged = merged_loads(spark, table)
    if merged is not None or replays.limit(1).count():
        kept = stored.join(replays, "landing_file", "left_anti").drop("landing_file")
        if merged is not None:
            kept = kept.withColumn(LOAD_COLUMN, merged)
        # Most rows end up in one merged load. Dealt by file as well, they do not meet in a few large tasks.
        overwrite_table(kept.hint("rebalance", LOAD_COLUMN, "source_file"), table, partition_by=[LOAD_COLUMN])
    return spark.table(table).select(*FLIGHT_COLUMNS, named.alias("landing_file"))
