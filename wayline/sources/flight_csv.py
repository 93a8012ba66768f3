"""Flight CSV folders.

Landed files are headerless, positional CSV in the declared 31-column
layout.  They are read by position with the declared schema: ``NA`` stays
text, empty fields and unparsable integers become NULL, blank lines are
skipped, short rows are padded and long rows cut (Spark's permissive
mode).  Files may sit in nested date folders, so the folder is listed
recursively.  Every file counts whatever its name, compressed ones included;
``name_pattern`` (a glob such as ``*.csv``) narrows a read to some of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayline.layout import flight_schema

_READ_OPTIONS = {
    "header": "false",
    "mode": "PERMISSIVE",
    "recursiveFileLookup": "true",
}


# Tasks that list files at a time. A stream names each of its new files, and Spark would give every one a task of its own.
_LISTING_TASKS = 200
_LISTING_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _list_in_few_tasks(spark: SparkSession) -> None:
    """Let a task list many files. Streams follow this setting of their session while they run, so it stays."""
    tasks = max(_LISTING_TASKS, spark.sparkContext.defaultParallelism)
    if int(spark.conf.get(_LISTING_SETTING)) > tasks:
        spark.conf.set(_LISTING_SETTING, str(tasks))


def _named(name_pattern: str | None) -> dict[str, str]:
    return {"pathGlobFilter": name_pattern} if name_pattern else {}


def read_flight_csv(
    spark: SparkSession, path: str, schema: T.StructType | None = None, name_pattern: str | None = None
) -> DataFrame:
    """Batch read of a flight folder with the declared schema (no inference)."""
    return spark.read.format("csv").options(**_READ_OPTIONS, **_named(name_pattern)).schema(schema or flight_schema()).load(path)


def flight_file_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    schema: T.StructType | None = None,
    name_pattern: str | None = None,
) -> DataFrame:
    """Incremental file source: reads the files already present, then each
    new file exactly once (progress is kept by the sink's checkpoint)."""
    _list_in_few_tasks(spark)
    reader = spark.readStream.format("csv").options(**_READ_OPTIONS, **_named(name_pattern)).schema(schema or flight_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def read_flight_csv_with_header(
    spark: SparkSession, path: str, sampling_ratio: float = 1.0, name_pattern: str | None = None
) -> DataFrame:
    """Read files whose first line names the columns, inferring the types.

    Inference is a distributed pass over the data; ``sampling_ratio`` below
    1 trades exactness of the inferred types for speed."""
    return (
        spark.read.format("csv")
        .option("header", "true")
        .option("inferSchema", "true")
        .option("samplingRatio", str(sampling_ratio))
        .option("recursiveFileLookup", "true")
        .options(**_named(name_pattern))
        .load(path)
    )


def _type_label(data_type: T.DataType) -> str:
    if isinstance(data_type, T.IntegerType):
        return "int"
    if isinstance(data_type, T.LongType):
        return "bigint"
    if isinstance(data_type, (T.DoubleType, T.DecimalType)):  # integers beyond 64 bits are inferred as decimals
        return "double"
    if isinstance(data_type, T.BooleanType):
        return "boolean"
    return "string"


def inferred_flight_layout(spark: SparkSession, path: str, sampling_ratio: float = 1.0) -> DataFrame:
    """One row per column of a headed CSV folder: position, header name and
    inferred type ('int', 'bigint', 'double', 'boolean', else 'string')."""
    schema = read_flight_csv_with_header(spark, path, sampling_ratio).schema
    rows = [(i + 1, f.name, _type_label(f.dataType)) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(
        rows, "position int, column_name string, inferred_type string"
    ).withColumn("position", F.col("position").cast("int"))
