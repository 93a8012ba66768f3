"""Column layouts of the two record families the library works on."""

from __future__ import annotations

from pyspark.sql import types as T

# The positional flight CSV layout: column name and declared type, in file order.
FLIGHT_LAYOUT: tuple[tuple[str, str], ...] = (
    ("Year", "int"),
    ("Month", "int"),
    ("DayofMonth", "int"),
    ("DayOfWeek", "int"),
    ("DepTime", "string"),
    ("CRSDepTime", "int"),
    ("ArrTime", "string"),
    ("CRSArrTime", "int"),
    ("UniqueCarrier", "string"),
    ("FlightNum", "int"),
    ("TailNum", "string"),
    ("ActualElapsedTime", "string"),
    ("CRSElapsedTime", "int"),
    ("AirTime", "string"),
    ("ArrDelay", "string"),
    ("DepDelay", "string"),
    ("Origin", "string"),
    ("Dest", "string"),
    ("Distance", "string"),
    ("TaxiIn", "string"),
    ("TaxiOut", "string"),
    ("Cancelled", "int"),
    ("CancellationCode", "string"),
    ("Diverted", "int"),
    ("CarrierDelay", "string"),
    ("WeatherDelay", "string"),
    ("NASDelay", "string"),
    ("SecurityDelay", "string"),
    ("LateAircraftDelay", "string"),
    ("IsArrDelayed", "string"),
    ("IsDepDelayed", "string"),
)

FLIGHT_COLUMNS: tuple[str, ...] = tuple(name for name, _ in FLIGHT_LAYOUT)
FLIGHT_STRING_COLUMNS: tuple[str, ...] = tuple(n for n, t in FLIGHT_LAYOUT if t == "string")
FLIGHT_INT_COLUMNS: tuple[str, ...] = tuple(n for n, t in FLIGHT_LAYOUT if t == "int")

# Columns of a taxi trip record as extracted from the trip source.
TRIP_COLUMNS: tuple[str, ...] = (
    "trip_id",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "trip_distance",
    "fare_amount",
    "pickup_zip",
    "dropoff_zip",
)

_SPARK_TYPES = {"int": T.IntegerType(), "string": T.StringType()}


def flight_schema() -> T.StructType:
    """The declared 31-column flight schema; every column is nullable."""
    return T.StructType([T.StructField(n, _SPARK_TYPES[t], True) for n, t in FLIGHT_LAYOUT])
