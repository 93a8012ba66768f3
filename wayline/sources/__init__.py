"""Readers: flight CSV folders (batch and stream), tables, and SQL text."""

from wayline.sources.flight_csv import (
    flight_file_stream,
    inferred_flight_layout,
    read_flight_csv,
    read_flight_csv_with_header,
)
from wayline.sources.sql_text import load_sql, run_sql_file, run_sql_over_frames
from wayline.sources.tables import read_source_table, stream_source_table

__all__ = [
    "flight_file_stream",
    "inferred_flight_layout",
    "load_sql",
    "read_flight_csv",
    "read_flight_csv_with_header",
    "read_source_table",
    "run_sql_file",
    "run_sql_over_frames",
    "stream_source_table",
]
