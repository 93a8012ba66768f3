"""Structured Streaming jobs over landed flight files and trips."""

from wayline.streaming.append import append_frame
from wayline.streaming.counts import start_delay_type_counts
from wayline.streaming.demand import start_trip_demand
from wayline.streaming.sinks import CheckpointMismatch, drain_new_files, start_table_stream

__all__ = [
    "CheckpointMismatch",
    "append_frame",
    "drain_new_files",
    "start_delay_type_counts",
    "start_table_stream",
    "start_trip_demand",
]
