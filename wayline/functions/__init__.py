"""Column expressions: delay labelling, load stamps, dates and row tests."""

from wayline.functions.dates import flight_date, pickup_date
from wayline.functions.delay import (
    CAUSE_PRIORITY,
    FALLBACK_LABEL,
    DELAY_LABELS,
    cause_reported,
    delay_type_column,
    delay_type_is,
    with_delay_type,
    any_cause_reported,
)
from wayline.functions.rows import is_header_row, is_numeric_text
from wayline.functions.stamps import add_metadata_columns, with_load_stamp, with_source_file

__all__ = [
    "CAUSE_PRIORITY",
    "DELAY_LABELS",
    "FALLBACK_LABEL",
    "add_metadata_columns",
    "any_cause_reported",
    "cause_reported",
    "delay_type_column",
    "delay_type_is",
    "flight_date",
    "is_header_row",
    "is_numeric_text",
    "pickup_date",
    "with_delay_type",
    "with_load_stamp",
    "with_source_file",
]
