"""Row-level tests used by loaders and profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from wayline.layout import FLIGHT_STRING_COLUMNS

# An optionally signed run of ASCII digits, the shape of a minutes value.
NUMERIC_TEXT = r"\A[+-]?[0-9]+\z"


def is_header_row(string_columns: tuple[str, ...] = FLIGHT_STRING_COLUMNS) -> Column:
    """True for a row that merely repeats the column names: every string
    column equals its own name exactly."""
    return reduce(
        lambda a, b: a & b,
        [F.coalesce(F.col(c) == F.lit(c), F.lit(False)) for c in string_columns],
    )


def is_numeric_text(column: Column) -> Column:
    """True for an optionally signed run of ASCII digits."""
    return column.rlike(NUMERIC_TEXT)


def whole_number(column: str) -> Column:
    """The 32-bit number that a text states with digits alone after an optional sign; NULL for any other text."""
    text = F.col(column)
    return F.when(is_numeric_text(text), text.try_cast("int"))
