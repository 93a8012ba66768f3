"""The delay-cause classifier.

A flight's ``delay_type`` is the name of the first reported cause in
priority order; a cause is reported when its field is present and not the
text ``NA`` (so ``0``, ``YES``, ``na`` and `` NA`` all count, whatever the
minutes).  Otherwise a flight flagged late (either flag exactly ``YES``) is
``UncategorizedDelay``; any other flight gets NULL.  ``CarrierDelay`` is
never a label.  The rule is one native CASE expression, so it runs inside
whole-stage codegen for batch and streaming frames alike.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Delay causes that can label a flight, highest priority first.
CAUSE_PRIORITY: tuple[str, ...] = ("WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay")
# The text that marks a cause as not reported.
NOT_REPORTED = "NA"
# Label for a late flight with no reported cause, and the flag columns and value that mean "late".
FALLBACK_LABEL = "UncategorizedDelay"
LATE_FLAGS: tuple[str, ...] = ("IsArrDelayed", "IsDepDelayed")
LATE_VALUE = "YES"

# Every non-NULL label the classifier can produce.
DELAY_LABELS: tuple[str, ...] = CAUSE_PRIORITY + (FALLBACK_LABEL,)


def cause_reported(column: str) -> Column:
    """True when the cause column holds anything but NULL or exactly ``NA``."""
    c = F.col(column)
    return c.isNotNull() & (c != F.lit(NOT_REPORTED))


def any_cause_reported(causes: tuple[str, ...] = CAUSE_PRIORITY) -> Column:
    """True when any of ``causes`` is reported."""
    return reduce(lambda a, b: a | b, [cause_reported(c) for c in causes])


def delay_type_column(
    causes: tuple[str, ...] = CAUSE_PRIORITY,
    flags: tuple[str, ...] = LATE_FLAGS,
    fallback: str = FALLBACK_LABEL,
) -> Column:
    """The ``delay_type`` expression built from an ordered list of rules."""
    label = F.when(cause_reported(causes[0]), F.lit(causes[0]))
    for cause in causes[1:]:
        label = label.when(cause_reported(cause), F.lit(cause))
    flagged_late = reduce(lambda a, b: a | b, [F.col(f) == F.lit(LATE_VALUE) for f in flags])
    return label.when(flagged_late, F.lit(fallback))


def with_delay_type(df: DataFrame, name: str = "delay_type") -> DataFrame:
    """Append the delay label to every row (batch or streaming)."""
    return df.withColumn(name, delay_type_column())


def delay_type_is(
    label: str,
    causes: tuple[str, ...] = CAUSE_PRIORITY,
    flags: tuple[str, ...] = LATE_FLAGS,
    fallback: str = FALLBACK_LABEL,
) -> Column:
    """``delay_type = label`` restated on the raw columns.

    A cause label holds when that cause is reported and no earlier one is;
    the fallback holds when no cause is reported and a flag is exactly
    ``YES``.  Written this way the predicate reaches the file scan (and
    skips evaluating the CASE for rows that cannot match); it never holds
    for NULL or an unknown label."""
    not_reported = [~cause_reported(c) for c in causes]
    if label in causes:
        i = causes.index(label)
        return reduce(lambda a, b: a & b, not_reported[:i] + [cause_reported(label)])
    if label == fallback:
        flagged_late = reduce(lambda a, b: a | b, [F.col(f) == F.lit(LATE_VALUE) for f in flags])
        return reduce(lambda a, b: a & b, not_reported + [F.coalesce(flagged_late, F.lit(False))])
    return F.lit(False)
