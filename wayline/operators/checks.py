"""Validation reports.

A check returns a small DataFrame, one row per metric, with both sides'
values and ``passed``; ``raise_if_failed`` turns a failing report into an
exception so a job run fails.  Metrics are computed with ordinary
aggregates on each side and joined on the metric name (an equi-join of a
handful of rows), so the expensive part - the aggregates - runs
distributed and only the report reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class CheckFailed(AssertionError):
    """A validation report has at least one failing row."""


def unfold_metrics(one_row: DataFrame, metrics: list[str], key: str, value: str, cast: str = "bigint") -> DataFrame:
    """One-row frame of metric columns -> rows of (key, value)."""
    entries = F.array(
        *[F.struct(F.lit(m).alias(key), F.col(m).cast(cast).alias(value)) for m in metrics]
    )
    return one_row.select(F.inline(entries))


def compare_metrics(
    left: DataFrame,
    right: DataFrame,
    metrics: list[str],
    key: str = "metric",
    left_name: str = "left_value",
    right_name: str = "right_value",
    cast: str = "bigint",
    passed: Column | None = None,
) -> DataFrame:
    """Join two one-row metric frames into rows of (key, left, right,
    passed); by default ``passed`` is NULL-safe equality."""
    lrows = unfold_metrics(left, metrics, key, left_name, cast)
    rrows = unfold_metrics(right, metrics, key, right_name, cast)
    joined = lrows.join(rrows, key, "inner")
    holds = passed if passed is not None else F.col(left_name).eqNullSafe(F.col(right_name))
    return joined.select(key, left_name, right_name, F.coalesce(holds, F.lit(False)).alias("passed"))


def raise_if_failed(report: DataFrame, what: str, passed: str = "passed", sample: int = 20) -> DataFrame:
    """Return ``report``, or raise ``CheckFailed`` when a row of it did not pass.

    The report has one row per metric. It is computed once: its rows are
    fetched, looked at and returned as they are."""
    rows = report.collect()
    failing = [r for r in rows if not r[passed]]
    if failing:
        shown = "; ".join(str(r.asDict()) for r in failing[:sample])
        raise CheckFailed(f"{what} failed: {shown}")
    return report.sparkSession.createDataFrame(rows, report.schema)


def relative_close(a: Column, b: Column, tolerance: float) -> Column:
    """Both NULL, or |a - b| <= tolerance * max(|a|, |b|)."""
    both_null = a.isNull() & b.isNull()
    close = F.abs(a - b) <= F.lit(tolerance) * F.greatest(F.abs(a), F.abs(b))
    return both_null | F.coalesce(close, F.lit(False))


# Comparison operators an expectation may use.
EXPECTATION_OPERATORS: tuple[str, ...] = ("=", "<", "<=", ">", ">=")


def check_expectations(expectations: DataFrame, metrics: DataFrame) -> DataFrame:
    """Compare measured metrics (table_name, metric, actual) with
    expectations (expectation_id, table_name, metric, op, bound, ...).

    One row per expectation; ``actual`` is NULL for an unknown table or
    metric, and then ``passed`` is false, as it is for an unknown operator."""
    joined = expectations.join(metrics, ["table_name", "metric"], "left")
    actual, bound, op = F.col("actual"), F.col("bound"), F.col("op")
    holds = (
        F.when(op == "=", actual == bound)
        .when(op == "<", actual < bound)
        .when(op == "<=", actual <= bound)
        .when(op == ">", actual > bound)
        .when(op == ">=", actual >= bound)
    )
    return joined.select(
        F.col("expectation_id").cast("int").alias("expectation_id"),
        "table_name",
        "metric",
        actual.cast("double").alias("actual"),
        F.coalesce(holds, F.lit(False)).alias("passed"),
    )
