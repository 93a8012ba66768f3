"""Compare metrics of produced tables with stored expectations.

Expectations are rows (expectation_id, table_name, metric, op, bound,
note).  Each target table is measured with one aggregate pass; the
measured metrics and the expectations are joined on (table_name, metric).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.operators.checks import check_expectations, raise_if_failed, unfold_metrics


def table_metrics(table_name: str, df: DataFrame) -> DataFrame:
    """Rows (table_name, metric, actual) for the metrics the table supports:
    rows; dt_count (distinct non-NULL pickup_date); deptime_count and
    null_deptime_count; null_fare_count."""
    columns = {c.lower() for c in df.columns}
    metrics = {"rows": F.count(F.lit(1))}
    if "pickup_date" in columns:
        metrics["dt_count"] = F.count_distinct("pickup_date")
    if "deptime" in columns:
        metrics["deptime_count"] = F.count_distinct("DepTime")
        metrics["null_deptime_count"] = F.count_if(F.col("DepTime").isNull())
    if "fare_amount" in columns:
        metrics["null_fare_count"] = F.count_if(F.col("fare_amount").isNull())
    names = list(metrics)
    measured = df.agg(*[expr.alias(name) for name, expr in metrics.items()])
    return unfold_metrics(measured, names, "metric", "actual", cast="double").select(
        F.lit(table_name).alias("table_name"), "metric", "actual"
    )


def expected_metric_check(expectations: DataFrame, targets: dict[str, DataFrame], fail: bool = True) -> DataFrame:
    """One row per expectation with the measured value and whether it holds;
    raises when one fails unless ``fail`` is False."""
    measured = None
    for name, df in targets.items():
        rows = table_metrics(name, df)
        measured = rows if measured is None else measured.unionByName(rows)
    report = check_expectations(expectations, measured)
    return raise_if_failed(report, "expected metrics", sample=50) if fail else report
