"""Row caps.

``any_rows`` keeps any n rows, ``smallest_rows`` the n rows that sort first,
which makes a cap repeatable. A plain top-n sends up to n rows from every task to
one merging task; here an approximate quantile first bounds the sort key, so the
merge sees little more than n rows in all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The approximate quantile is off by at most one row in so many.
_ACCURACY = 100_000


def any_rows(df: DataFrame, n: int) -> DataFrame:
    """Any ``n`` rows (all if fewer); which rows is unspecified."""
    return df.limit(n)


def smallest_rows(df: DataFrame, n: int, order_by: list[str]) -> DataFrame:
    """The ``n`` rows that sort first by ``order_by`` (NULLs last), repeats
    counted separately; all rows if there are fewer.

    The first column of ``order_by`` must be numeric. Its quantile is taken and
    compared as a double, which keeps the order of large integers."""
    key = F.col(order_by[0]).cast("double")
    known = df.agg(F.count(order_by[0])).first()[0]
    share = min(1.0, (n + 1) / max(known, 1) + 2 / _ACCURACY)
    bound = df.agg(F.percentile_approx(key, share, _ACCURACY)).first()[0]
    below = key <= F.lit(bound)
    if known < n:
        below = F.coalesce(below, F.lit(True))
    return df.where(below).orderBy(*[F.col(c).asc_nulls_last() for c in order_by]).limit(n)
