"""Exact quantiles of integer seconds, without shuffling all of a group's rows to one task.

Rows are pre-aggregated into counts per group and value. A task then sorts only a group's distinct
values, whose number depends on the value range rather than the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F


def histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> GroupedData:
    """Build histogram bins grouped by ``keys``, ready for ``agg`` with the functions below.

    Each bin has ``value_col``, its row count as ``n_rows``, and any ``extra_aggs``.
    """
    bins = df.groupBy(*keys, value_col).agg(F.count("*").alias("n_rows"), *extra_aggs)
    running_window = Window.partitionBy(*keys).orderBy(value_col)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_non_null = count_where(f"{value_col} IS NOT NULL")
    rank_cols = {
        "_last_place": n_non_null.over(running_window),
        "_n_places": n_non_null.over(full_window),
    }
    return bins.withColumns(rank_cols).groupBy(*keys)


def quantile(value_col: str, percent: int) -> Column:
    """Return the value at ascending rank ceil(n * percent / 100) among the n non-null values."""
    return F.expr(
        f"min({value_col}) FILTER (WHERE 100 * _last_place >= {percent:d} * _n_places)"
    )


def mean(value_col: str) -> Column:
    """Return the mean of the bin values, weighted by row count."""
    return F.try_divide(
        F.expr(f"sum(double({value_col}) * n_rows)"), F.max("_n_places")
    )


def count_where(condition: str = "true") -> Column:
    """Return the total row count of the bins that match ``condition``."""
    return F.expr(f"sum(IF({condition}, n_rows, 0))")
