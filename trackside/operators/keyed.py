"""Rank, deduplicate and join rows by key."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies the rank limit in every task before the shuffle (for ``n`` up to 1000), so each
    task shuffles at most ``n`` rows per key, regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(f"{rank_col} <= {n:d}")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, with the same map-side limit as ``top_n_per_key``."""
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def first_per_key_with_ties(
    df: DataFrame, keys: Sequence[str], *order_by: Column
) -> DataFrame:
    """Return all rows tied for rank 1 per key, with a map-side limit before the shuffle."""
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).where("_rank = 1").drop("_rank")


def max_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, with the maximum of every non-key column."""
    max_aggs = [F.max(name).alias(name) for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*max_aggs)


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch, ahead of a streaming ``dropDuplicates``.

    Unlike its batch form, that operator has no map-side aggregation, so all duplicates of a row
    would be shuffled to one task. The helper is nested so that it is serialized with the task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def repartition_for_dedup(df: DataFrame, key: str) -> DataFrame:
    """Repartition wide rows by a ``key`` that duplicates share, so later dedup needs no shuffle.

    On their own, ``distinct`` and ``first_per_key`` buffer a task's entire input before shuffling,
    and a scan cannot be split below row-group size. This buffers one Arrow batch at a time.
    """
    return deduplicate_within_batches(df).repartition(key)


def null_safe_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Add the non-key columns of ``lookup_df`` to ``df`` with a null-safe join on ``keys``.

    A null-safe join shuffles both sides, even when ``lookup_df`` was just grouped by the same
    keys. Adaptive query execution needs that plan shape to split a skewed key across tasks, so
    also use this instead of a window to attach a group's aggregates to its rows.
    """
    key_aliases = {key: f"_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def compare_versions(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``new_df`` with a ``change_type`` and the previous values in an ``old`` struct."""
    values = f"struct({', '.join(name for name in new_df.columns if name not in keys)})"
    change_type = f"""CASE
        WHEN old IS NULL THEN 'inserted' WHEN old = {values} THEN 'unchanged' ELSE 'updated' END"""
    joined = null_safe_lookup(
        new_df, old_df.selectExpr(*keys, f"{values} AS old"), keys, "left"
    )
    return joined.withColumn("change_type", F.expr(change_type))


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter on columns that are expensive to parse, without parsing them twice.

    The optimizer pushes an ordinary filter below the projection, duplicating the parsing
    expressions. A generator that emits zero or one element is not pushed down.
    """
    filter_generator = F.expr(f"explode(IF({condition}, array(1), NULL))")
    return df.withColumn("_kept", filter_generator).drop("_kept")
