"""Running aggregates over ordered groups, including groups too large for a single task.

A window function sends every row of a key to the same task. ``build_ordered_groups`` first checks
for skew. If found, it range-partitions the rows into even chunks, runs the window within each
chunk, and carries one value across each chunk boundary. The result is the same either way.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trackside.operators.keyed import null_safe_lookup
from trackside.scratch import materialize
from trackside.session import n_shuffle_partitions

# A partition is skewed if its row count exceeds both TASK_ROWS and SKEW_FACTOR times the mean.
TASK_ROWS = 200_000
SKEW_FACTOR = 2


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a group's preceding rows that can be merged from per-chunk results."""

    value: Column
    running: Callable[[Column], Column]
    of_chunk: Callable[[Column], Column]
    continued: Callable[[Column, Column], Column]


def last_non_null(value: Column) -> RunningAggregate:
    """Return an aggregate for the last non-null value in the preceding rows."""
    return RunningAggregate(
        value,
        running=lambda v: F.last(v, ignorenulls=True),
        of_chunk=lambda v: F.max_by(v, F.when(v.isNotNull(), F.col("_row"))),
        continued=lambda carry, local: F.coalesce(local, carry),
    )


def previous_row(*columns: str) -> RunningAggregate:
    """Return an aggregate for the previous row's ``columns`` as a struct; null in the first row."""
    return last_non_null(F.struct(*columns))


def max_before(value: Column) -> RunningAggregate:
    """Return an aggregate for the maximum over the preceding rows."""
    return RunningAggregate(value, running=F.max, of_chunk=F.max, continued=F.greatest)


def sum_before(value: Column) -> RunningAggregate:
    """Return an aggregate for the sum over the preceding rows; 0 in the first row."""
    return RunningAggregate(
        value,
        running=F.sum,
        of_chunk=F.sum,
        continued=lambda carry, local: F.zeroifnull(carry) + F.zeroifnull(local),
    )


def _preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by key in a fixed order. Successive ``look_back`` calls share one sort."""

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[Column | str]
    is_split: bool

    @property
    def rows(self) -> DataFrame:
        """The rows, with the columns added so far."""
        return self._rows.drop("_chunk", "_row")

    def where(self, condition: str) -> OrderedGroups:
        """Filter the rows; subsequent ``look_back`` calls see only those that match."""
        return replace(self, _rows=self._rows.where(condition))

    def look_back(self, **aggs: RunningAggregate) -> OrderedGroups:
        """Add one column per aggregate, computed over the strictly preceding rows in the group."""
        df, keys = self._rows, self._keys
        if self.is_split:
            keys = ["_chunk", *keys]
            # Safe to broadcast: at most one row per shuffle partition.
            df = null_safe_lookup(df, F.broadcast(self._carried(aggs)), keys, "left")
        window = _preceding_rows_window(keys, self._order)
        agg_cols = {
            name: agg.continued(
                F.col(f"_carried_{name}") if self.is_split else F.lit(None),
                agg.running(agg.value).over(window),
            )
            for name, agg in aggs.items()
        }
        return replace(
            self, _rows=df.withColumns(agg_cols).drop(*(f"_carried_{n}" for n in aggs))
        )

    def _carried(self, aggs: dict[str, RunningAggregate]) -> DataFrame:
        """Aggregate each group over its earlier chunks. At most one group spans each boundary."""
        partial_aggs = self._rows.groupBy("_chunk", *self._keys).agg(
            *(agg.of_chunk(agg.value).alias(name) for name, agg in aggs.items())
        )
        window = _preceding_rows_window(self._keys, ["_chunk"])
        carry_df = partial_aggs.select(
            "_chunk",
            *self._keys,
            F.count("_chunk").over(window).alias("_n_earlier"),
            *(
                agg.running(F.col(n)).over(window).alias(f"_carried_{n}")
                for n, agg in aggs.items()
            ),
        )
        return carry_df.where("_n_earlier > 0").drop("_n_earlier")


def _is_skewed(df: DataFrame, keys: Sequence[str]) -> bool:
    n_partitions = n_shuffle_partitions(df.sparkSession)
    partition_id = F.pmod(F.hash(*keys), F.lit(n_partitions))
    # Safe to collect: one count per shuffle partition.
    row_counts = [count for _, count in df.groupBy(partition_id).count().collect()]
    return max(row_counts, default=0) > max(
        TASK_ROWS, SKEW_FACTOR * sum(row_counts) / n_partitions
    )


def build_ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sized_by: DataFrame | None = None,
) -> OrderedGroups:
    """Group ``df`` by ``keys`` and sort by ``order_by``, in which only duplicate rows may tie.

    The skew check runs a small job over the key columns. If ``df`` was aggregated from a
    materialized table with the same keys, pass that table as ``sized_by``: it is cheaper to scan,
    and ``df`` is checked only if that table is skewed. Without keys, all rows form one group,
    which is always split into chunks.
    """
    tables_to_check = [df] if sized_by is None else [sized_by, df]
    if keys and not all(_is_skewed(table, keys) for table in tables_to_check):
        return OrderedGroups(df, keys, order_by, is_split=False)
    # Use the input partition ID as a tiebreaker, so that duplicates are also spread across chunks.
    chunked = (
        df.withColumn("_chunk", F.spark_partition_id())
        .repartitionByRange(*keys, *order_by, "_chunk")
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {"_chunk": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    # Chunk boundaries are nondeterministic, so materialize before anything depends on them.
    return OrderedGroups(materialize(chunked), keys, ["_row"], is_split=True)
