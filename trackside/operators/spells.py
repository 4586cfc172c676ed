"""Merge intervals into spells (sessions), using a pre-aggregation bounded by the time range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_intervals_by_slot(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    *extra_aggs: Column,
    gap: int,
) -> DataFrame:
    """For each key and ``slot``, compute its spell's start and the latest end of earlier slots.

    An interval extends a spell if it starts no more than ``gap`` after the spell's current end.
    ``df`` must have a ``slot`` column that increases with ``start_col`` and is granular enough for
    all intervals in a slot to share a spell. The window then runs over slots rather than intervals.

    Output columns: the keys, ``slot``, ``slot_start``, ``slot_end``, ``previous_end``,
    ``spell_start``, and any ``extra_aggs``, computed per slot.
    """
    slots = df.groupBy(*keys, "slot").agg(
        F.min(start_col).alias("slot_start"),
        F.max(end_col).alias("slot_end"),
        *extra_aggs,
    )
    slot_window = Window.partitionBy(*keys).orderBy("slot")
    previous_end = F.max("slot_end").over(
        slot_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_spell_start = F.expr(
        f"IF(slot_start - previous_end <= {gap:d}, NULL, slot_start)"
    )
    return slots.withColumn("previous_end", previous_end).withColumn(
        "spell_start", F.max(new_spell_start).over(slot_window)
    )
