"""Helpers for skewed data, where a single key may hold a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackside.llm.tasks import n_partitions
from trackside.scratch import materialize


def add_row_number_per_key(
    df: DataFrame, key: str, id_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add consecutive zero-based row numbers per ``key``, in an order determined by ``id_cols``.

    Each key is salted into as many chunks as there are shuffle partitions. Chunks are numbered
    independently, then offset by the total size of the preceding chunks. ``df`` is read twice, so
    it should be materialized.
    """
    salt = F.pmod(F.xxhash64(*id_cols), F.lit(n_partitions(df.sparkSession)))
    salted = df.withColumn("_chunk", salt)
    running_total = F.sum("count").over(Window.partitionBy(key).orderBy("_chunk"))
    sizes = salted.groupBy(key, "_chunk").count()
    offsets = sizes.select(
        key, "_chunk", (running_total - F.col("count")).alias("_shift")
    )
    local_idx = (
        F.row_number().over(Window.partitionBy(key, "_chunk").orderBy(*id_cols)) - 1
    )
    numbered = salted.join(offsets, [key, "_chunk"]).withColumn(
        output_col, F.col("_shift") + local_idx
    )
    return numbered.select(*df.columns, output_col)


def find_skewed_keys(df: DataFrame, chunk_rows: int, key: str = "bucket") -> DataFrame:
    """Return each ``key`` with over ``chunk_rows`` rows and the ``n_chunks`` to split it into."""
    chunk_counts = df.groupBy(key).agg(
        F.ceil(F.count("*") / chunk_rows).alias("n_chunks")
    )
    return materialize(chunk_counts.where("n_chunks > 1"))


def with_n_chunks(df: DataFrame, skewed_keys: DataFrame) -> DataFrame:
    """Join ``n_chunks`` from ``skewed_keys`` onto ``df``, defaulting to 1 for other keys."""
    return df.join(skewed_keys, skewed_keys.columns[0], "left").fillna({"n_chunks": 1})
