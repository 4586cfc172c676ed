"""Helpers for running vectorized code in Spark tasks on batches of bounded size."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trackside.files import HadoopPath
from trackside.llm import ragged
from trackside.scratch import new_scratch_path

Columns = Sequence[pa.Array | np.ndarray | list]

# Bytes of text a task processes at once. Temporary arrays take tens of times as much memory.
CHUNK_BYTES = 1 << 20

_ARCHIVE_NAME = "trackside-tasks.zip"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_prepare_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors once, and cap the Arrow batch size for long texts.

    A batch size already configured on the session is left unchanged.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "8m")
    with _prepare_lock:
        if any(name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles):
            return
        package_dir = Path(__file__).parents[1]
        buffer = io.BytesIO()
        # A package imported from an archive was already distributed with --py-files.
        if not package_dir.is_dir():
            return
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        scratch_dir = HadoopPath(spark, new_scratch_path(spark))
        scratch_dir.write(_ARCHIVE_NAME, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{scratch_dir.path}/{_ARCHIVE_NAME}")


def release_memory() -> None:
    """Release unused Arrow memory. Reused workers would otherwise stay at their peak usage."""
    pa.default_memory_pool().release_unused()


def n_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).alias("text")
    )


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns), schema=schema)


def _value_lengths(column: pa.Array) -> np.ndarray:
    length_func = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return length_func(column).fill_null(0).to_numpy()


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    size_col: str = "text",
    budget: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of consecutive rows.

    ``func`` returns columns matching ``schema``, with any number of rows. A chunk holds up to
    ``budget`` bytes or elements of ``size_col``, or a single row that exceeds the budget.
    """
    prepare_workers(df.sparkSession)
    arrow_schema = _ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in ragged.iter_batch_slices(
                _value_lengths(batch[size_col]), budget
            ):
                yield _to_record_batch(func(batch[chunk_slice]), arrow_schema)
            release_memory()

    return df.mapInArrow(process_partition, schema)


def replace_column(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], Columns],
    schema: str,
    budget: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace ``column`` with the columns ``func`` computes from it, described by ``schema``."""

    def process_chunk(chunk: pa.RecordBatch) -> Columns:
        return *chunk.drop_columns(column).columns, *func(chunk[column])

    passthrough_ddl = "".join(
        f"`{name}` {dtype}, " for name, dtype in df.dtypes if name != column
    )
    return map_chunks(df, process_chunk, passthrough_ddl + schema, column, budget)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that group sizes are bounded.

    The partition count is fixed because AQE would coalesce partitions by size, not compute cost.
    """
    prepare_workers(df.sparkSession)
    arrow_schema = _ddl_to_arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(
            _to_record_batch(func(pa.concat_batches(group.to_batches())), arrow_schema)
        )

    repartitioned = df.repartition(n_partitions(df.sparkSession), *keys)
    return repartitioned.groupBy(*keys).applyInArrow(process_group, schema)
