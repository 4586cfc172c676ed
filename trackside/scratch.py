"""Intermediate results stored in the cluster's shared directory so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from trackside.files import HadoopPath

# Scratch directories created within this thread's innermost `releasing_copies` block.
_scratch_folders: ContextVar[list[HadoopPath]] = ContextVar("copies")


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="trackside-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark).rstrip('/')}/trackside/{uuid.uuid4().hex}"


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back to truncate the lineage.

    Unlike an RDD checkpoint, a Parquet copy gives the planner accurate size statistics, so later
    joins broadcast it exactly when it is small enough.
    """
    scratch_dir = HadoopPath(rows.sparkSession, new_scratch_path(rows.sparkSession))
    _scratch_folders.get([]).append(scratch_dir)
    return _write_and_read(rows, scratch_dir.path)


@contextmanager
def releasing_copies() -> Iterator[None]:
    """On exit, delete the data materialized within the block. It must not be used afterwards."""
    scratch_dirs: list[HadoopPath] = []
    token = _scratch_folders.set(scratch_dirs)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove("")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the block. Lineage is kept, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class LoopState:
    """State of an iterative job. Each iteration is materialized and the previous one deleted."""

    def __init__(self, rows: DataFrame) -> None:
        self.rows = rows
        self._folder = HadoopPath(
            rows.sparkSession, new_scratch_path(rows.sparkSession)
        )
        self._n_steps = 0

    def advance(self, rows: DataFrame, metric: Column) -> float | None:
        """Save ``rows`` as the new state and return the aggregate ``metric`` observed on write."""
        observation = Observation()
        observed_df = rows.observe(observation, metric.alias("measure"))
        self.rows = _write_and_read(
            observed_df, f"{self._folder.path}/step{self._n_steps + 1}"
        )
        if self._n_steps:
            self._folder.remove(f"step{self._n_steps}")
        self._n_steps += 1
        return observation.get["measure"]
