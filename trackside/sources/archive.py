"""Append-only archives, partitioned by ingest date, with idempotent writes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.files import HadoopPath
from trackside.functions.times import to_utc_date
from trackside.scratch import cached


def _ingest_day() -> Column:
    return to_utc_date(F.unix_seconds("ingest_ts"))


@dataclass(frozen=True)
class DailyArchive:
    """Parquet files under ``path/ingest_day=...``. Rows with the same ``key`` are duplicates.

    The data files themselves record what has been loaded, so there is no separate state to grow or
    lose, and an interrupted load is completed by rerunning it.
    """

    spark: SparkSession
    path: str
    columns: str
    key: Sequence[str]

    def read(self) -> DataFrame:
        """Read all archived rows, including the ``ingest_day`` partition column."""
        HadoopPath(self.spark, self.path).create()
        return self._load([self.path])

    def read_days_of(self, df: DataFrame) -> DataFrame:
        """Read only the partitions for the ingest dates present in ``df``."""
        days = df.select(F.collect_set(_ingest_day())).first()[0]
        root = HadoopPath(self.spark, self.path)
        subdirs = (f"ingest_day={day}" for day in days)
        return self._load(
            [f"{self.path}/{subdir}" for subdir in subdirs if root.has(subdir)]
        )

    def add(self, df: DataFrame) -> None:
        """Append the rows that are not yet archived. ``df`` must already be deduplicated.

        Only the key columns of the matching partitions are read.
        """
        df = df.withColumn("ingest_day", _ingest_day())
        if not HadoopPath(self.spark, self.path).find("ingest_day=*"):
            self._append(df)
            return
        with cached(df):
            self._append(df.join(self.read_days_of(df), list(self.key), "left_anti"))

    def _load(self, paths: list[str]) -> DataFrame:
        schema = f"{self.columns}, ingest_day date"
        return self.spark.read.load(paths, "parquet", schema, basePath=self.path)

    def _append(self, df: DataFrame) -> None:
        df.write.mode("append").partitionBy("ingest_day").parquet(self.path)
