"""Streaming jobs that build the hourly wait table from messages.

The jobs differ in how they handle late messages and what they write:

====================  ===============  ===================================
``snapshots``         all included     full table on every trigger
``counting_upserts``  all included     changed rows, upserted by key
``upserts``           dropped if late  changed rows, upserted by key
``revisions``         dropped if late  changed rows, appended per batch
``closed_hours``      dropped if late  each window once, when finalized
====================  ===============  ===================================

A message is late if its hourly window ended at least ``lateness_s`` before the latest send time of
any visit in an earlier batch. Only jobs that drop late messages can evict state for past windows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trackside.rail.messages import MESSAGE_SCHEMA, parse_visits
from trackside.rail.waits import BY_DAY, BY_HOUR, WAITS, hourly_waits
from trackside.sources.layout import Partition
from trackside.sources.tables import PublishedTable
from trackside.sources.workspace import Workspace
from trackside.streaming.job import (
    BY_BATCH,
    SKIP_NO_DATA_BATCHES,
    StreamJob,
    apply_watermark,
    append_batch,
    append_job,
    foreach_batch_writer,
    snapshot_job,
)

WAIT_INTERVAL_S = 120
WATERMARK_DELAY_S = 10

CSV_WAITS = WAITS.but(name="hourly_wait_text", format="csv")
WATERMARKED_WAITS = WAITS.but(name="timely_hourly_wait")
WAITS_WITH_COUNTS = WAITS.but(
    name="counted_hourly_wait", columns=f"{WAITS.columns}, n_sightings bigint"
)
WAIT_REVISIONS = WAITS.but(
    name="hourly_wait_revisions",
    columns=f"batch_no int, {WAITS.columns}",
    partition=BY_BATCH,
)

# To support chained stateful operators, Spark filters late rows using the previous batch's
# watermark. These queries have a single stateful operator, so they use the current watermark.
_SINGLE_STATEFUL_OPERATOR_CONF = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false"
}


def _compute_watermarked_waits(
    messages: DataFrame, schema: StructType, lateness_s: int | None, *extra_aggs: Column
) -> DataFrame:
    return hourly_waits(
        apply_watermark(parse_visits(messages, schema), lateness_s), *extra_aggs
    )


def _build_update_job(
    waits: DataFrame,
    out: Workspace,
    table: PublishedTable,
    write_batch: Callable[[DataFrame, int], object],
) -> StreamJob:
    """Build an update-mode job that passes each batch's updated wait rows to ``write_batch``."""
    writer = foreach_batch_writer(waits, write_batch, "update")
    settings = {**_SINGLE_STATEFUL_OPERATOR_CONF, **SKIP_NO_DATA_BATCHES}
    return StreamJob(
        table.spec.name, out, writer, table.read, WAIT_INTERVAL_S, settings
    )


def snapshots(
    messages: DataFrame, out: Workspace, schema: StructType = MESSAGE_SCHEMA
) -> StreamJob:
    """Republish the full wait table as quoted CSV."""
    waits = hourly_waits(parse_visits(messages, schema))
    return snapshot_job(waits, out.table(CSV_WAITS), out, interval_s=WAIT_INTERVAL_S)


def counting_upserts(
    messages: DataFrame,
    out: Workspace,
    partition: Partition = BY_HOUR,
    lateness_s: int | None = None,
    schema: StructType = MESSAGE_SCHEMA,
) -> StreamJob:
    """Upsert wait rows with their observation counts, without double counting after a crash.

    Counts are kept in checkpointed state and written as totals rather than increments, so batch
    retries are idempotent. Without ``lateness_s``, windows are never finalized.
    """
    table = out.table(WAITS_WITH_COUNTS.but(partition=partition))
    waits = _compute_watermarked_waits(
        messages, schema, lateness_s, F.count("*").alias("n_sightings")
    )
    return _build_update_job(
        waits, out, table, lambda batch_df, _: table.merge(batch_df)
    )


def upserts(
    messages: DataFrame,
    out: Workspace,
    partition: Partition = BY_HOUR,
    lateness_s: int = WATERMARK_DELAY_S,
    schema: StructType = MESSAGE_SCHEMA,
) -> StreamJob:
    """Upsert new and changed wait rows into a warehouse table."""
    table = out.table(WATERMARKED_WAITS.but(partition=partition))
    waits = _compute_watermarked_waits(messages, schema, lateness_s)
    return _build_update_job(
        waits, out, table, lambda batch_df, _: table.merge(batch_df)
    )


def revisions(
    messages: DataFrame,
    out: Workspace,
    lateness_s: int = WATERMARK_DELAY_S,
    schema: StructType = MESSAGE_SCHEMA,
) -> StreamJob:
    """Append each batch's updated wait rows, partitioned by ``batch_no``."""
    table = out.table(WAIT_REVISIONS)
    waits = _compute_watermarked_waits(messages, schema, lateness_s)
    return _build_update_job(waits, out, table, partial(append_batch, table))


def closed_hours(
    messages: DataFrame,
    out: Workspace,
    lateness_s: int = WATERMARK_DELAY_S,
    schema: StructType = MESSAGE_SCHEMA,
) -> StreamJob:
    """Append each hour's wait rows once, as soon as the watermark passes the end of the window."""
    return append_job(
        "closed_hourly_wait",
        _compute_watermarked_waits(messages, schema, lateness_s),
        out,
        BY_DAY,
        interval_s=WAIT_INTERVAL_S,
        settings=_SINGLE_STATEFUL_OPERATOR_CONF,
    )
