"""Store full messages in one typed table per template and report which fields are populated."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from trackside.functions.documents import parse_json_object
from trackside.operators.keyed import filter_without_pushdown
from trackside.rail.messages import deduplicate_messages
from trackside.scratch import cached
from trackside.sources.archive import DailyArchive
from trackside.sources.layout import TableSpec
from trackside.sources.templates import (
    CASE_SENSITIVE,
    case_sensitive_session,
    iter_leaf_fields,
)
from trackside.sources.workspace import Workspace
from trackside.streaming.job import StreamJob, foreach_batch_writer

FIELD_USAGE = TableSpec(
    "template_field_use",
    "template_name string, path string, n_values bigint, n_messages bigint",
)

_KEY = ("message_id", "ingest_ts")
_Counter = Callable[[Column], Column]


def _parse_messages(messages: DataFrame, schema: StructType) -> DataFrame:
    """Parse payloads into a ``message`` struct using ``schema``, keeping only JSON objects."""
    parsed_df = messages.select(
        *_KEY, parse_json_object(F.col("payload"), schema).alias("message")
    )
    field_cols = [F.col("message")[name].alias(name) for name in schema.names]
    # Parquet cannot store a struct without fields.
    message_cols = [F.struct(*field_cols).alias("message")] if field_cols else []
    return filter_without_pushdown(parsed_df, "message IS NOT NULL").select(
        *_KEY, *message_cols
    )


def typed_table(
    spark: SparkSession, out: Workspace, name: str, schema: StructType
) -> DailyArchive:
    """Return the typed message table for the template called ``name``."""
    table_schema = StructType.fromDDL("message_id bigint, ingest_ts timestamp")
    table_schema = (
        table_schema.add("message", schema) if schema.fields else table_schema
    )
    path = out.path(f"typed_messages/template-{quote(name, safe='')}")
    return DailyArchive(spark, path, table_schema.toDDL(), _KEY)


def _build_leaf_counters(data_type: DataType) -> list[_Counter]:
    """Return a non-null value counter for each leaf field, in ``iter_leaf_fields`` order."""

    def count_in_field(name: str, counter: _Counter, col: Column) -> Column:
        return counter(col[name])

    def count_in_array(counter: _Counter, col: Column) -> Column:
        return F.coalesce(
            F.reduce(col, F.lit(0), lambda acc, x: acc + counter(x)), F.lit(0)
        )

    if isinstance(data_type, StructType):
        return [
            partial(count_in_field, f.name, c)
            for f in data_type
            for c in _build_leaf_counters(f.dataType)
        ]
    if isinstance(data_type, ArrayType):
        return [
            partial(count_in_array, counter)
            for counter in _build_leaf_counters(data_type.elementType)
        ]
    return [lambda col: col.isNotNull().cast("int")]


def _count_field_usage(
    typed_df: DataFrame, template_name: str, schema: StructType
) -> DataFrame:
    count_cols = [
        counter(F.col("message")).alias(f"n{i}")
        for i, counter in enumerate(_build_leaf_counters(schema))
    ]
    agg_exprs = [
        F.struct(
            F.lit(path).alias("path"),
            F.expr(f"zeroifnull(sum(n{i})) AS n_values"),
            F.expr(f"count_if(n{i} > 0) AS n_messages"),
        )
        for i, (path, _) in enumerate(iter_leaf_fields(schema))
    ]
    totals_df = typed_df.select(*count_cols).agg(F.array(*agg_exprs).alias("totals"))
    return totals_df.select(
        F.lit(template_name).alias("template_name"), F.inline("totals")
    )


def store_typed_messages(
    messages: DataFrame, out: Workspace, schemas: Mapping[str, StructType]
) -> StreamJob:
    """Store each valid message once per schema, even if it arrives late or is duplicated.

    Reading the job publishes and returns a field usage report: for each template and leaf path,
    the number of non-null values and the number of messages with at least one.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(deduplicate_messages(batch_df)) as deduped_df:
            for name, schema in schemas.items():
                typed_table(batch_df.sparkSession, out, name, schema).add(
                    _parse_messages(deduped_df, schema)
                )

    def publish_field_usage() -> DataFrame:
        spark = case_sensitive_session(out.spark)
        usage_df = spark.createDataFrame([], FIELD_USAGE.columns)
        for name, schema in schemas.items():
            if schema.fields:
                typed_df = typed_table(spark, out, name, schema).read()
                usage_df = usage_df.union(_count_field_usage(typed_df, name, schema))
        return out.table(FIELD_USAGE).publish(usage_df)

    writer = foreach_batch_writer(messages, process_batch)
    return StreamJob(
        "typed_messages", out, writer, publish_field_usage, settings=CASE_SENSITIVE
    )
