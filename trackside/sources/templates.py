"""Message schemas inferred from sample documents."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    StringType,
    StructField,
    StructType,
)

from trackside.functions.documents import is_json_object
from trackside.scratch import new_scratch_path

# JSON keys are case-sensitive.
CASE_SENSITIVE = {"spark.sql.caseSensitive": "true"}

# Matches an empty string value: two quotes, the first unescaped, that are not an object key.
_EMPTY_TEXT = r'(?<!\\)""(?!\s*:)'


def case_sensitive_session(spark: SparkSession) -> SparkSession:
    """Create a separate session that allows column names differing only by case."""
    session = spark.newSession()
    for key, value in CASE_SENSITIVE.items():
        session.conf.set(key, value)
    return session


def _normalize_json(document: Column) -> Column:
    """Normalize a JSON object for schema inference, preserving types; null for other input.

    Inference treats very long integers as doubles and empty strings as null, and fails on
    duplicate keys, so only the last occurrence is kept. The helper is nested so that it is
    serialized with the UDF.
    """

    def parse_integer(digits: str) -> int:
        return int(digits) if len(digits) <= 20 else 2**63

    @F.udf("string", useArrow=True)
    def normalize(raw: str | None) -> str | None:
        return raw and json.dumps(
            json.loads(raw, parse_int=parse_integer, parse_float=lambda _: 0.5)
        )

    return F.regexp_replace(
        normalize(F.when(is_json_object(document), document)), _EMPTY_TEXT, '" "'
    )


def _replace_decimals(data_type: DataType) -> DataType:
    """Recursively replace decimal types with strings.

    Only integers wider than 64 bits are inferred as decimals, and those are IDs, not amounts.
    """
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, _replace_decimals(f.dataType)) for f in data_type]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_replace_decimals(data_type.elementType))
    return StringType() if isinstance(data_type, DecimalType) else data_type


def infer_template_schemas(templates_df: DataFrame) -> dict[str, StructType]:
    """Infer the schema of each ``document`` that is a JSON object, keyed by ``template_name``.

    Templates are a small set of manually maintained samples. Executors write and read the
    documents; only their names and schemas are collected to the driver.
    """
    spark = templates_df.sparkSession
    scratch_path = new_scratch_path(templates_df.sparkSession)
    documents_df = templates_df.where(is_json_object(F.col("document"))).select(
        "template_name",
        F.sha2("template_name", 256).alias("file"),
        _normalize_json(F.col("document")).alias("document"),
    )
    documents_df.drop("template_name").write.partitionBy("file").text(scratch_path)
    reader = case_sensitive_session(spark).read.options(multiLine=True, mode="FAILFAST")
    return {
        name: _replace_decimals(reader.json(f"{scratch_path}/file={name_hash}").schema)
        for name, name_hash in documents_df.drop("document").collect()
    }


def read_template(spark: SparkSession, path: str) -> StructType:
    """Infer the schema of the sample message in a JSON file, which may be multiline."""
    df = spark.read.text(path, wholetext=True).selectExpr(
        "'' template_name", "value document"
    )
    for schema in infer_template_schemas(df).values():
        return schema
    raise ValueError(f"{path} does not hold one JSON object")


def iter_leaf_fields(data_type: DataType, path: str = "") -> Iterator[tuple[str, str]]:
    """Yield each leaf field's path (e.g. ``data[].Siri.ServiceDelivery``) and type."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from iter_leaf_fields(field.dataType, f"{path}.{field.name}")
    elif isinstance(data_type, ArrayType):
        yield from iter_leaf_fields(data_type.elementType, f"{path}[]")
    else:
        yield path[1:], data_type.simpleString()


def template_fields(templates_df: DataFrame) -> DataFrame:
    """Return one row per template and leaf field path, with its inferred type."""
    fields = [
        {"template_name": name, "path": path, "data_type": data_type}
        for name, schema in infer_template_schemas(templates_df).items()
        for path, data_type in iter_leaf_fields(schema)
    ]
    arrow_schema = pa.schema(
        (name, pa.string()) for name in ("template_name", "path", "data_type")
    )
    return templates_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(fields, arrow_schema)
    )
