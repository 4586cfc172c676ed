"""Tests for template schema inference, compared against a pure-Python reference implementation."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import suppress

import pyarrow.parquet as pq

from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_envelope,
    make_envelopes_df,
    make_payload,
    collect_sorted_rows,
    make_visit,
    write_tables,
)
from trackside.plans.ingest import infer_template_schema
from trackside.plans.streams import stream_by_template
from trackside.rail.messages import parse_visits
from trackside.sources.inputs import Inputs
from trackside.sources.templates import template_fields, infer_template_schemas

# Synthetic samples with mixed value types at the same path.
EDGE_CASE_SAMPLES = {
    "scalars": {
        "a": [
            {"n": 1, "x": 1, "t": "true"},
            {"n": None, "x": 2.5, "b": False, "N": 1e3},
        ]
    },
    "mixed": {
        "a": [
            {"k": 1, "o": {"p": 1}, "e": "", "f": True},
            {"k": "1", "o": 2, "e": 3, "f": 0},
        ]
    },
    "empty": {
        "list": [],
        "object": {},
        "null": None,
        "nested": [[], [[1]]],
        "objects": [{}],
    },
    "huge": {"id": 2**63, "most": 2**63 - 1, "some": [2**70, 0.5], "text": 'a""b'},
}


def iter_leaf_types(values: list, path: str = "") -> Iterator[tuple[str, str]]:
    values = [value for value in values if value is not None]
    value_types = {type(value) for value in values}
    if value_types == {dict}:
        for name in {name for value in values for name in value}:
            yield from iter_leaf_types(
                [value.get(name) for value in values], f"{path}.{name}"
            )
    elif value_types == {list}:
        yield from iter_leaf_types(
            [element for value in values for element in value], f"{path}[]"
        )
    elif value_types == {int} and all(-(2**63) <= value < 2**63 for value in values):
        yield path[1:], "bigint"
    elif float in value_types and value_types <= {int, float}:
        yield path[1:], "double"
    else:
        yield path[1:], "boolean" if value_types == {bool} else "string"


def infer_sample_fields(samples: dict[str, dict]) -> list[tuple]:
    return sorted(
        (name, *leaf)
        for name, sample in samples.items()
        for leaf in iter_leaf_types([sample])
    )


def test_stored_template_schemas_match_reference(spark, small_dir):
    rows = pq.read_table(f"{small_dir}/schema_templates.parquet").to_pylist()
    samples = {row["template_name"]: json.loads(row["document"]) for row in rows}
    assert collect_sorted_rows(
        infer_template_schema(spark, small_dir)
    ) == infer_sample_fields(samples)


def test_inference_handles_edge_cases_and_skips_non_objects(spark):
    documents = {
        name: json.dumps(sample, indent=1) for name, sample in EDGE_CASE_SAMPLES.items()
    }
    documents |= {"list": '[{"a":1}]', "cut/off": '{"a":1', "blank": ""}
    rows = [
        {"template_name": name, "document": text} for name, text in documents.items()
    ]
    templates_df = spark.createDataFrame(make_arrow_table("schema_templates", rows))
    assert collect_sorted_rows(template_fields(templates_df)) == infer_sample_fields(
        EDGE_CASE_SAMPLES
    )


def test_inferred_and_declared_schemas_parse_messages_identically(spark, small_dir):
    schema = infer_template_schemas(Inputs(spark, small_dir).read("schema_templates"))[
        "standard"
    ]
    payloads = [
        make_payload(
            make_visit(delay=30, expected_arrival=990), make_visit(None, "s2")
        ),
        "{",
        None,
    ]
    envelopes_df = make_envelopes_df(
        spark, [make_envelope(payload) for payload in payloads]
    )
    assert parse_visits(envelopes_df, schema).count() == 2
    assert_same_rows(parse_visits(envelopes_df, schema), parse_visits(envelopes_df))


def test_inference_handles_oversized_integers_and_duplicate_keys(spark):
    document = '{"id":' + "1" * 40 + ',"a":"first","a":2,"in":[{"b":true,"b":false}]}'
    rows = [{"template_name": "odd", "document": document}]
    fields_df = template_fields(
        spark.createDataFrame(make_arrow_table("schema_templates", rows))
    )
    assert collect_sorted_rows(fields_df, "path", "data_type") == [
        ("a", "bigint"),
        ("id", "string"),
        ("in[].b", "boolean"),
    ]


def test_messages_are_deduplicated_per_template(spark, tmp_path, output_dir):
    samples = {
        "a/b": '{"l":[{"x":0.5,"X":"t"}],"odd `name.":[[true]],"never":null}',
        "bare": "{}",
        "cut": "{",
    }
    payloads = [
        '{"l":[{"x":1,"X":""},null,{"x":2.5,"X":null}],"unknown":1}',
        '{"l":[{"X":7}],"odd `name.":[[true,false],null,[]]}',
        '{"l":[{"x":1}]',
        None,
    ]
    data_dir = write_tables(
        tmp_path / "data",
        schema_templates=[
            {"template_name": name, "document": doc} for name, doc in samples.items()
        ],
        envelopes=[
            make_envelope(payload, -86400 * i) for i, payload in enumerate(payloads)
        ]
        * 2,
    )
    for _ in range(2):
        assert collect_sorted_rows(stream_by_template(spark, data_dir, output_dir)) == [
            ("a/b", "l[].X", 2, 2),
            ("a/b", "l[].x", 2, 1),
            ("a/b", "never", 0, 0),
            ("a/b", "odd `name.[][]", 2, 1),
        ]


def iter_populated_paths(value, path: str = "") -> Iterator[str]:
    if isinstance(value, dict):
        for name, child in value.items():
            yield from iter_populated_paths(child, f"{path}.{name}")
    elif isinstance(value, list):
        for element in value:
            yield from iter_populated_paths(element, f"{path}[]")
    elif value is not None:
        yield path[1:]


def test_template_field_usage_counts_match_reference(spark, medium_dir):
    value_counts = Counter()
    message_counts = Counter()
    rows = pq.read_table(f"{medium_dir}/envelopes.parquet").to_pylist()
    for payload in {row["message_id"]: row["payload"] or "" for row in rows}.values():
        with suppress(ValueError):
            paths = list(iter_populated_paths(json.loads(payload)))
            value_counts.update(paths)
            message_counts.update(set(paths))
    fields = collect_sorted_rows(infer_template_schema(spark, medium_dir))
    assert collect_sorted_rows(stream_by_template(spark, medium_dir)) == [
        (name, path, value_counts[path], message_counts[path])
        for name, path, _ in fields
    ]
