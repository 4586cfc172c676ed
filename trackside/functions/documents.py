"""Column expressions for strict JSON parsing.

``from_json`` alone is too permissive for a feed that truncates messages: it returns partial
results for a malformed document and ignores trailing content after a complete one. The text is
therefore parsed as the middle element of an array, between two sentinels that contain its hash.
Both sentinels are parsed at their expected positions only if the text is exactly one JSON value.
"""

from __future__ import annotations

import json
from collections import defaultdict

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "refused",
}


def _wrap_with_sentinels(text: Column) -> Column:
    sentinel = F.concat(F.lit('{"_seal":'), F.xxhash64(text).cast("string"), F.lit("}"))
    return F.concat(
        F.lit('{"items":['),
        sentinel,
        F.lit(","),
        text,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse the fields of ``schema`` into a struct; null unless ``text`` is one valid JSON object.

    A document that matches the schema is parsed once. Only records that ``from_json`` marks as
    corrupt are reparsed, as a variant, to distinguish syntax errors from type mismatches. A field
    with a mismatched type becomes null and the other fields are preserved.
    """
    item_schema = StructType([*schema.fields, StructField("_seal", LongType())])
    wrapper_schema = (
        StructType().add("items", ArrayType(item_schema)).add("refused", StringType())
    )
    wrapped_json = _wrap_with_sentinels(text)

    def extract_items(parsed: Column) -> Column:
        reparsed = F.try_parse_json(wrapped_json).try_cast(wrapper_schema)
        return F.when(parsed["refused"].isNull(), parsed["items"]).otherwise(
            reparsed["items"]
        )

    def validate_and_unwrap(items: Column) -> Column:
        first_hash = F.get(items, 0)["_seal"]
        last_hash = F.get(items, 2)["_seal"]
        is_valid = (
            (F.size(items) == 3)
            & (first_hash == last_hash)
            & (last_hash == F.xxhash64(text))
        )
        return F.when(is_valid, F.get(items, 1))

    # Transforming a single-element array binds the parsed value to a lambda variable, which
    # avoids reparsing it for every reference.
    parsed = F.array(F.from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS))
    return F.transform(F.transform(parsed, extract_items), validate_and_unwrap)[0]


def is_json_object(text: Column) -> Column:
    """Return whether ``text`` is exactly one valid JSON object; false for null."""
    return parse_json_object(text, StructType()).isNotNull()


def count_json_leaves(text: Column) -> Column:
    """Return a map from each path in a JSON object to its count of non-null scalar values.

    Paths have the form ``data[].Siri.ServiceDelivery.ProducerRef``. Input that is not a JSON object
    returns an empty map. This uses an Arrow-optimized Python UDF because no built-in function
    traverses a document with an unknown schema. The UDF is nested so it is serialized with the task.
    """

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def count_leaves(document: str | None) -> dict[str, int]:
        try:
            root = json.loads(document or "", parse_constant=reject_constant)
        except (ValueError, RecursionError):
            return {}
        if not isinstance(root, dict):
            return {}
        counts = defaultdict(int)
        stack = [(name, [value]) for name, value in root.items()]
        while stack:
            path, values = stack.pop()
            children_by_name, elements, n_leaves = defaultdict(list), [], 0
            for value in values:
                if type(value) is dict:
                    for name, child in value.items():
                        children_by_name[name].append(child)
                elif type(value) is list:
                    elements += value
                elif value is not None:
                    n_leaves += 1
            if n_leaves:
                # JSON keys can contain unpaired surrogates, which cannot be encoded as UTF-8.
                counts[path.encode(errors="replace").decode()] += n_leaves
            if elements:
                stack.append((f"{path}[]", elements))
            stack += [
                (f"{path}.{name}", children)
                for name, children in children_by_name.items()
            ]
        return dict(counts)

    return F.udf(count_leaves, "map<string,bigint>", useArrow=True)(text)
