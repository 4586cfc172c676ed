"""Synthetic test documents and vectors, covering typical inputs and edge cases."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "score",
        "label",
        "size",
        "digest",
        "shard",
        "slot",
        "length",
        "ids",
        "count",
        "row",
        "key",
    ),
    *(
        "fingerprint",
        "component_id",
        "bucket",
        "tile",
        "leaf",
        "metadata",
        "inputs",
        "_chunk",
    ),
)

_SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sé", "vor", "an", "ß", "dei", "pa", "ul")


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(
        (
            word.capitalize() + rng.choice([".", ",", ".\n"])
            if rng.random() < 0.1
            else word
        )
        for word in words
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "One"),
    (5, "ÀB   c d  İ ΣΑΣ é \x00 \x1c 漢字 🙂🙂 it's <|endoftext|>, ok!"),
    (6, generate_text(6, 40)),
    (6, generate_text(6, 40)),
    (7, generate_text(6, 40)),
    (8, generate_text(8, 30)),
    (8, generate_text(9, 30)),
    (None, generate_text(10, 30)),
    (None, None),
    (-5, generate_text(11, 60_000)),
    (2**62, "x" * 70_000),
]


def _add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMNS})


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (id, text) rows, with extra columns to expose name collisions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows], schema
    )
    return _add_conflicting_columns(spark.createDataFrame(table).coalesce(3))


def vectors(
    spark: SparkSession, rows: Iterable[tuple], element_type: str = "double"
) -> DataFrame:
    """Build a DataFrame from (id, vector) rows, with extra columns to expose name collisions."""
    schema = f"vec_id long, embedding array<{element_type}>"
    return _add_conflicting_columns(
        spark.createDataFrame(list(rows), schema).coalesce(3)
    )


def make_labels_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, label int").coalesce(1)


def lowered(text: str | None) -> bytes:
    return (text or "").encode().lower()


def split_on_whitespace(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", lowered(text))


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))
