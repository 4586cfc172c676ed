"""Pack documents into fixed-capacity training sequences, using exact fits first, then best fit.

Spark computes a histogram of piece lengths, from which the driver plans a position for the nth
piece of each length. Spark then numbers the pieces within each length and joins them to the plan.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.llm import ragged
from trackside.llm.packing_plan import PackingPattern, plan_sequences
from trackside.llm.skew import add_row_number_per_key
from trackside.llm.tasks import Columns, map_chunks, select_texts
from trackside.llm.texts import TextArray
from trackside.llm.tokenizer import encoder_for, broadcast_tokenizer
from trackside.scratch import materialize

_PLACEMENT_SCHEMA = (
    "_length long, _from long, _until long, _each long, _sequence long, _offset long"
)


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split the result only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` as little-endian unsigned 32-bit integers. A null or empty text yields only
    ``end_id``. Every row produces its own pieces, even if its id is duplicated or null.
    """
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = encoder_for(tokenizer_bc.value).encode(
            TextArray.of(batch["text"])
        )
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
        n_ids = np.diff(offsets) + 1
        n_pieces = -(-n_ids // capacity)
        doc_idx = ragged.parent_indices(n_pieces)
        piece = ragged.concat_ranges(0, n_pieces)
        length = np.minimum(n_ids[doc_idx] - piece * capacity, capacity)
        id_bytes = TextArray(
            ids.view(np.uint8), ids.itemsize * ragged.lengths_to_offsets(length)
        )
        return (
            batch["doc_id"].take(doc_idx),
            piece,
            piece * capacity,
            length,
            id_bytes.to_arrow(),
        )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_chunks(select_texts(docs), tokenize_batch, schema)


def _iter_placements(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the row number range and target position for each piece length in each pattern."""
    n_placed, sequence_id = Counter(), 0
    for lengths, n_sequences in patterns:
        offset = 0
        for length, n_per_sequence in Counter(lengths).items():
            start = n_placed[length]
            n_placed[length] += n_per_sequence * n_sequences
            yield length, start, n_placed[length], n_per_sequence, sequence_id, offset
            offset += n_per_sequence * length
        sequence_id += n_sequences


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` (contiguous from 0) and an ``offset`` in that sequence.

    ``pieces`` needs ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other columns
    pass through, but existing ``sequence_id`` and ``offset`` columns are overwritten. Pieces of
    equal length are placed in ``doc_id`` and ``piece`` order. Duplicate rows are all kept.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    placements = pieces.sparkSession.createDataFrame(
        _iter_placements(plan_sequences(counts, capacity)), _PLACEMENT_SCHEMA
    )
    # Nest the input columns in a struct to avoid name collisions with internal columns.
    nested = pieces.select("doc_id", "piece", "length", F.struct("*").alias("row"))
    numbered = add_row_number_per_key(nested, "length", ["doc_id", "piece"], "_n")
    # Safe to broadcast: each pattern nearly exhausts a length, so capacity bounds the pattern count.
    joined = numbered.join(
        F.broadcast(placements),
        F.expr("length = _length AND _n >= _from AND _n < _until"),
    )
    return joined.select(
        "row.*",
        F.expr("_sequence + (_n - _from) DIV _each").alias("sequence_id"),
        F.expr("_offset + (_n - _from) % _each * length").alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and collect the pieces' ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .selectExpr(
            "sequence_id",
            "reduce(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
