"""Tests for sequence packing plans and for recovering documents from packed sequences."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    tokenizer_path,
)
from trackside.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from trackside.llm.packing_plan import plan_sequences

WORD_BPE = "word_bpe_49k.json"


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 5) | st.integers(1, 10**12)))
def test_plan_assigns_every_piece_exactly_once(counts):
    assigned_counts = Counter()
    for lengths, n_sequences in plan_sequences(counts, 30):
        assert 0 < sum(lengths) <= 30 and n_sequences > 0
        for length in lengths:
            assigned_counts[length] += n_sequences
    assert assigned_counts == counts


def test_exact_fit_uses_fewer_sequences_than_best_fit():
    # Best fit would start with 5 + 4 and need three sequences.
    assert plan_sequences({5: 1, 4: 2, 3: 1, 2: 2}, 10) == [
        ((5, 3, 2), 1),
        ((4, 4, 2), 1),
    ]


def test_fills_gap_with_three_pieces_then_falls_back_to_best_fit():
    plan = plan_sequences({19: 1, 14: 1, 13: 1, 5: 1, 2: 3}, 20)
    assert sorted(plan) == [((13, 5), 1), ((14, 2, 2, 2), 1), ((19,), 1)]


def test_plan_for_billions_of_pieces_has_few_patterns_and_little_padding():
    lengths = np.random.default_rng(0).lognormal(6.3, 1, 200_000).astype(int) % 2048 + 1
    counts = {length: n * 100_003 for length, n in Counter(lengths.tolist()).items()}
    plan = plan_sequences(counts, 2048)
    assert len(plan) < 3 * 2048
    assert sum(n for _, n in plan) < 1.001 * lengths.sum() * 100_003 / 2048


def test_packed_sequences_preserve_token_ids(spark):
    rows = EDGE_CASE_ROWS + [
        (100 + n, generate_text(n, n % 50) if n % 3 else "same") for n in range(300)
    ]
    path, capacity = tokenizer_path(WORD_BPE), 64
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            expected[doc_id, piece, start, *ids[start : start + capacity]] += 1

    packed_df = pack_pieces(
        tokenize_and_split(make_documents_df(spark, rows), path, capacity, end_id=0),
        capacity,
    )
    assembled = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in assembled
    }
    assert expected == Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            *sequences[row.sequence_id][row.offset :][: row.length],
        )
        for row in packed_df.collect()
    )
    n_tokens = sum(map(len, sequences.values()))
    assert max(map(len, sequences.values())) == capacity
    assert sorted(sequences) == list(range(len(sequences)))
    assert len(sequences) <= math.ceil(1.002 * n_tokens / capacity)


def test_preserves_extra_columns_regardless_of_name(spark):
    extra_columns = [
        "_n",
        "_chunk",
        "_shift",
        "_length",
        "_offset",
        "row",
        "count",
        "with.dot",
    ]
    pieces_df = spark.range(2).selectExpr(
        "id AS doc_id", "0 AS piece", "4 AS length", "'old' offset"
    )
    packed_df = pack_pieces(
        pieces_df.withColumns({name: F.lit(name) for name in extra_columns}), 8
    )
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "length",
        *extra_columns,
        "sequence_id",
        "offset",
    ]
    assert sorted(row[3:] for row in packed_df.collect()) == [
        (*extra_columns, 0, 0),
        (*extra_columns, 0, 4),
    ]


def test_empty_input(spark):
    pieces_df = tokenize_and_split(
        make_documents_df(spark, []), tokenizer_path(WORD_BPE), 64, end_id=0
    )
    assert pack_pieces(pieces_df, 64).count() == 0


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), 8)
