"""Test word-level and chunked BPE encoding against the tokenizers library."""

import json
import random
from collections import Counter
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    tokenizer_path,
)
from tests.support import collect_sorted_rows
from trackside.llm import ragged
from trackside.llm.bpe import (
    Vocabulary,
    merge_encoded_chunks,
    decode_token_ids,
    encode_texts,
    split_text_recursively,
)
from trackside.llm.texts import TextArray
from trackside.llm.tokenizer import Encoder

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
FRAGMENTS = (
    *(" ", "  ", "\n", "\t", "\x0b", "\x1c", "\x85", "\xa0", " ", "　", "́"),
    *(
        "a",
        "the",
        "Σ",
        "à",
        "ß",
        "漢",
        "🙂",
        "7",
        "00",
        "'",
        "'s",
        "'ll",
        ".",
        ",",
        "!",
        "#",
        "=",
    ),
    *("<|endoftext|>", "<|", "|>"),
)


@cache
def _load_tokenizer_and_encoder(name: str) -> tuple[Tokenizer, Encoder]:
    tokenizer_json = Path(tokenizer_path(name)).read_text()
    return Tokenizer.from_str(tokenizer_json), Encoder(tokenizer_json)


def _reference_token_ids(name: str, text: str | None) -> list[int]:
    return (
        _load_tokenizer_and_encoder(name)[0]
        .encode(text or "", add_special_tokens=False)
        .ids
    )


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text()))
def test_word_level_encoding_matches_reference(name, texts):
    encoded = _load_tokenizer_and_encoder(name)[1].encode(
        TextArray.of(pa.array(texts, pa.string()))
    )
    assert ragged.to_list_array(*encoded).to_pylist() == [
        _reference_token_ids(name, text) for text in texts
    ]


# Patched by name: these strings must match tokenizer's _REMEMBERED_WORDS and _REMEMBERED_BYTES.
@pytest.mark.parametrize("limit", ["_REMEMBERED_WORDS", "_REMEMBERED_BYTES"])
def test_encoding_matches_reference_when_word_cache_is_full(monkeypatch, limit):
    monkeypatch.setattr(f"trackside.llm.tokenizer.{limit}", 150)
    encoder = Encoder(Path(tokenizer_path(BYTE_BPE)).read_text())
    for text in (generate_text(n, n % 30) for n in range(200)):
        assert encoder.encode_one(text).tolist() == _reference_token_ids(BYTE_BPE, text)


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding():
    tokenizer_json = json.loads(Path(tokenizer_path(BYTE_BPE)).read_text())
    tokenizer_json["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_json = json.dumps(tokenizer_json)
    text = generate_text(0, 50)
    expected = Tokenizer.from_str(tokenizer_json).encode(text).ids
    assert Encoder(tokenizer_json).encode_one(text).tolist() == expected


def test_merged_chunks_match_reference_for_random_chunk_sizes():
    rng = random.Random(0)
    encoder = _load_tokenizer_and_encoder(BYTE_BPE)[1]
    vocabulary = Vocabulary(Path(tokenizer_path(BYTE_BPE)).read_text())
    for _ in range(150):
        fragments = rng.sample(FRAGMENTS, rng.randint(1, 6))
        text = "".join(
            rng.choice(fragments) * rng.choice([1, 1, 1, 2, 90]) for _ in range(60)
        )
        encoded_chunks = [
            encoder.encode_one(chunk)
            for chunk in split_text_recursively(text, rng.randint(40, 900))
        ]
        assert merge_encoded_chunks(
            encoded_chunks, encoder, vocabulary
        ).tolist() == _reference_token_ids(BYTE_BPE, text)


@pytest.mark.parametrize("leaf_bytes", [100, 16_384])
def test_edge_case_rows_round_trip(spark, leaf_bytes):
    path = tokenizer_path(BYTE_BPE)
    encoded_df = encode_texts(
        make_documents_df(spark, EDGE_CASE_ROWS), path, leaf_bytes
    )
    rows = (
        encoded_df.withColumn("text", decode_token_ids("ids", path))
        .toArrow()
        .to_pylist()
    )
    assert Counter(
        (row["doc_id"], row["text"], *row["ids"]) for row in rows
    ) == Counter(
        (doc_id, text or "", *_reference_token_ids(BYTE_BPE, text))
        for doc_id, text in EDGE_CASE_ROWS
    )


def test_decoding_invalid_token_ids_matches_reference(spark):
    # Synthetic input that includes an incomplete UTF-8 sequence and an out-of-vocabulary ID.
    token_ids = [64, _reference_token_ids(BYTE_BPE, "漢")[0], 99_999, 50_256]
    encoded_df = spark.createDataFrame(
        [(1, token_ids), (2, None), (3, [None, -4])], "n int, ids array<int>"
    )
    expected = _load_tokenizer_and_encoder(BYTE_BPE)[0].decode(
        token_ids, skip_special_tokens=False
    )
    decoded_df = encoded_df.select(
        "n", decode_token_ids("ids", tokenizer_path(BYTE_BPE)).alias("text")
    )
    assert collect_sorted_rows(decoded_df) == [(1, expected), (2, ""), (3, "")]


def test_empty_input_returns_no_rows(spark):
    assert (
        encode_texts(make_documents_df(spark, []), tokenizer_path(BYTE_BPE)).count()
        == 0
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        encode_texts(make_documents_df(spark, []), tokenizer_path(WORD_BPE))
