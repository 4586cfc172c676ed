"""Distributed byte-level BPE encoding using a tree merge, and decoding.

Long texts are recursively split in half at arbitrary character boundaries. The leaf chunks are
encoded in separate tasks and merged pairwise. Each merge re-encodes a window of tokens around the
boundary, doubling it until both ends match the existing tokens. The result is exact: word
boundaries depend only on a few nearby characters, and a token sequence is the encoding of a word
if every adjacent pair of tokens is the encoding of that pair's text.
"""

from __future__ import annotations

import json
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackside.llm import ragged
from trackside.llm.tasks import (
    Columns,
    map_chunks,
    map_groups,
    replace_column,
    select_texts,
)
from trackside.llm.texts import TextArray
from trackside.llm.tokenizer import Encoder, encoder_for, broadcast_tokenizer

# A word boundary depends on at most four preceding and two following characters.
_BOUNDARY_CONTEXT_BYTES = 24


def _build_byte_decoder() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable Latin-1, except space, keeps its code point."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {
        chr(256 + i): b for i, b in enumerate(non_printable)
    }


class Vocabulary:
    """Mapping from token IDs to bytes for a byte-level BPE tokenizer."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        if (
            (config["model"]["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
            or config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or any(token["lstrip"] or token["rstrip"] for token in added_tokens)
        ):
            raise ValueError(
                "need a byte-level BPE tokenizer that leaves the text unchanged"
            )
        byte_decoder = _build_byte_decoder()
        tokens = {
            token_id: bytes(map(byte_decoder.get, token))
            for token, token_id in config["model"]["vocab"].items()
        }
        special_tokens = {
            token["id"]: token["content"].encode() for token in added_tokens
        }
        tokens |= special_tokens
        self.tokens = [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)]
        self.context_bytes = _BOUNDARY_CONTEXT_BYTES + max(
            map(len, special_tokens.values()), default=0
        )

    def opens_character(self, token_id: int) -> bool:
        """Return whether a token starts on a UTF-8 character boundary."""
        return not b"\x80" <= self.tokens[token_id] < b"\xc0"

    def text_of(self, ids: np.ndarray) -> str:
        """Decode token IDs to text. The tokens must form complete UTF-8 characters."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode()


@lru_cache(maxsize=1)
def _get_vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


def _merge_token_ids(
    left: np.ndarray, right: np.ndarray, encoder: Encoder, vocabulary: Vocabulary
):
    """Merge the token IDs of two adjacent texts, re-encoding around the boundary."""
    ids = np.concatenate((left, right))
    margin = vocabulary.context_bytes + 1
    window_radius = 2 * margin
    while True:
        start = max(len(left) - window_radius, 0)
        stop = min(len(left) + window_radius, len(ids))
        while start > 0 and not vocabulary.opens_character(ids[start]):
            start -= 1
        while stop < len(ids) and not vocabulary.opens_character(ids[stop]):
            stop += 1
        old_ids = ids[start:stop]
        new_ids = encoder.encode_one(vocabulary.text_of(old_ids))
        prefix_matches = start == 0 or np.array_equal(
            new_ids[:margin], old_ids[:margin]
        )
        suffix_matches = stop == len(ids) or np.array_equal(
            new_ids[-margin:], old_ids[-margin:]
        )
        if prefix_matches and suffix_matches:
            return np.concatenate((ids[:start], new_ids, ids[stop:]))
        window_radius *= 2


def merge_encoded_chunks(
    leaves: list[np.ndarray], encoder: Encoder, vocabulary: Vocabulary
) -> np.ndarray:
    """Recursively merge the token IDs of consecutive chunks into the encoding of the full text."""
    if len(leaves) == 1:
        return leaves[0]
    halves = leaves[: len(leaves) // 2], leaves[len(leaves) // 2 :]
    return _merge_token_ids(
        *(merge_encoded_chunks(half, encoder, vocabulary) for half in halves),
        encoder,
        vocabulary,
    )


def split_text_recursively(text: str, leaf_bytes: int) -> list[str]:
    """Recursively halve a text until each chunk fits in ``leaf_bytes`` or is a single character."""
    if len(text) <= 1 or len(text.encode()) <= leaf_bytes:
        return [text]
    return split_text_recursively(
        text[: len(text) // 2], leaf_bytes
    ) + split_text_recursively(text[len(text) // 2 :], leaf_bytes)


def _encode_leaves(leaves_df: DataFrame, definition: Broadcast[str]) -> DataFrame:
    def encode(texts: pa.Array) -> Columns:
        return [
            ragged.to_list_array(
                *encoder_for(definition.value).encode(TextArray.of(texts))
            )
        ]

    return replace_column(leaves_df, "text", encode, "ids array<int>")


def _encode_long_texts(
    texts_df: DataFrame, definition: Broadcast[str], leaf_bytes: int
) -> DataFrame:
    def split_into_leaves(batch: pa.RecordBatch) -> Columns:
        leaves = pa.array(
            [
                split_text_recursively(text, leaf_bytes)
                for text in batch["text"].to_pylist()
            ]
        )
        n_leaves = leaves.value_lengths().to_numpy()
        doc_keys = batch.drop_columns("text").take(ragged.parent_indices(n_leaves))
        return *doc_keys.columns, ragged.concat_ranges(0, n_leaves), leaves.flatten()

    def merge_leaves(group: pa.RecordBatch) -> Columns:
        group = group.sort_by("leaf")
        leaves = [ids.values.to_numpy() for ids in group["ids"]]
        ids = merge_encoded_chunks(
            leaves, encoder_for(definition.value), _get_vocabulary(definition.value)
        )
        return group["doc_id"][:1], group["count"][:1], [ids]

    hashed_df = texts_df.withColumn("digest", F.sha2("text", 256))
    leaves_df = map_chunks(
        hashed_df,
        split_into_leaves,
        "doc_id long, digest string, leaf int, text string",
    )
    # This shuffle distributes each text's leaves across tasks and deduplicates identical rows.
    # The count is used to restore the duplicates after encoding.
    encoded_df = _encode_leaves(
        leaves_df.groupBy(*leaves_df.columns).count(), definition
    )
    merged_df = map_groups(
        encoded_df,
        ["doc_id", "digest"],
        merge_leaves,
        "doc_id long, n long, ids array<int>",
    )
    return merged_df.withColumn("n", F.expr("explode(sequence(1, n))")).drop("n")


def encode_texts(
    docs_df: DataFrame, tokenizer_path: str, leaf_bytes: int = 16_384
) -> DataFrame:
    """Tokenize each row's full text and return its ``doc_id`` and token ``ids``.

    Null or empty text produces an empty array. No special tokens are added, but any that appear
    literally in the text are encoded as their IDs. Each input row produces one output row, even
    with a duplicate or null ``doc_id``. Texts of up to ``leaf_bytes`` are encoded as a single leaf
    without a shuffle.
    """
    definition = broadcast_tokenizer(docs_df.sparkSession, tokenizer_path)
    # Fail fast on an unsupported tokenizer, before any task starts.
    _get_vocabulary(definition.value)
    texts_df = select_texts(docs_df)
    is_leaf = F.octet_length("text") <= leaf_bytes
    return _encode_leaves(texts_df.where(is_leaf), definition).union(
        _encode_long_texts(texts_df.where(~is_leaf), definition, leaf_bytes)
    )


def decode_token_ids(ids: Column | str, tokenizer_path: str) -> Column:
    """Decode an array of token IDs to text, including special tokens, without a Python worker.

    A null array decodes to an empty string, null and unknown IDs are skipped, and invalid UTF-8
    bytes are replaced with U+FFFD.
    """
    vocabulary = _get_vocabulary(Path(tokenizer_path).read_text(encoding="utf-8"))
    # Concatenate tokens as hex because an individual token may not be valid UTF-8.
    # Spark splits the literal only once.
    hex_tokens = F.split(
        F.lit(",".join(token.hex() for token in vocabulary.tokens)), ","
    )
    hex_text = F.concat_ws(
        "", F.transform(ids, lambda token_id: F.get(hex_tokens, token_id))
    )
    return F.make_valid_utf8(F.unhex(hex_text).cast("string"))
