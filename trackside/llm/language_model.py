"""Score texts with a byte-level context tree and a unigram word baseline.

All word and byte n-gram counts stay in Spark tables, regardless of size. Scoring broadcasts the
most frequent keys and joins only the rare ones. This keeps hot keys out of the shuffle, and the
texts themselves are never shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackside.llm import ragged
from trackside.llm.context_tree import build_tree, score_ngrams, extract_byte_ngrams
from trackside.llm.tasks import Columns, map_chunks, replace_column, select_texts
from trackside.llm.texts import NOT_SPACE, TextArray, lookup_indices
from trackside.operators.keyed import null_safe_lookup
from trackside.scratch import materialize

_SMOOTHING = 0.5


@dataclass(frozen=True)
class LanguageModel:
    """Counts (``n``) per ``word`` and per ``gram``, and the context tree built from the n-grams."""

    words: DataFrame
    grams: DataFrame
    tree: DataFrame
    depth: int


def _tokenize(texts: TextArray) -> tuple[pa.Array, np.ndarray]:
    """Return each text's words followed by an empty end-of-text token, plus per-text offsets."""
    words, offsets = texts.words(NOT_SPACE)
    byte_offsets = np.insert(words.offsets, offsets[1:], words.offsets[offsets[1:]])
    return TextArray(words.data, byte_offsets).to_arrow(), offsets + np.arange(
        len(offsets)
    )


def _count_words(chunk: pa.RecordBatch) -> Columns:
    return pc.value_counts(
        _tokenize(TextArray.of(chunk["text"]).lowered())[0]
    ).flatten()


def _count_ngrams(chunk: pa.RecordBatch, depth: int) -> Columns:
    return pc.value_counts(
        extract_byte_ngrams(TextArray.of(chunk["text"]).lowered(), depth)[0]
    ).flatten()


def fit_language_model(docs: DataFrame, depth: int = 3) -> LanguageModel:
    """Fit a model on the full text of every document, with contexts of up to ``depth`` bytes.

    ASCII letters are lowercased, and words are split on ASCII whitespace. Null texts are treated
    as empty, and rows are not deduplicated.
    """
    texts = select_texts(docs)
    total = F.sum("n").alias("n")
    word_counts = map_chunks(texts, _count_words, "word binary, n long", budget=8 << 20)
    ngram_counts = map_chunks(
        texts, partial(_count_ngrams, depth=depth), "gram long, n long"
    )
    word_counts = materialize(word_counts.groupBy("word").agg(total))
    ngram_counts = materialize(ngram_counts.groupBy("gram").agg(total))
    return LanguageModel(
        word_counts, ngram_counts, materialize(build_tree(ngram_counts, depth)), depth
    )


def _most_frequent(counts: DataFrame, n_keys: int) -> DataFrame:
    """Return up to ``n_keys`` of the most frequent keys, using a histogram to avoid a global sort."""
    bucket = F.floor(4 * F.log2("n"))
    # Safe to collect: at most four buckets per bit of a long.
    for cutoff, bucket_size in sorted(
        counts.groupBy(bucket).count().collect(), reverse=True
    ):
        n_keys -= bucket_size
        if n_keys < 0:
            return counts.where(bucket > cutoff)
    return counts


def _score_and_split_rare_keys(
    keys: pa.Array, offsets: np.ndarray, frequent_scores: pa.Table
) -> Columns:
    """Return the total score of each text's frequent keys and a list of its remaining keys."""
    indices = lookup_indices(keys, frequent_scores[0].combine_chunks())
    scores = np.append(frequent_scores[1].to_numpy(), 0)[indices]
    rare_positions = np.flatnonzero(indices < 0)
    rare_keys = ragged.to_list_array(
        keys.take(rare_positions), np.searchsorted(rare_positions, offsets)
    )
    return ragged.reduce_segments(np.add, scores, offsets), rare_keys


def _score_frequent(
    texts: DataFrame, word_scores: DataFrame, ngram_scores: DataFrame, depth: int
) -> DataFrame:
    # Safe to collect and broadcast: the caller limits the size of both tables.
    broadcast_scores = texts.sparkSession.sparkContext.broadcast(
        (word_scores.toArrow(), ngram_scores.toArrow())
    )

    def score_batch(column: pa.Array) -> Columns:
        lowercased = TextArray.of(column).lowered()
        (tokens, token_offsets), (ngrams, ngram_offsets) = _tokenize(
            lowercased
        ), extract_byte_ngrams(lowercased, depth)
        return (
            np.diff(token_offsets),
            np.diff(ngram_offsets),
            *_score_and_split_rare_keys(
                tokens, token_offsets, broadcast_scores.value[0]
            ),
            *_score_and_split_rare_keys(
                pa.array(ngrams), ngram_offsets, broadcast_scores.value[1]
            ),
        )

    schema = """n_tokens long, n_bytes long, word_score double, rare_words array<binary>,
        gram_score double, rare_grams array<long>"""
    return replace_column(texts, "text", score_batch, schema)


def score_texts(
    docs: DataFrame, model: LanguageModel, shared_keys: int = 1 << 18
) -> DataFrame:
    """Return each row's ``doc_id`` and the log10 probability of its text, including the end marker.

    ``score`` and ``bits_per_byte`` come from the context tree, and ``base_score`` from a unigram
    model with add-0.5 smoothing. ``n_tokens`` counts the words plus the end marker, ``n_known``
    counts those seen in training, and ``train_tokens`` is the total number of training tokens.

    Null texts are treated as empty and contain only the end marker. A model trained on no texts
    gives eight bits per byte. Each input row produces one output row, even with a duplicate or null
    id. Up to ``shared_keys`` words and as many n-grams are broadcast; this does not affect results.
    """
    n_train_tokens, vocabulary_size = model.words.selectExpr(
        "zeroifnull(sum(n))", "count(*)"
    ).first()
    log_count = F.log10(F.zeroifnull("n") + _SMOOTHING).alias("weight")
    short_words = model.words.where("octet_length(word) <= 32")
    partial_scores = _score_frequent(
        select_texts(docs),
        _most_frequent(short_words, shared_keys).select("word", log_count),
        score_ngrams(_most_frequent(model.grams, shared_keys), model.tree, model.depth),
        model.depth,
    )
    rows = materialize(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )

    rare_words = rows.selectExpr("row", "explode(rare_words) AS word")
    word_totals = rare_words.join(model.words, "word", "left").groupBy("row")
    word_totals = word_totals.agg(
        F.sum(log_count).alias("more_words"), F.expr("count_if(n IS NULL) n_new")
    )
    rare_ngrams = rows.selectExpr("row", "explode(rare_grams) AS gram")
    ngram_scores = score_ngrams(
        rare_ngrams.select("gram").distinct(), model.tree, model.depth
    )
    ngram_totals = (
        null_safe_lookup(rare_ngrams, ngram_scores, ["gram"])
        .groupBy("row")
        .agg(F.expr("sum(score) more"))
    )

    log_total = math.log10(n_train_tokens + _SMOOTHING * (vocabulary_size + 1))
    return (
        rows.join(word_totals, "row", "left")
        .join(ngram_totals, "row", "left")
        .selectExpr(
            "doc_id",
            "n_tokens",
            "n_tokens - zeroifnull(n_new) AS n_known",
            f"{n_train_tokens}L AS train_tokens",
            f"word_score + zeroifnull(more_words) - n_tokens * {log_total!r}D AS base_score",
            "gram_score + zeroifnull(more) AS score",
            "-score * log2(10) / n_bytes AS bits_per_byte",
        )
    )
