"""Tests for the jobs and the pipeline, using production settings on the sample tables."""

import hashlib
import zlib

import numpy as np
import pandas as pd
import pytest
from duckdb import connect
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import tokenizer_path
from tests.support import assert_same_rows, collect_sorted_rows
from trackside.llm import queries
from trackside.llm.__main__ import main
from trackside.scratch import materialize


def _table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_shard_sizes_are_balanced(spark, large_dir):
    assignments = queries.balanced_shards(spark, large_dir).toPandas()
    assignments = assignments.merge(_table(large_dir, "documents"), how="outer")
    assert list(assignments.text_crc32) == [
        zlib.crc32(text.encode()) for text in assignments.text
    ]
    loads = assignments.groupby("shard")["size"].sum()
    assert list(loads.index) == list(range(24)) and loads.max() - loads.min() < 50


def test_top_inner_products_match_sql_reference(spark, large_dir):
    with connect() as connection:
        connection.read_parquet(f"{large_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(queries.TOP_INNER_PRODUCTS_SQL).to_arrow_table()
    assert_same_rows(queries.top_inner_products(spark, large_dir), expected)


def test_approximate_neighbours_meet_recall_target(spark, large_dir):
    matrix = np.stack(_table(large_dir, "embeddings").sort_values("vec_id").embedding)
    scores = matrix @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    expected = {
        (q, n) for q in range(0, len(matrix), 20) for n in np.argsort(-scores[q])[:20]
    }
    actual = collect_sorted_rows(
        queries.approximate_neighbours(spark, large_dir), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


@pytest.mark.parametrize(
    ("job", "label", "fold", "least_f1"),
    [
        (queries.quality_scores, "quality", (5, 0), 0.99),
        (queries.toxicity_scores, "toxic", (4, 2), 0.92),
    ],
)
def test_held_out_f1_meets_threshold(spark, large_dir, job, label, fold, least_f1):
    scored = job(spark, large_dir).toPandas().merge(_table(large_dir, "labels"))
    checksums = np.array([zlib.crc32(str(doc_id).encode()) for doc_id in scored.doc_id])
    assert np.array_equal(scored.held_out, checksums % fold[0] == fold[1])
    y_true, y_pred = scored[scored.held_out][[label, "predicted"]].to_numpy().T
    assert 2 * (y_true & y_pred).sum() / (y_true + y_pred).sum() >= least_f1


def test_scores_ignore_held_out_labels_and_source_metadata(spark, small_dir, tmp_path):
    docs = _table(small_dir, "documents")
    labels = _table(small_dir, "labels")
    held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labels.doc_id]
    labels.assign(quality=labels.quality ^ np.array(held_out)).to_parquet(
        tmp_path / "labels.parquet"
    )
    docs.assign(lang="xx", source="elsewhere").to_parquet(
        tmp_path / "documents.parquet"
    )
    rescored_df = queries.quality_scores(spark, str(tmp_path))
    assert_same_rows(rescored_df, queries.quality_scores(spark, small_dir))


def test_licence_report_cli(spark, tmp_path):
    texts = [
        "Under CC BY-NC 4.0 or the MIT License; cc_by.",
        "All rights reserved",
        None,
    ]
    pd.DataFrame({"doc_id": [1, 2, 3], "text": texts}).to_parquet(
        tmp_path / "documents.parquet"
    )
    main(["licence_report", str(tmp_path), "--save", str(tmp_path / "report")], spark)
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "report"))) == [
        (1, 12, 3, 1, 10, "cc-by,mit", "cc-by,cc-by-nc,mit", 1.0),
        (2, 3, 0, None, None, "", "all-rights-reserved", 1.0),
        (3, 0, 0, None, None, "", "", 0.0),
    ]


def test_language_model_compresses_held_out_texts(spark, small_dir):
    scored = queries.language_model_scores(spark, small_dir).toPandas()
    median_bits = scored.groupby("held_out").bits_per_byte.median()
    assert (
        len(scored) == len(_table(small_dir, "documents"))
        and median_bits[False] < median_bits[True] < 3.5
    )


def test_duplicates_share_fingerprint_and_group(spark, small_dir):
    grouped = queries.simhash_groups(spark, small_dir).toPandas()
    grouped = grouped.merge(_table(small_dir, "documents"), how="outer")
    assert grouped.fingerprint.str.fullmatch("[0-9a-f]{16}").all()
    assert (
        grouped.component_id <= grouped.groupby("text").doc_id.transform("min")
    ).all()


def test_token_digests(spark, medium_dir):
    docs = _table(medium_dir, "documents").sort_values("doc_id")
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    encoded = tokenizer.encode_batch(list(docs.text), add_special_tokens=False)
    assert collect_sorted_rows(queries.token_round_trip(spark, medium_dir)) == [
        (doc_id, len(tokens), _sha256(",".join(map(str, tokens.ids))), _sha256(text))
        for doc_id, text, tokens in zip(docs.doc_id, docs.text, encoded, strict=True)
    ]


def test_pipeline_stages_filter_deduplicate_and_pack(spark, medium_dir):
    results = [queries.read_table(spark, medium_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], medium_dir)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    raw, non_toxic, high_quality, deduplicated, packed = (
        result.toPandas() for result in results
    )
    labels = _table(medium_dir, "labels")

    def compute_retention_rates(
        before: pd.DataFrame, after: pd.DataFrame, label: str
    ) -> pd.Series:
        input_labels = labels[labels.doc_id.isin(before.doc_id)]
        return (
            input_labels.doc_id.isin(after.doc_id).groupby(input_labels[label]).mean()
        )

    assert list(compute_retention_rates(raw, non_toxic, "toxic")) == pytest.approx(
        [1, 0], abs=0.15
    )
    assert list(
        compute_retention_rates(non_toxic, high_quality, "quality")
    ) == pytest.approx([0, 1], abs=0.02)
    assert (
        deduplicated.text.is_unique
        and len(deduplicated) > 0.98 * high_quality.text.nunique()
    )
    assert set(packed.doc_id) == set(deduplicated.doc_id)
    assert packed.groupby("sequence_id").length.sum().max() == 2048
    assert_same_rows(corpus_pipeline.run(spark, medium_dir), results[-1])


@pytest.mark.parametrize("texts", [[], [None, "", "same", "same"]])
def test_pipeline_runs_without_labels(spark, tmp_path, texts):
    docs_df = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    null_labels_df = docs_df.selectExpr(
        "doc_id", "int(NULL) AS quality", "int(NULL) AS toxic"
    )
    null_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    packed = collect_sorted_rows(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "length"
    )
    assert packed == ([(0, 1), (2, 2)] if texts else [])
