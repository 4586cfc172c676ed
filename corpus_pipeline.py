"""Pipeline that turns raw documents into packed training sequences.

The stages are toxicity filtering, quality filtering, near-duplicate removal and sequence packing.
Each stage takes the Spark session, the previous stage's output, and the data directory, whose
labelled documents are used to train the two classifiers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackside.llm import queries, simhash
from trackside.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which any window is classified as toxic."""
    return docs.where(
        queries.fit_and_score_toxicity(docs, sf_dir) < queries.CLASSIFICATION_THRESHOLD
    )


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality score is below the classification threshold."""
    return docs.where(
        queries.fit_and_score_quality(docs, sf_dir) >= queries.CLASSIFICATION_THRESHOLD
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each cluster."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build a manifest mapping each document chunk to its position in the training sequences."""
    return queries.build_packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to shared storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
