"""Jobs that run the operators on a data directory with their production settings.

The directory contains ``documents``, ``embeddings`` and ``labels`` as ``<table>.parquet``. Large
outputs, such as token ids, are reported as digests that can be compared across runs.
"""

from __future__ import annotations

import os
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackside.llm import (
    bpe,
    language_model,
    licences,
    neighbours,
    packing,
    quality,
    sharding,
    simhash,
    top_k,
    toxicity,
)
from trackside.llm.licence_templates import FAMILY_NAMES

N_SHARDS = 24
SEQUENCE_TOKENS = 2048
END_ID = 0
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
# Documents scoring at or above this threshold are classified as positive (toxic or high quality).
CLASSIFICATION_THRESHOLD = 0.3

# Brute-force DuckDB reference query for top_inner_products.
TOP_INNER_PRODUCTS_SQL = """
    WITH quantized AS (
        SELECT vec_id, [floor(256 * CAST(x AS DOUBLE)) FOR x IN embedding] AS v
        FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ), scored AS (
        SELECT q.vec_id AS query_id, c.vec_id, CAST(list_dot_product(q.v, c.v) AS BIGINT) AS score
        FROM quantized AS q JOIN quantized AS c ON q.vec_id <> c.vec_id AND len(q.v) = len(c.v)
        WHERE q.vec_id % 50 = 0
    )
    SELECT query_id,
        CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank,
        vec_id, score
    FROM scored
    QUALIFY rank <= 5"""


class HoldoutFold(NamedTuple):
    """Documents held out from training, selected by ``crc32(doc_id) % n_folds == remainder``."""

    n_folds: int
    remainder: int

    def held_out(self) -> Column:
        """Return whether each row's ``doc_id`` is in the fold; false for null ids."""
        checksum = F.crc32(F.col("doc_id").cast("string"))
        return (checksum % self.n_folds).eqNullSafe(self.remainder).alias("held_out")


QUALITY_FOLD = HoldoutFold(5, 0)
LANGUAGE_FOLD = HoldoutFold(5, 1)
TOXICITY_FOLD = HoldoutFold(4, 2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, co-locating identical texts."""
    docs = read_table(spark, data_dir, "documents")
    assigned = sharding.assign_shards(
        docs, N_SHARDS, [F.crc32("text").alias("text_crc32")]
    )
    manifest = assigned.selectExpr(
        "doc_id", "size", "text_crc32", "'bytes' AS law", "shard", "slot"
    )
    # Balancing by size gives no guarantee about a document's assignment when a shard is added.
    return manifest.withColumn("grown_shard", F.lit(None).cast("int"))


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 integer inner products for every 50th vector, quantizing in 1/256 steps."""
    vectors = read_table(spark, data_dir, "embeddings").where(
        top_k.is_finite(F.col("embedding"))
    )
    quantized = vectors.selectExpr(
        "vec_id", "transform(embedding, x -> floor(256 * double(x))) AS embedding"
    )
    return top_k.exact_top_k(quantized.where("vec_id % 50 = 0"), quantized, k=5)


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 approximate nearest neighbours by inner product for every 20th vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors.where("vec_id % 20 = 0"), vectors, k=20
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's position in the training sequences and a checksum of its token ids."""
    path = _tokenizer_path(tokenizer_dir, "word_bpe_49k.json")
    pieces = packing.tokenize_and_split(docs, path, SEQUENCE_TOKENS, END_ID)
    checksummed = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(checksummed, SEQUENCE_TOKENS)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens, returning one row per piece."""
    return build_packing_manifest(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )


def _load_training_set(
    spark: SparkSession, data_dir: str, label_col: str, fold: HoldoutFold
) -> tuple[DataFrame, DataFrame]:
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )
    return read_table(spark, data_dir, "documents"), labels.where(~fold.held_out())


def _predict_labels(docs: DataFrame, score: Column, fold: HoldoutFold) -> DataFrame:
    scored = docs.select("doc_id", fold.held_out(), score.alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= CLASSIFICATION_THRESHOLD).cast("int")
    )


def fit_and_score_quality(docs: DataFrame, data_dir: str) -> Column:
    """Train a quality model on the labelled documents in ``data_dir`` and score ``docs``.

    Text size bucket is the only metadata feature: language and source must not determine quality.
    """
    metadata = [F.expr("floor(log(4, 1 + zeroifnull(octet_length(text))))")]
    training_set = _load_training_set(
        docs.sparkSession, data_dir, "quality", QUALITY_FOLD
    )
    return quality.quality_score(
        docs, quality.fit_quality(*training_set, metadata), metadata
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on 80% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    return _predict_labels(docs, fit_and_score_quality(docs, data_dir), QUALITY_FOLD)


def fit_and_score_toxicity(docs: DataFrame, data_dir: str) -> Column:
    """Train a toxicity model on the labelled documents in ``data_dir`` and score ``docs``."""
    training_set = _load_training_set(
        docs.sparkSession, data_dir, "toxic", TOXICITY_FOLD
    )
    return toxicity.toxicity_score(docs, toxicity.fit_toxicity(*training_set))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, training on 75% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    return _predict_labels(docs, fit_and_score_toxicity(docs, data_dir), TOXICITY_FOLD)


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report licences per document; the base columns describe matches of licence family names."""
    scanned = licences.scan_licences(read_table(spark, data_dir, "documents"))
    family_matches = F.filter(
        "matches", lambda match: match["template"] < len(FAMILY_NAMES)
    )
    return scanned.withColumn("names", family_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(names)) AS n_base",
        "array_min(names.start) AS first_word",
        "array_max(names.start) AS last_word",
        "array_join(sort_array(array_distinct(names.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
        "zeroifnull(array_max(matches.score)) AS score",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a byte-level language model trained on 80% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = LANGUAGE_FOLD.held_out()
    model = language_model.fit_language_model(docs.where(~held_out))
    scored = language_model.score_texts(docs, model)
    return scored.select("doc_id", held_out, *scored.columns[1:])


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id among its near-duplicates."""
    docs = read_table(spark, data_dir, "documents")
    groups = simhash.group_near_duplicates(docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE)
    return groups.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    path = _tokenizer_path(tokenizer_dir, "byte_bpe_50k.json")
    return bpe.encode_texts(read_table(spark, data_dir, "documents"), path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2(bpe.decode_token_ids("ids", path), 256).alias("decoded_sha256"),
    )
