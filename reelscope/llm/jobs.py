"""Corpus jobs with production settings, each a function of a session and a folder of Parquet tables.

Tokenizer files lie in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm import (
    fingerprints, licenses, main_text, mixing, overlap_join, packing, quality, repeats, token_files, top_k, toxicity,
    vector_codes,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, expected_grade (0 to 2), pass_chance and keep for every document."""
    docs = _table(spark, folder, "documents")
    model = quality.train_grades(docs, quality.usefulness(_table(spark, folder, "labels")))
    graded = quality.grade_texts(docs.select("doc_id", "text"), model).drop("text")
    return graded.withColumn("keep", graded["pass_chance"] >= 0.5)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 1,024 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, held_out, score, predicted for every document."""
    return toxicity.toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles."""
    return overlap_join.link_similar(_table(spark, folder, "documents"), width=4, percent=85)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix of the sources takes from each document."""
    return mixing.mixture(_table(spark, folder, "documents"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    pages = _table(spark, folder, "pages")
    return main_text.extract_main_text(pages, main_text.train_labeller(pages))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a copy whose last quarter is replaced."""
    return fingerprints.fingerprint_edits(_table(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The license notice each document carries, if any."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best partners of every twentieth embedding among all others."""
    return top_k.nearest_embeddings(_table(spark, folder, "embeddings"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """What the written token files hold for every document."""
    return token_files.token_files_round_trip(spark, _table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Four one-byte codes for every embedding, with their errors."""
    return vector_codes.vector_code_report(_table(spark, folder, "embeddings"))


def unique_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 20-word passages that appeared earlier."""
    kept = repeats.remove_repeats(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
