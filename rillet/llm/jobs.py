"""The text operators as jobs: each reads its whole table from a folder and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import language, language_model, near_duplicates, nearest, packing, personal_data, quality, repeated_bytes, repeated_passages, subword


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and credentials found in every document."""
    return personal_data.personal_data_digests(_documents(spark, folder))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five rows with the highest inner product for every fiftieth vector."""
    return nearest.highest_products(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(_documents(spark, folder), shingle=4, distance=4)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well the other documents predict each document's words."""
    return language_model.score_documents(_documents(spark, folder))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Base counts and verdict of the quality rules for every document."""
    return quality.quality_verdicts(_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens."""
    return packing.packed_documents(_documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def subword_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's subword ids and of the text decoded from them."""
    return subword.subword_digests(_documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from four fifths of the labelled ones."""
    return language.held_out_languages(_documents(spark, folder))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats an earlier one, and a digest of what is left."""
    return repeated_passages.removed_repeats(_documents(spark, folder))


def repeated_bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of every document repeat an earlier one, and a digest of what is left."""
    return repeated_bytes.removed_bytes(_documents(spark, folder))
