"""Prepare documents for training a language model, in stages that are each stored as Parquet.

Every stage takes what the one before kept, and all but the last return the columns of `documents`.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import language, near_duplicates, packing, personal_data, repeated_passages
from rillet.llm.shared import write_once

#: Documents whose best language scores less have no language that can be told.
LEAST_SCORE = 0.5
#: Columns that stages read or change.
WORKED_ON = ("doc_id", "text", "lang", "n_chars")


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents whose language can't be told; fill in `lang` where it is null."""
    found = language.identify(_set_aside(docs), language.train(docs)).where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_SCORE))
    return _bring_back(found.withColumn("lang", F.coalesce("lang", "lang_pred")), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group, that with the smallest id; ones without an id come last."""
    return near_duplicates.first_of_groups(docs, shingle=4, distance=4)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages that an earlier document has; documents of which nothing is left go."""
    left = repeated_passages.remove_repeats(_set_aside(docs)).where("n_removed = 0 OR n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return _bring_back(_with_text(left, text), docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of personal data or credential in its place."""
    masked = personal_data.mask(personal_data.find_personal_data(_set_aside(docs)))
    return _bring_back(_with_text(masked, F.col("text")), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 1024 tokens, and its token ids' checksum."""
    return packing.packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _set_aside(docs: DataFrame) -> DataFrame:
    """Put all columns that no stage works on into one, `others`, where no operator's new columns replace them."""
    others = [c for c in docs.columns if c not in WORKED_ON]
    return docs.select(*[c for c in docs.columns if c in WORKED_ON], *([F.struct(*others).alias("others")] if others else []))


def _bring_back(done: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of `docs` again, after :func:`_set_aside`."""
    return done.select(*[c if c in WORKED_ON else F.col("others")[c].alias(c) for c in docs.columns])


def _with_text(docs: DataFrame, text) -> DataFrame:
    """Replace the text and the number of its characters."""
    docs = docs.withColumn("text", text)
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_once(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
