"""Prepare a text corpus for training, in stages that each work on what the one before kept.

The first stages return the columns of documents (doc_id, text, lang, source,
n_chars); the last returns the packed sequences. Between stages the documents
are written as Parquet, so a lost executor costs part of a stage, not the run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlab.llm.columns import numbered
from basketlab.llm.languages import UNKNOWN, learn, predict
from basketlab.llm.near_duplicates import find_near_duplicates
from basketlab.llm.packing import pack_documents
from basketlab.llm.repeated_passages import remove_repeats
from basketlab.llm.secrets import redact_secrets
from basketlab.session import new_run_dir


def _recounted(documents: DataFrame) -> DataFrame:
    return documents.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those too close to two languages to tell.

    The languages are learned from the documents' own labels; a missing label is
    filled in. Without any label, every document that has a letter stays.
    """
    dictionaries = learn(docs)
    plain = numbered(docs, ["doc_id", "text", "lang"])
    found = predict(plain, dictionaries)
    known = F.col("accepted") if dictionaries else F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    guess = F.when(F.col("lang_pred") != UNKNOWN, F.col("lang_pred"))
    return found.where(known).withColumn("lang", F.coalesce("lang", guess)).select(*plain.columns).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates."""
    copies = find_near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that a document with smaller doc_id has too."""
    return _recounted(remove_repeats(docs))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in place of every secret."""
    return _recounted(redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences, with their token ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("languages", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to documents; returns the packed sequences."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
