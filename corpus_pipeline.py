"""From raw documents to packed training sequences, stage by stage."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.exact_dedup import drop_exact_copies
from fleetlake.llm.language import keep_known_languages
from fleetlake.llm.packing import pack_documents
from fleetlake.llm.pii import mask_personal_data
from fleetlake.llm.simhash import drop_near_duplicates
from fleetlake.session import checkpoint_dir


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents whose text is in no known language."""
    return keep_known_languages(docs, docs["lang"], docs["source"])


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the copy with the largest id of each text."""
    return drop_exact_copies(docs, keep="largest")


def distinct_contents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return drop_near_duplicates(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document and their places in sequences of 2,048."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


#: All but the last return the columns of the documents that they are given.
STAGES = [
    ("language", known_languages),
    ("exact copies", distinct_texts),
    ("near copies", distinct_contents),
    ("personal data", without_personal_data),
    ("packing", sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Takes ``documents.parquet`` through all stages and returns the packed pieces.

    Each stage's result is written as Parquet to a new folder beside the
    checkpoints, so a lost executor never sends the work back to an earlier stage.
    """
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
