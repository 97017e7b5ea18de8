"""The operators applied to whole tables: each function takes a session and the
folder that holds ``documents.parquet`` and ``pages.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.byte_bpe import encode_bytes
from fleetlake.llm.exact_dedup import exact_copies
from fleetlake.llm.html_text import extract_pages
from fleetlake.llm.language import identify_language
from fleetlake.llm.licenses import scan_licenses
from fleetlake.llm.packing import pack_documents
from fleetlake.llm.pii import KINDS, find_personal_data, in_order
from fleetlake.llm.repeats import remove_repeats
from fleetlake.llm.sharding import shard_documents
from fleetlake.llm.simhash import near_duplicates


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which row of each group of equal texts stays: the one with the largest id."""
    return exact_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"), keep="largest")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=False)


def byte_tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-level tokens and of what they decode to."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = encode_bytes(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return found.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def identified_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, from its text, declared language and source."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return identify_language(docs, docs["lang"], docs["source"]).drop("text_hash")


def personal_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of finds of each kind, and all places of personal data, per document."""
    found = find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    counts = [F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(in_order(F.col("base")), 256).alias("base_sha256"),
        in_order(F.concat("base", "learned")).alias("spans"),
    )


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names, with the places of the commonest phrases."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("statements")


def main_text_of_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    return extract_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that stand elsewhere."""
    found = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 40 shards of nearly equal size that keep equal texts together."""
    found = shard_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), 40)
    # How documents were dealt out, and where they would go with a shard more: only ids and shard count could say that.
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
