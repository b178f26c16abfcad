"""The training-data operators over a folder of tables: functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kempt.llm import bpe, filter_audit, inner_product, language, lexical_search, licenses, line_dedup
from kempt.llm import near_duplicates, nearest, packing
from kempt.llm import personal_data as personal
from kempt.llm import repeated_passages as passages
from kempt.llm import resharding
from kempt.session import new_run_id, work_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_dir() -> str:
    """The folder of vocabulary files, from the environment."""
    return os.environ["TOKENIZER_DIR"]


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document."""
    return personal.personal_data(_table(spark, folder, "documents"))


def license_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return licenses.licenses(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    return passages.without_repeats(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens lie in sequences of 1024, with a checksum of each piece."""
    packed = packing.pack(_table(spark, folder, "documents"), tokenizer_dir())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def even_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents moved from 12 shards by id to 16 of nearly equal bytes, with the fewest bytes moved."""
    old = F.crc32(F.coalesce("doc_id", F.lit(-1)).cast("string")) % 12
    docs = resharding.rewrite(_table(spark, folder, "documents"), old, work_path(spark, "shards", new_run_id()), 16)
    return docs.select(
        "doc_id",
        resharding.size("text").alias("size"),
        resharding.checksum("text").alias("text_crc32"),
        F.lit("bytes").alias("law"),
        F.col("_shard").alias("shard"),
        F.col("_slot").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        F.col("_old_shard").alias("old_shard"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles, directly or in a chain."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), percent=85, width=4)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings found for every hundredth."""
    return nearest.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def highest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings with the highest inner product for every fiftieth."""
    return inner_product.highest_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text that they decode to, as digests."""
    encoded = bpe.encode(_table(spark, folder, "documents"), tokenizer_dir())
    return bpe.decode(encoded, tokenizer_dir()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from labelled ones that are not held out."""
    docs = _table(spark, folder, "documents")
    held = language.held_out(F.col("doc_id"))
    found = language.identify(docs, language.fit(docs.where(~held)))
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score", "nats_per_byte")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from the documents of each language, in every order."""
    return filter_audit.audit(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that match each benchmark item best by its words."""
    return lexical_search.ranked(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more documents have, as a digest."""
    docs = line_dedup.without_common_lines(_table(spark, folder, "documents"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
