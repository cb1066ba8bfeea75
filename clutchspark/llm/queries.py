"""The corpus operators applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clutchspark.llm import (
    decontamination, jaccard_join, language, line_runs, mixing, passages, pii, quality, sharding, token_store)
from clutchspark.session import new_run_dir


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def mix_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words taken from each document when sources weigh 1, 2, 3, repeating."""
    return mixing.mix_sources(_table(spark, base_dir, "documents"), mixing.cycling_weights)


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forty shards of equal row counts, each with the corpus's mixture of sources."""
    return sharding.assign_shards(_table(spark, base_dir, "documents"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, base checks and the rule table's verdict on every document."""
    return quality.quality_report(_table(spark, base_dir, "documents"))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document, with offsets."""
    return pii.find_personal_data(_table(spark, base_dir, "documents"))


#: Id written after each document.
END_ID = 2


def encode_documents(spark: SparkSession, base_dir: str, docs: DataFrame | None = None) -> DataFrame:
    """Write all documents as compressed token ids and read them back."""
    path = f"{new_run_dir(spark, 'tokens')}/blocks"
    token_store.write_tokens(_table(spark, base_dir, "documents") if docs is None else docs, path,
                             os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), END_ID)
    return token_store.read_tokens(spark, path)


def _held_out() -> Column:
    """A fifth of the documents, by the CRC of their id, is never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document, learned from four fifths of them."""
    docs = _table(spark, base_dir, "documents")
    model = language.fit_languages(docs.where(~_held_out()))
    return (docs.select("doc_id", _held_out().alias("held_out"),
                        language.language_of(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class of near duplicates of every document and its number of links."""
    return jaccard_join.near_duplicate_classes(_table(spark, base_dir, "documents"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in the documents, one row for each."""
    return decontamination.find_leaks(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return passages.remove_repeated_passages(_table(spark, base_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines dropped from each document because an earlier one has them, and a digest of what is left."""
    left = line_runs.drop_repeated_lines(_table(spark, base_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
