"""From raw documents to token files: five stages, each written before the next reads it.

``STAGES`` lists (name, function); a function takes ``(spark, docs, base_dir)``
and returns the documents it keeps, with their columns. The last returns one
row for each document written. ``run`` applies them to the ``documents`` table
of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clutchspark.llm import decontamination, jaccard_join, language, mixing, queries
from clutchspark.session import cut_lineage

#: A text is rejected when no language is likelier than all others together.
LEAST_LANGUAGE_SCORE = 0.5


def _free(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def keep_known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop texts without a letter and those that fit no single language.

    Where no row says its language there is nothing to learn from, and every
    text with a letter stays.
    """
    model = language.fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.language_of(F.col("text"), model)
    return docs.where(found["score"] >= LEAST_LANGUAGE_SCORE)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of each class of near duplicates keep the document with the smallest id."""
    classes = jaccard_join.near_duplicate_classes(docs)
    kept_id, text_hash = _free(docs, "kept_id"), _free(docs, "text_hash")
    first = (classes.where(F.col("doc_id").eqNullSafe(F.col("class_id")))
             .select(F.col("doc_id").alias(kept_id)).distinct())
    return (docs.withColumn(text_hash, F.xxhash64("text"))
            .join(first, F.col("doc_id").eqNullSafe(F.col(kept_id)), "left_semi")
            .dropDuplicates(["doc_id", text_hash]).drop(text_hash))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also with a few words edited."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def mix_by_source(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Bring the sources near weights that lift small ones; a document used again is repeated."""
    mixed = mixing.mix_sources(docs, mixing.tempered_weights)
    mixed_id, times = _free(docs, "mixed_id"), _free(docs, "times")
    uses = (mixed.where("size > 0").groupBy(F.col("doc_id").alias(mixed_id))
            .agg(F.round(F.sum("taken") / F.sum("size")).cast("int").alias(times)).where(F.col(times) > 0))
    return (docs.join(uses, F.col("doc_id").eqNullSafe(F.col(mixed_id)))
            .withColumn(times, F.explode(F.sequence(F.lit(1), F.col(times)))).select(docs.columns))


def write_token_ids(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Write the documents as compressed token ids; one row for each as read back."""
    return queries.encode_documents(spark, base_dir, docs)


STAGES = [
    ("language", keep_known_language),
    ("near duplicates", keep_one_of_each_class),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mixture", mix_by_source),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``<base_dir>/documents.parquet``; one row for each document in the token files."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, base_dir))
    return docs
