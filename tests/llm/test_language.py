"""Languages of texts that were not learned from."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from clutchspark.llm.language import RIDGE, _ridge, _sample, codewords, fit_languages, language_of


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_languages(docs.where(~held))
    found = docs.where(held & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select(
        "lang", language_of(F.col("text"), model).alias("found"))
    right, rows = found.agg(F.avg((F.col("lang") == F.col("found.lang")).cast("int")), F.count("*")).first()
    assert rows > 100 and right >= 0.95


def test_odd_texts(spark):
    rows = [(k, "the harbour and the river walk along" if k % 2 else "der Hafen und die Brücke über den Fluss", "en" if k % 2 else "de", 1)
            for k in range(40)]
    docs = spark.createDataFrame(rows + [(50, None, "en", 1), (51, "some words", None, 1)],
                                 "doc_id long, text string, lang string, score int")
    model = fit_languages(docs)
    assert model.languages == ("de", "en")
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "123 !?"), (4, "The river " * 50_000), (5, "über die Brücke")],
                                "doc_id long, text string")
    found = {r.doc_id: r.f for r in odd.select("doc_id", language_of(F.col("text"), model).alias("f")).collect()}
    assert [found[k].lang for k in (1, 2, 3)] == ["und"] * 3 and found[1].score == 0
    assert found[4].lang == "en" and found[5].lang == "de"
    assert all(0 <= f.score <= 1 for f in found.values())
    nothing = fit_languages(docs.limit(0))
    assert odd.select(language_of(F.col("text"), nothing).alias("f")).select("f.lang").distinct().collect()[0][0] == "und"


def test_codewords_tell_languages_apart():
    for n in (2, 4, 9, 40):
        codes = codewords(n)
        assert len({tuple(row) for row in codes.tolist()}) == n


def test_ridge_over_rows_or_columns():
    draw = np.random.default_rng(1)
    for shape in ((30, 80), (80, 30)):
        rows, wanted = draw.random(shape, np.float32), draw.random((shape[0], 3), np.float32)
        expected = np.linalg.inv(rows.T @ rows + RIDGE * np.eye(shape[1])) @ rows.T @ wanted
        assert np.allclose(_ridge(rows, wanted), expected, atol=1e-3)


def test_sample_holds_the_lowest_hashes_of_each_language(spark):
    docs = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"),
        F.when(F.col("id") % 100 == 0, "de").otherwise("en").alias("lang"), F.xxhash64("id").alias("h"))
    by_lang = {}
    for row in docs.orderBy("h").collect():
        by_lang.setdefault(row.lang, []).append((row.lang, row.text))
    found = [tuple(row) for row in _sample(docs, 400).collect()]
    assert sorted(found) == sorted(by_lang["en"][:400] + by_lang["de"][:400])
