"""Each stage of the corpus pipeline on odd rows: nulls, blanks, repeats, no labels, clashing columns."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline as pipeline
from clutchspark.session import new_run_dir

COLUMNS = "doc_id long, text string, lang string, source string, text_hash string, times int, kept_id int, mixed_id int"
ENGLISH = "the river walks slowly past old houses while people talk about their long day and bright evening light".split()
GERMAN = "der fluss zieht langsam an alten häusern vorbei während leute über ihren langen tag und das licht sprechen".split()


def prose(seed: int, words: list[str], n: int = 60) -> str:
    """Made-up prose; every third word is unique to the text."""
    draw = random.Random(seed)
    return " ".join(draw.choice(words) + (f"x{seed}y{i}" if i % 3 == 0 else "") for i in range(n))


def table(spark, texts, labelled=True):
    rows = [(k, t, ("en" if k % 2 else "de") if labelled else None, "ab"[k % 2], "own", 7, 8, 9) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def folder(spark):
    path = new_run_dir(spark, "pipeline-test")
    item = "which made up question about the harbour could ever have such a long and winding answer"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, item


TEXTS = [prose(k, ENGLISH if k % 2 else GERMAN) for k in range(40)]


def kept(stage, spark, docs, path):
    found = stage(spark, docs, path)
    assert found.columns == docs.columns
    rows = found.collect()
    assert all((r.text_hash, r.times, r.kept_id, r.mixed_id) == ("own", 7, 8, 9) for r in rows)
    return sorted(r.doc_id for r in rows)


@pytest.mark.parametrize("labelled", [True, False])
def test_language_keeps_every_text_with_a_letter(spark, folder, labelled):
    docs = table(spark, TEXTS + [None, "", " \n", "12 34 !"], labelled)
    assert kept(pipeline.keep_known_language, spark, docs, folder[0]) == list(range(40))


def test_one_of_each_class_stays(spark, folder):
    docs = table(spark, TEXTS + [TEXTS[3], TEXTS[4] + " end", None, ""])
    docs = docs.union(docs.where("doc_id = 5"))
    assert set(range(40)) <= set(found := kept(pipeline.keep_one_of_each_class, spark, docs, folder[0]))
    assert 40 not in found and 41 not in found and len(found) == len(set(found))


def test_texts_with_benchmark_items_go(spark, folder):
    path, item = folder
    docs = table(spark, [*TEXTS[:5], TEXTS[5] + " " + item, None, ""])
    assert kept(pipeline.drop_benchmark_leaks, spark, docs, path) == [0, 1, 2, 3, 4, 6, 7]


def test_mixture_repeats_or_drops_whole_documents(spark, folder):
    docs = table(spark, TEXTS + [None, ""])
    found = kept(pipeline.mix_by_source, spark, docs, folder[0])
    assert set(found) <= set(range(40)) and len(found) >= 30


def test_stages_take_empty_tables(spark, folder):
    for _, stage in pipeline.STAGES[:-1]:
        assert kept(stage, spark, table(spark, TEXTS[:1]).limit(0), folder[0]) == []


def test_run_writes_what_the_stages_keep(spark, folder):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    path, item = folder
    table(spark, [*TEXTS, TEXTS[0], item, None]).write.parquet(f"{path}/documents.parquet")
    ids = {r.doc_id for r in pipeline.run(spark, path).collect()}
    assert ids <= set(range(40)) and len(ids) >= 30
