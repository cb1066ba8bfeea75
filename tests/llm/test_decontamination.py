"""Benchmark search against the edit distance of every item to every text."""

from __future__ import annotations

import random

from clutchspark.llm.decontamination import EDIT_SHARE, MIN_WORDS, find_leaks, without_leaks


def edits_inside(item: list[str], text: list[str]) -> int:
    """Fewest edits that turn ``item`` into some part of ``text``, by the plain recurrence."""
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        last, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (word != other)))
    return min(row)


def test_equals_brute_force(spark):
    draw = random.Random(3)
    vocabulary = [f"w{k}" for k in range(800)]
    items = [(k, draw.choices(vocabulary, k=draw.choice([5, 9, 20, 60]))) for k in range(30)]
    texts = []
    for k in range(150):
        words = draw.choices(vocabulary, k=draw.randint(0, 150))
        if k % 2:  # made-up leak: an item with some words changed, dropped or added
            leak = list(draw.choice(items)[1])
            for _ in range(draw.randint(0, max(1, len(leak) // 8))):
                at = draw.randrange(len(leak))
                leak[at:at + draw.randint(0, 1)] = draw.choices(vocabulary, k=draw.randint(0, 1))
            at = draw.randint(0, len(words))
            words[at:at] = leak
        texts.append((k, words))
    expected = {(d, i) for d, words in texts for i, item in items
                if edits_inside(item, words) <= (int(EDIT_SHARE * len(item)) if len(item) >= MIN_WORDS else 0)}
    odd = [(900, None, "x"), (901, "", "x"), (902, " ".join(vocabulary * 20), "x")]
    docs = spark.createDataFrame([(d, " ".join(w), "x") for d, w in texts] + odd, "doc_id long, text string, leak string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items] + [(98, None), (99, "")],
                                      "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()}
    assert found <= expected
    assert len(found) >= 0.98 * len(expected) > 50
    kept = {r.doc_id for r in without_leaks(docs, benchmark).collect()}
    assert kept == {d for d, *_ in docs.collect()} - {d for d, _ in found}


def test_items_of_any_length_at_the_edit_limit(spark):
    """Made-up items, each copied with as many words replaced as is allowed."""
    draw = random.Random(11)
    items, texts = [], []
    for size in (1, 5, 8, 60, 160, 320, 640):
        for k in range(60):
            item = [f"s{size}k{k}w{i}" for i in range(size)]
            copy = list(item)
            for at in draw.sample(range(size), int(EDIT_SHARE * size) if size >= MIN_WORDS else 0):
                copy[at] = f"other{draw.random()}"
            items.append((len(items), " ".join(item)))
            texts.append((len(texts), " ".join(["before"] * 30 + copy + ["after"] * 30), size))
    found = {(r.doc_id, r.item_id) for r in find_leaks(
        spark.createDataFrame(texts, "doc_id long, text string, size int").repartition(8),
        spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert all(d == i for d, i in found)
    for size in {t[2] for t in texts}:
        assert sum((d, d) in found for d, _, s in texts if s == size) >= 0.98 * 60, size


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g h i j")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_leaks(docs, none).collect() == []
    assert without_leaks(docs, none).count() == 1
    assert find_leaks(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).collect() == []
