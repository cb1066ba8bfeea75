"""The Jaccard join against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

from clutchspark.llm import jaccard_join
from clutchspark.llm.jaccard_join import near_duplicate_classes


def shingle_set(text: str | None, n: int = 5) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[i:i + n]) for i in range(max(len(words) - n + 1, 1))) if words else frozenset()


def brute_force(rows: list[tuple]) -> dict:
    sets = [shingle_set(text) for _, text in rows]
    links = {i: [j for j in range(len(rows)) if i != j and sets[i] and sets[j]
                 and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])] for i in range(len(rows))}
    found = {}
    for i in links:
        reached, todo = {i}, [i]
        while todo:
            for j in links[todo.pop()]:
                if j not in reached:
                    reached.add(j)
                    todo.append(j)
        found[rows[i]] = (min(rows[j][0] for j in reached), len(links[i]))
    return found


def made_up_texts() -> list[tuple]:
    """Families of texts with a few words changed, chains, copies and odd rows."""
    draw, rows = random.Random(4), []
    vocabulary = [f"w{k}" for k in range(3000)]
    for _ in range(60):
        words = draw.choices(vocabulary, k=draw.choice([30, 120, 400]))
        for _ in range(draw.choice([1, 1, 2, 5, 12])):
            rows.append(" ".join(words))
            words = list(words)
            for _ in range(draw.choice([0, 1, 2, 4])):
                words[draw.randrange(len(words))] = draw.choice(vocabulary)
    rows += [None, None, "", " \t", "one", "one", "Two Words", "two words", "x " * 5000]
    return list(enumerate(rows))


def test_equals_brute_force(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "k", 1.0) for i, t in rows],
                                 "doc_id long, text string, set_key string, path double")
    found = near_duplicate_classes(docs).collect()
    assert len(found) == len(rows)
    text_of = dict(rows)
    assert {(r.doc_id, text_of[r.doc_id]): (r.class_id, r.n_links) for r in found} == brute_force(rows)


def test_large_group_and_repeated_rows(spark):
    """More near copies than one block holds, each different from the next by a word."""
    words = [f"w{k}" for k in range(200)]
    texts = [" ".join([*words[:-1], f"tail{k}"]) for k in range(1300)]
    rows = [(k, t) for k, t in enumerate(texts)] + [(0, texts[0])]
    found = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 1301
    assert {(r.class_id, r.n_links) for r in found} == {(0, 1300)}


def test_recall_holds_in_buckets_split_to_the_end(spark, monkeypatch):
    """Pairs just at the threshold, when every bucket counts as large."""
    monkeypatch.setattr(jaccard_join, "BUCKET_ROWS", 1)
    rows = []
    for k in range(1000):
        shared = [f"s{k}x{i}" for i in range(80)]
        rows += [(2 * k + side, " ".join(shared + [f"own{k}x{side}x{i}" for i in range(10)])) for side in range(2)]
    found = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"), ngram=1).collect()
    assert sum(r.n_links == 1 for r in found) >= 0.985 * len(rows)


def test_rows_without_an_id(spark):
    """They join their copies and near copies, also when no copy has an id."""
    words = [[f"{name}{k}" for k in range(100)] for name in "ab"]
    near = " ".join(words[1][:-1] + ["other"])
    rows = [(7, " ".join(words[0])), (None, " ".join(words[0])), (5, " ".join(words[0])), (None, " ".join(words[1])), (9, near)]
    found = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.class_id, r.n_links) for r in found) == [(0, 5, 2), (0, 9, 1), (5, 5, 2), (7, 5, 2), (9, 9, 1)]


def test_empty_table(spark):
    assert near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).collect() == []
