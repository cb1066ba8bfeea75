"""Near words, forms and roots equal those of a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from clutchspark.llm import spelling


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns a into b, tried place by place."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(found):
    n = Counter(w for w in found if w)
    n = {w: k for w, k in n.items() if k >= spelling.LEAST_COUNT}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= spelling.FORM_RATIO * n[w] else None
    rows = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n[w], len(near[w]), n[form[w]] if form[w] else None))
    return rows


def found_words(seed: int) -> list[str]:
    """Made-up words of few letters, so that many are near each other, some of them frequent."""
    draw = random.Random(seed)
    words = ["".join(draw.choice("abé") for _ in range(draw.randint(1, 9))) for _ in range(900)]
    words += ["aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "x" * 3000, "x" * 2999 + "y", "日本語日本語日", "日本語日本語月", "🙂🙂🙂🙂🙂🙂🙂", "🙂🙂🙂🙂🙂🙂"]
    return [w for w in words for _ in range(draw.choice([1, 2, 2, 3, 30, 400]))] + ["", None]


@pytest.mark.parametrize("tile", [spelling.TILE_CHARACTERS, 40])
def test_equals_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling, "TILE_CHARACTERS", tile)
    found = found_words(tile)
    rows = spark.createDataFrame([(w, 1, "x") for w in found], "word string, n int, form string")
    got = [tuple(r) for r in spelling.spelling_variants(rows).collect()]
    expected = plain(found)
    assert len(got) == len(expected) and set(got) == expected
    assert sum(r[1] is not None and r[1] != r[2] for r in expected) > 3  # chains of several forms


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "The GRÜNEwald-strasse, x Éclairs! ×÷×÷×÷×"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in spelling.letter_runs(docs).collect()] == [
        (1, "grÜnewald"), (1, "strasse"), (1, "Éclairs"), (1, "×÷×÷×÷×")]


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).collect() == []
