"""Quality counts against a plain Python version."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from clutchspark.llm.quality import quality_report

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text: str | None) -> tuple:
    text = text or ""
    words, seen, places = WORD.findall(text), set(), defaultdict(list)
    for i in range(len(words) - 2):
        places[tuple(words[i:i + 3])].append(i)
    repeated = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(3)}
    duplicates = 0
    for line in text.split("\n"):
        if WORD.search(line):
            duplicates += line in seen
            seen.add(line)
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), duplicates, len(repeated), failed)


def test_equals_plain_python(spark):
    draw = random.Random(5)
    alphabet = ["der", "the", "Straße", "a", "#", "x y", " ", "🙂", "<b>", "$5", "it's"]
    texts = [None, "", " ", "\n\n", "a", "a a", "a a a", "a a a a", "b c d " * 20_000]
    for _ in range(300):
        parts = [draw.choice(alphabet) + draw.choice([" ", "\n", "\t", "\r\n", "  ", "\x0b", "\x1f"])
                 for _ in range(draw.randint(0, 200))]
        texts.append("".join(parts) * draw.choice([1, 1, 2]))
    rows = [(i, t, 0) for i, t in enumerate(texts)]
    found = quality_report(spark.createDataFrame(rows, "doc_id long, text string, words int")).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == counts(
            texts[r.doc_id]), texts[r.doc_id]
        assert not (r.kept and r.base_failed)


def test_rules(spark):
    draw = random.Random(6)
    prose = " ".join(draw.choice(["the", "of", "river", "stone", "walks", "evening", "harbour", "green", "and"]) + draw.choice(["", "s", "er", "ing"]) for _ in range(120))
    rows = [(1, prose + " the end of the day"), (2, " ".join(f"%{k}%" for k in range(100)))]
    found = {r.doc_id: r for r in quality_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].kept and found[1].broken == []
    assert not found[2].kept and "symbols" in found[2].broken
    assert quality_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_prose_in_other_languages(spark):
    """Made-up Swedish and Russian prose stays, a list of long keywords goes."""
    draw = random.Random(7)
    words = {"sv": "och att det är på en hus vatten gammal vägen springer staden", "ru": "и в не на он дом вода старый дорога бежит город вечер",
             "keys": "keyboard monitor printer scanner router camera speaker charger adapter battery"}
    rows = [(k, " ".join(draw.choice(words[name].split()) for _ in range(150))) for k, name in enumerate(words)]
    found = quality_report(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert ["stop_words" in r.broken for r in found] == [False, False, True]
