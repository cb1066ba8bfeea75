"""Repeated passages are cut from all but the earliest place, with true offsets."""

from __future__ import annotations

from clutchspark.llm.passages import remove_repeated_passages

# Made-up prose: every sentence has eight words and its own numbers.
SENTENCES = [" ".join(f"word{k}x{i}" for i in range(8)) + "." for k in range(200)]
SHARED = " ".join(SENTENCES[:8])


def cut(spark, rows, schema="doc_id long, text string"):
    return remove_repeated_passages(spark.createDataFrame(rows, schema)).collect()


def test_keeps_the_first_and_cuts_the_rest(spark):
    rows = [(5, SENTENCES[20] + " " + SHARED + " " + SENTENCES[21]), (3, "Größe 🙂 zählt.\n" + SHARED.upper() + "\n" + SENTENCES[22]),
            (9, " ".join(SENTENCES[30:45])), (10, SHARED), (11, None), (12, ""), (13, "short phrase."), (14, "short phrase.")]
    found = {r.doc_id: r for r in cut(spark, [(*r, 1) for r in rows], "doc_id long, text string, digest int")}
    texts = dict(rows)
    for doc_id in (3, 9, 13, 14, 12):  # the earliest holder, and texts without a shared passage
        assert found[doc_id].kept_text == texts[doc_id] and found[doc_id].removed == []
    assert found[11].kept_text is None and found[11].n_removed == 0
    assert found[10].kept_text.strip() == ""
    assert found[5].kept_text.split() == (SENTENCES[20] + " " + SENTENCES[21]).split()
    (span,) = found[5].removed
    assert texts[5][span.start:span.end] == SHARED and span.first_id == "3"


def test_repeat_inside_one_text(spark):
    (row,) = cut(spark, [(1, SHARED + "\n" + SENTENCES[50] + "\n" + SHARED)])
    assert row.kept_text.split() == (SHARED + " " + SENTENCES[50]).split()


def test_run_inside_long_sentences(spark):
    """Made-up texts of one sentence each, which share 51 words in their middle."""
    def words(name, n):
        return [f"{name}n{i}" for i in range(n)]
    rows = []
    for k in range(60):
        shared = words(f"shared{k}", 51)
        rows += [(2 * k + i, " ".join(words(f"a{k}x{i}", 30 + k) + shared + words(f"b{k}x{i}", 30))) for i in range(2)]
    texts = dict(rows)
    for r in cut(spark, rows):
        if r.doc_id % 2 == 0:
            assert r.kept_text == texts[r.doc_id]
            continue
        (span,) = r.removed
        gone = texts[r.doc_id][span.start:span.end].split()
        assert len(gone) >= 25 and all(w.startswith("shared") for w in gone)


def test_one_word_repeated_keeps_a_passage(spark):
    (row,) = cut(spark, [(1, "ha " * 60)])
    assert row.kept_text.split() == ["ha"] * 25


def test_repeated_rows_and_empty_table(spark):
    assert [r.kept_text for r in cut(spark, [(1, SHARED), (1, SHARED)])] == [SHARED, SHARED]
    assert cut(spark, []) == []


def test_equals_a_comparison_of_all_runs(spark):
    """Of made-up texts of few words, a word stays unless a run of words around it is found earlier."""
    import random

    draw, least = random.Random(4), 4
    words = [f"w{k}" for k in range(12)]
    blocks = [[draw.choice(words) for _ in range(40)] for _ in range(5)]
    rows = []
    for k in range(40):
        own = [f"own{k}x{i}" for i in range(60)]
        a, b = sorted(draw.sample(range(41), 2))
        rows.append((k, " ".join(own[:30] + draw.choice(blocks)[a:b] + own[30:])))
    found = {r.doc_id: r.kept_text.split() for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), least).collect()}
    seen = set()
    for doc_id, text in rows:
        said = text.split()
        runs = [tuple(said[i:i + least]) for i in range(len(said) - least + 1)]
        repeated = {j for i, run in enumerate(runs) if run in seen or run in runs[:i] for j in range(i, i + least)}
        gone = len(said) - len(found[doc_id])
        # Nothing goes that no earlier run holds, and of a long shared run at most the ends stay.
        assert gone <= len(repeated)
        assert [w for w in found[doc_id] if w.startswith("own")] == [w for w in said if w.startswith("own")]
        longest = max((len(r) for r in "".join("x" if i in repeated else " " for i in range(len(said))).split()), default=0)
        if longest >= 2 * 12 + least:
            assert gone > 0
        seen.update(runs)
