"""Lines that earlier documents hold are dropped, whatever the batches, as a plain loop does it."""

from __future__ import annotations

import random

from clutchspark.llm import line_runs

BLANKS = " \t\n\x0b\x0c\r"


def plain(rows, least=line_runs.LEAST_CHARACTERS):
    """Row by row: the text left, its lines before and the lines dropped."""
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))

    order = lambda i: (i is not None, i)
    owner = {}
    for doc_id, text in rows:
        for k in map(key, (text or "").split("\n")):
            owner[k] = min(owner.get(k, doc_id), doc_id, key=order)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [l for l in lines if len(key(l)) < least or owner[key(l)] == doc_id]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


def found(df):
    return sorted(map(tuple, df.select("doc_id", "kept_text", "n_lines", "n_dropped").collect()), key=repr)


def test_equals_a_plain_loop(spark):
    draw = random.Random(5)
    pool = [f"{w} line number {k}" for k in range(30) for w in ("Common", "ÉCOLE", "école")]
    pool += ["", "  ", "short", "ten chars!", "\tTEN CHARS!\r", "x" * 5000, "nine char", "🙂" * 10]
    rows = [(i, "\n".join(draw.choice(pool) for _ in range(draw.randint(1, 12)))) for i in range(120)]
    rows += [(7, "Common line number 3\nmade up for row seven"), (7, rows[7][1]), (None, "Common line number 4\nonly here, no id"),
             (None, None), (500, None), (501, ""), (502, "\n\n"), (-3, "common line number 5")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, place int, lines string")
    expected = plain(rows)
    assert sum(r[3] for r in expected) > 300
    assert found(line_runs.drop_repeated_lines(docs)) == expected
    assert found(line_runs.drop_repeated_lines(docs, batches=1)) == expected


def test_runs_are_merged_and_removed(spark):
    seen = line_runs.SeenLines(spark, buckets=3)
    rows = [(k, f"line that comes once {k}\nline that comes again") for k in range(2 * line_runs.FANOUT + 2)]
    for row in rows:
        (kept,) = line_runs.drop_seen_lines(spark.createDataFrame([row], "doc_id long, text string"), seen).collect()
        assert kept.n_dropped == (row[0] > 0)
        assert all(len(level) <= line_runs.FANOUT for level in seen.levels)
    assert len(seen.levels) == 2
    names = set(sum(seen.levels, []))
    assert names <= {t.name for t in spark.catalog.listTables()}
    seen.close()
    assert not names & {t.name for t in spark.catalog.listTables()}


def test_empty_table(spark):
    assert line_runs.drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
