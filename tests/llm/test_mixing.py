"""Apportionment against its definition, and what a mixture must keep to."""

from __future__ import annotations

import random

from clutchspark.llm import mixing


def test_highest_quotients_by_definition():
    draw = random.Random(1)
    for _ in range(50):
        targets = [draw.choice([0, draw.random() * 100]) for _ in range(draw.randint(1, 8))]
        blocks, held = draw.randint(0, 60), [0] * len(targets)
        for _ in range(blocks if sum(targets) else 0):
            i = max(range(len(targets)), key=lambda k: (targets[k] / (2 * held[k] + 1), -k))
            held[i] += 1
        assert mixing.sainte_lague(targets, blocks) == held


def test_capped_targets_share_the_excess():
    assert mixing.capped_targets([10, 1000, 1000], [10, 1, 1], 600) == [30, 285, 285]
    assert mixing.capped_targets([10, 10], [1, 1], 1000) == [30, 30]
    assert mixing.capped_targets([0, 5], [1, 1], 5) == [0, 5]
    assert mixing.capped_targets([], [], 0) == []


def test_mixture_meets_targets(spark):
    draw = random.Random(2)
    rows = [(i, "word " * draw.randint(0, 60), draw.choice(["a", "a", "a", "b", "c", None]), 0) for i in range(3000)]
    rows += [(3000, None, "a", 0), (3001, "", "b", 0), (7, rows[7][1], rows[7][2], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, total int")
    found = mixing.mix_sources(docs, mixing.cycling_weights).collect()
    assert len(found) == len(rows)
    assert all(0 <= r.taken <= 3 * r.size for r in found)
    assert all(sum(p.words for p in r.pieces) == r.taken for r in found)
    by_source = {}
    for r in found:
        by_source.setdefault(r.source, []).append(r)
    for members in by_source.values():
        assert {r.source_size for r in members} == {sum(r.size for r in members)}
        assert abs(sum(r.taken for r in members) - members[0].target) <= 2 * mixing.BLOCK_WORDS
    # Every shard holds the sources in the same proportions.
    total = sum(members[0].target for members in by_source.values())
    for source, members in by_source.items():
        for shard in range(40):
            words = sum(p.words for r in members for p in r.pieces if p.shard == shard)
            assert abs(words - members[0].target / 40) <= 3 * mixing.BLOCK_WORDS, (source, total)
    again = mixing.mix_sources(docs.repartition(7), mixing.cycling_weights).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in found)


def test_no_words_and_no_rows(spark):
    schema = "doc_id long, text string, source string"
    blank = spark.createDataFrame([(1, None, None), (2, "", "a")], schema)
    assert {(r.doc_id, r.size, r.taken) for r in mixing.mix_sources(blank, mixing.cycling_weights).collect()} == {
        (1, 0, 0), (2, 0, 0)}
    assert mixing.mix_sources(spark.createDataFrame([], schema), mixing.cycling_weights).collect() == []
