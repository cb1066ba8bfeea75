"""Shards of equal row counts that each hold the corpus's mixture of sources."""

from __future__ import annotations

import random
import zlib
from collections import Counter

from clutchspark.llm.sharding import assign_shards

SCHEMA = "doc_id long, text string, source string, shard int"


def test_rows_slots_and_mixture(spark):
    draw = random.Random(10)
    rows = [(i, draw.choice(["x", "größer", "y" * 50]), draw.choice(["hot"] * 8 + ["b", "c", None]), 1) for i in range(5003)]
    rows += [(5003, None, "b", 1), rows[1], rows[1]]
    found = assign_shards(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    counts = Counter(r.shard for r in found)
    assert set(counts) == set(range(40)) and max(counts.values()) - min(counts.values()) <= 1
    assert {(r.shard, r.slot) for r in found} == {(s, k) for s, n in counts.items() for k in range(n)}
    of = Counter(r.source for r in found)
    mixture = Counter((r.shard, r.source) for r in found)
    for shard in range(40):
        for source, n in of.items():
            assert abs(mixture[shard, source] - n / 40) <= len(of)
    texts = {i: t or "" for i, t, *_ in rows}
    for r in found:
        data = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 16, zlib.crc32(data), "rows", None)


def test_few_rows_and_none(spark):
    few = assign_shards(spark.createDataFrame([(1, "a", "s", 0), (2, "b", "s", 0), (3, "c", None, 0)], SCHEMA)).collect()
    assert len({r.shard for r in few}) == 3 and {r.slot for r in few} == {0}
    assert assign_shards(spark.createDataFrame([], SCHEMA)).collect() == []
