"""The tree equals one built from the texts of all rebuilt conversations."""

from __future__ import annotations

import hashlib
import random

import pytest

from clutchspark.llm import prefix_trie


def plain(turns, branches):
    own = {}
    for conv_id, turn, role, text in sorted(turns, key=lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")):
        if conv_id is not None:
            own.setdefault(conv_id, []).append((role or "", text or ""))
    whole = {c: tuple(own.get(base, [])[:head] + own.get(c, [])[head:]) for c, base, head in branches}
    members = {}
    for c, said in whole.items():
        for d in range(len(said) + 1):
            members.setdefault(said[:d], []).append(c)
    rows = []
    for node, inside in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ends = ",".join(str(c) for c in sorted(inside) if whole[c] == node)
        rows.append((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside),
                     sum(n[:-1] == node for n in members if n),
                     sum(not any(m[:-1] == n for m in members if m) for n in below),
                     sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def found(df):
    return sorted(map(tuple, df.collect()), key=repr)


def made_up_turns(seed):
    """Made-up turns of few distinct texts, so that conversations share beginnings."""
    draw = random.Random(seed)
    texts, roles = ["yes", "no thanks", "", None, "tell me\tmore \n", "é 🙂"], ["user", "assistant", None]
    turns = [(c, draw.choice([None, *range(6)]), draw.choice(roles[:2]), draw.choice(texts[:3]))
             for c in range(60) for _ in range(draw.choice([1, 2, 3, 4, 5]))]
    turns += [(c, k, "user", t) for c in (70, 71) for k, t in enumerate(texts)]
    turns += [(80, k, None, f"turn {k % 3}") for k in range(90)]  # one long conversation
    return turns + [turns[0], (None, 1, "user", "made-up turn of no conversation")]


@pytest.mark.parametrize("depths", [prefix_trie.DEPTHS, 7])
def test_equals_plain_tree(spark, monkeypatch, depths):
    monkeypatch.setattr(prefix_trie, "DEPTHS", depths)
    turns = made_up_turns(depths)
    ids = sorted({t[0] for t in turns if t[0] is not None})
    branches = [(c, random.Random(c).choice([*ids, 999]), c % 5) for c in ids]
    rows = spark.createDataFrame([(*t, 0) for t in turns], "conv_id long, turn int, role string, text string, depth int")
    links = spark.createDataFrame(branches, "conv_id long, base_id long, head int")
    assert found(prefix_trie.prefix_trie(rows, links)) == plain(turns, branches)
    assert found(prefix_trie.prefix_trie(rows)) == plain(turns, [(c, c, 0) for c in ids])


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie.prefix_trie(turns).collect() == []
