"""Roles recovered from made-up chat transcripts."""

from __future__ import annotations

import pytest

from clutchspark.llm import chat


@pytest.fixture(scope="module")
def model(spark):
    turns = []  # made-up conversations for the test
    for c in range(40):
        turns += [(c, 0, "system", "You answer questions about the garden in a friendly way."),
                  (c, 1, "user", "When do I plant beans?"), (c, 2, "assistant", "Plant them in May. " * 8),
                  (c, 3, "user", "And peas?"), (c, 4, "assistant", "Peas like it cool. " * 9)]
    return chat.fit_roles(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))


def test_roles_with_and_without_markers(spark, model):
    answer = "Water them in the morning so that the leaves can dry before the night comes. " * 2
    rows = [(1, f"User: How often do I water?\nAssistant: {answer}\nQ: And roses?\nA: {answer}"),
            (2, f"### Human:\nHow often do I water?\n### AI:\n{answer}\nTwo lines."),
            (3, f"User: How often do I water?\n{answer}\nUser: Thanks, and roses?\nAssistant: {answer}"),
            (4, None), (5, ""), (6, "\n \n"), (7, "User: " + "x\n" * 20_000)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, text string, turns int")
    found = {r.conv_id: r for r in chat.format_transcripts(docs, model).collect()}
    roles = {k: [t.role for t in r.turns] for k, r in found.items()}
    assert roles[1] == ["user", "assistant"] * 2
    assert roles[2] == ["user", "assistant"]
    assert roles[3] == ["user", "assistant"] * 2  # the second turn has no marker
    assert roles[4] == roles[5] == roles[6] == []
    assert found[7].n_turns >= 1
    assert found[2].rendered == f"<|user|>\nHow often do I water?\n<|assistant|>\n{answer}\nTwo lines."


def test_first_line_opens_a_turn(model):
    lines = chat.read_lines("User: a?\nwhat now\nAssistant: yes, certainly\nfine?")
    chosen = chat.likeliest_roles(lines, model)
    assert [r for r, _ in chosen][0] == 1 and len(chosen) == 4
    assert chosen[0][1]


def test_empty_table(spark, model):
    assert chat.format_transcripts(spark.createDataFrame([], "conv_id long, text string"), model).collect() == []
