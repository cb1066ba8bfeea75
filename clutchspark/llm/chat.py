"""Recovering who speaks in chat transcripts, and writing them in one form.

A transcript is plain text whose lines may name the speaker in many ways, or
not at all. A hidden Markov model has one state per role; a line is observed as
its speaker marker and a few features (length, a question). How roles follow
each other and what their lines look like is counted from labelled turns.
Viterbi's algorithm gives the likeliest roles, and neighbouring lines of one
role become a turn.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
#: Names by which transcripts mark each role.
MARKERS = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "customer", "question", "q", "me", "prompter"),
    "assistant": ("assistant", "ai", "bot", "agent", "answer", "a", "model"),
}
_ROLE_OF = {name: k for k, role in enumerate(ROLES) for name in MARKERS[role]}
_MARKED = re.compile(
    r"^[\s#>*\[(<|_-]{0,8}(" + "|".join(sorted(_ROLE_OF, key=len, reverse=True)) + r")[\s*\])>|_]{0,4}(?::|>|\||-\s)[\s*_]{0,4}", re.I)
_BARE = re.compile(r"^\s{0,4}(?:[#>*\[(<|_-]{1,4}\s?)(" + "|".join(_ROLE_OF) + r")[\s*\])>|_:]{1,5}$", re.I)

#: Chance that a marker names its role rightly, and that a new turn has a marker.
MARKER_TRUST, NEW_TURN_MARKED = 0.97, 0.9
LENGTHS = (20, 80, 200, 500)
UNKNOWN_NEXT = 1e-3


@dataclass(frozen=True)
class RoleModel:
    """Log chances: of the first role, of the next turn's role, of going on, and of each line feature."""

    first: np.ndarray
    following: np.ndarray
    go_on: np.ndarray
    features: np.ndarray


def line_feature(line: str) -> int:
    """Length class of a line, and whether it asks something."""
    return sum(len(line) > n for n in LENGTHS) * 2 + line.rstrip().endswith("?")


def fit_roles(turns: DataFrame) -> RoleModel:
    """Count roles and line features in ``turns`` (conv_id, turn, role, text)."""
    known = turns.where(F.col("role").isin(*ROLES) & F.col("text").isNotNull())
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    pairs = (known.select("role", F.lag("role").over(order).alias("before")).groupBy("before", "role").count().collect())
    length = F.length("line")
    feature = (sum(((length > n).cast("int") for n in LENGTHS), F.lit(0)) * 2
               + F.rtrim("line").endswith("?").cast("int"))
    lines = (known.select("role", F.explode(F.split("text", "\n")).alias("line"))
             .groupBy("role", feature.alias("feature")).count().collect())
    first, following = np.ones(3), np.ones((3, 3)) * UNKNOWN_NEXT
    features, n_turns = np.ones((3, 2 * len(LENGTHS) + 2)), np.ones(3)
    for row in pairs:
        to = ROLES.index(row["role"])
        n_turns[to] += row["count"]
        if row["before"] is None:
            first[to] += row["count"]
        else:
            following[ROLES.index(row["before"]), to] += row["count"]
    for row in lines:
        features[ROLES.index(row["role"]), row["feature"]] += row["count"]
    go_on = np.clip(1 - n_turns / features.sum(axis=1), 0.05, 0.95)
    return RoleModel(*map(np.log, (first / first.sum(), following / following.sum(axis=1, keepdims=True),
                                   go_on, features / features.sum(axis=1, keepdims=True))))


def read_lines(text: str) -> list[tuple[int | None, str]]:
    """Each line's marked role, if any, and the line without its marker."""
    found = []
    for line in text.split("\n"):
        match = _MARKED.match(line) or _BARE.match(line)
        found.append((_ROLE_OF[match[1].lower()], line[match.end():]) if match else (None, line))
    return found


def likeliest_roles(lines: list[tuple[int | None, str]], model: RoleModel) -> list[tuple[int, bool]]:
    """Viterbi over (role, whether the line starts a turn)."""
    start, go_on = model.first, model.go_on
    stop = np.log1p(-np.exp(go_on))
    marked, unmarked = math.log(NEW_TURN_MARKED), math.log1p(-NEW_TURN_MARKED)
    right, wrong = math.log(MARKER_TRUST), math.log((1 - MARKER_TRUST) / 2)
    best, steps = None, []
    for marker, line in lines:
        look = model.features[:, line_feature(line)]
        if marker is None:
            opens, goes = look + unmarked, look
        else:
            named = np.full(3, wrong)
            named[marker] = right
            opens, goes = look + marked + named, look + wrong + named
        if best is None:
            steps.append((np.arange(3), np.ones(3, bool)))
            best = start + opens
            continue
        turn = best[:, None] + stop[:, None] + model.following
        of = turn.argmax(axis=0)
        new, same = turn[of, np.arange(3)] + opens, best + go_on + goes
        fresh = new > same
        steps.append((np.where(fresh, of, np.arange(3)), fresh))
        best = np.where(fresh, new, same)
    roles, role = [], int(best.argmax()) if best is not None else 0
    for before, fresh in reversed(steps):
        roles.append((role, bool(fresh[role])))
        role = int(before[role])
    return roles[::-1]


def parse_transcript(text: str, model: RoleModel) -> list[dict]:
    """Turns with their role and text. Blank lines around a turn are dropped."""
    lines, turns = read_lines(text), []
    for (_, line), (role, fresh) in zip(lines, likeliest_roles(lines, model)):
        if fresh or not turns:
            turns.append({"role": ROLES[role], "text": [line]})
        else:
            turns[-1]["text"].append(line)
    turns = [{"role": t["role"], "text": "\n".join(t["text"]).strip("\n")} for t in turns]
    return [t for t in turns if t["text"].strip()]


def render(turns: list[dict]) -> str:
    """The canonical form: a header line for each turn, then its text."""
    return "\n".join(f"<|{t['role']}|>\n{t['text']}" for t in turns)


def format_transcripts(transcripts: DataFrame, model: RoleModel) -> DataFrame:
    """Parse ``transcripts`` (conv_id, text) into turns and their canonical form.

    Returns conv_id, n_turns, turns (role, text) and rendered. A null, empty or
    blank transcript has no turns; repeated rows are parsed alike; other
    columns are ignored.
    """
    kind = transcripts.schema["conv_id"].dataType.simpleString()
    turn = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed = [parse_transcript(text, model) if text else [] for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], pa.array([len(p) for p in parsed], pa.int64()), pa.array(parsed, turn),
                 pa.array(map(render, parsed), pa.string())], names=["conv_id", "n_turns", "turns", "rendered"])

    return transcripts.select("conv_id", "text").mapInArrow(
        parse, f"conv_id {kind}, n_turns long, turns array<struct<role:string,text:string>>, rendered string")
