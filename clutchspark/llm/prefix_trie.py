"""The prefix tree of conversations, built from fingerprints instead of texts.

A conversation may branch off another one: it takes the first turns of its base
and goes on with turns of its own. Such conversations are never written out.
The fingerprint of a row of turns is a polynomial in a fixed base, so that of
two rows joined end to end follows from theirs and the length of the first::

    joined = first + BASE ** length(first) * second

Hence every original conversation is scanned once, in parallel pieces that are
joined the same way, and each prefix of a branch is put together from a prefix
of its base and a stretch of its own turns. Prefixes with equal fingerprints
form a node of the tree. Whether they are equal indeed is checked through the
turns they refer to, and if not, everything is done again with other hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clutchspark.session import cut_lineage, remove_written

#: A fingerprint has four parts below this prime, two in each of its two columns.
PRIME = np.uint64((1 << 31) - 1)
BASES = np.array([[1_103_515_245], [747_796_405], [1_566_083_941], [69_621_337]], np.uint64)
#: Depths of one conversation whose sums are taken in one task.
DEPTHS = 4096

_SHIFT = np.uint64(31)


def _parts(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    high, low = high.astype(np.uint64), low.astype(np.uint64)
    return np.stack([high >> _SHIFT & PRIME, high & PRIME, low >> _SHIFT & PRIME, low & PRIME]) % PRIME


def _columns(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return tuple((parts[k] << _SHIFT | parts[k + 1]).astype(np.int64) for k in (0, 2))


def _powers(exponents: np.ndarray, bases: np.ndarray = BASES) -> np.ndarray:
    """Each base to each exponent, by repeated squaring."""
    result, square = np.ones((len(bases), len(exponents)), np.uint64), bases
    left = exponents.astype(np.uint64)
    while left.any():
        result = np.where(left & np.uint64(1), result * square % PRIME, result)
        square, left = square * square % PRIME, left >> np.uint64(1)
    return result


def join_prints(first: np.ndarray, length: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Fingerprints of two rows of turns joined end to end; the first has ``length`` turns."""
    return (first + _powers(length) * second) % PRIME


def print_after(first: np.ndarray, length: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Fingerprints of what follows the ``first`` ``length`` turns of ``whole``."""
    inverse = np.array([[pow(int(b), -1, int(PRIME))] for b in BASES[:, 0]], np.uint64)
    return (whole + PRIME - first) * _powers(length, inverse) % PRIME


_SCANNED = ["conv_id", "place", "words", "t1", "t2", "before1", "before2", "after1", "after2"]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the turns of each conversation and add the fingerprints before and after each.

    The rows come sorted. A conversation that began in another task starts at 1 again here.
    """
    last, done, value = object(), 0, np.zeros((4, 1), np.uint64)
    for batch in batches:
        if not len(batch):
            continue
        ids = batch["conv_id"].to_pylist()
        fresh = np.array([ids[0] != last, *(a != b for a, b in zip(ids[1:], ids))])
        opens = np.flatnonzero(fresh)
        group = np.cumsum(fresh)  # 0 for turns that go on from the last batch
        start = np.concatenate([[-done], opens])[group]
        place = np.arange(len(ids)) - start
        terms = _parts(batch["t1"].to_numpy(), batch["t2"].to_numpy()) * _powers(place) % PRIME
        sums = np.concatenate([np.zeros((4, 1), np.uint64), np.cumsum(terms, axis=1)], axis=1)
        offset = np.concatenate([[0], opens])[group]
        carried = np.where(group == 0, value, np.uint64(0))
        before = (sums[:, :-1] - sums[:, offset] + carried) % PRIME
        after = (before + terms) % PRIME
        yield pa.RecordBatch.from_arrays(
            [pa.array([TaskContext.get().partitionId()] * len(ids), pa.int32()), batch["conv_id"], pa.array(place + 1),
             batch["words"], batch["t1"], batch["t2"], *map(pa.array, (*_columns(before), *_columns(after)))],
            names=["part", *_SCANNED])
        last, done, value = ids[-1], int(place[-1]) + 1, after[:, -1:]


def _hashed(turns: DataFrame, seed: int) -> DataFrame:
    """conv_id, turn, what was said, and its hash in two columns."""
    said = (F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return turns.where("conv_id is not null").select(
        "conv_id", "turn", F.struct(*said).alias("said"),
        F.xxhash64(F.lit(seed), *said).alias("t1"), F.xxhash64(F.lit(~seed), *said).alias("t2"))


def scan_turns(turns: DataFrame, seed: int) -> DataFrame:
    """Every turn with its place in its conversation and the fingerprints before and after it."""
    words = F.regexp_count("said.text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    hashed = _hashed(turns, seed).withColumn("words", words)
    # Sorted by more than the conversation, so that a long one is spread over tasks.
    order = ["conv_id", "turn", "said"]
    kind = turns.schema["conv_id"].dataType.simpleString()
    longs = ", ".join(f"{c} long" for c in _SCANNED[1:])
    pieces = cut_lineage(hashed.repartitionByRange(*order).sortWithinPartitions(*order)
                         .drop("turn", "said").mapInArrow(_scan, f"part int, conv_id {kind}, {longs}"))
    piece = F.struct("part", "n", "value")
    ends = (pieces.groupBy("conv_id", "part")
            .agg(F.max("place").alias("n"), F.max_by(F.struct("after1", "after2"), "place").alias("value"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list(piece)).alias("pieces")).where("size(pieces) > 1"))
    # Only conversations cut by the end of a task: fewer than there are tasks.
    ahead = {}
    for conv_id, found in ends.collect():
        length, value = 0, np.zeros((4, 1), np.uint64)
        for part, n, (high, low) in found:
            ahead[conv_id, part] = length, value
            value = join_prints(value, np.array([length]), _parts(np.array([high]), np.array([low])))
            length += n

    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {c: batch[c] for c in _SCANNED}
            keys = zip(batch["conv_id"].to_pylist(), batch["part"].to_pylist())
            found = [ahead.get(k) for k in keys]
            if any(found):
                length = np.array([f[0] if f else 0 for f in found])
                value = np.concatenate([f[1] if f else np.zeros((4, 1), np.uint64) for f in found], axis=1)
                columns["place"] = pa.array(batch["place"].to_numpy() + length)
                for side in ("before", "after"):
                    own = _parts(batch[f"{side}1"].to_numpy(), batch[f"{side}2"].to_numpy())
                    columns[f"{side}1"], columns[f"{side}2"] = map(pa.array, _columns(join_prints(value, length, own)))
            yield pa.RecordBatch.from_pydict(columns)

    return pieces.mapInArrow(put_together, f"conv_id {kind}, {longs}")


def _branch(head1: pa.Array, head2: pa.Array, head_length: pa.Array, own1: pa.Array, own2: pa.Array, own_length: pa.Array,
            whole1: pa.Array, whole2: pa.Array) -> pa.Array:
    """Fingerprints f1 and f2 of the head, then what follows the first ``own_length`` turns of the whole."""
    head, own, whole = (_parts(a.to_numpy(), b.to_numpy()) for a, b in ((head1, head2), (own1, own2), (whole1, whole2)))
    joined = join_prints(head, head_length.to_numpy(), print_after(own, own_length.to_numpy(), whole))
    return pa.StructArray.from_arrays(list(map(pa.array, _columns(joined))), names=["f1", "f2"])


def _prefixes(turns: DataFrame, branches: DataFrame) -> DataFrame:
    """One row for each conversation and depth: its fingerprint, the parent's, and the last turn's hash and words."""
    base = turns.select(F.col("conv_id").alias("base_id"), *turns.columns[1:])
    heads = branches.join(base, "base_id").where("place <= head").select(
        "conv_id", F.col("place").alias("depth"), F.col("after1").alias("f1"), F.col("after2").alias("f2"),
        F.col("before1").alias("p1"), F.col("before2").alias("p2"), "t1", "t2", "words")
    joints = heads.groupBy("conv_id").agg(F.max("depth").alias("head_length"), F.max_by("f1", "depth").alias("head1"),
                                          F.max_by("f2", "depth").alias("head2"))
    starts = branches.join(turns, "conv_id").where("place = head + 1").select(
        "conv_id", "head", F.col("before1").alias("own1"), F.col("before2").alias("own2"))
    zero = F.lit(0).cast("long")
    starts = starts.join(joints, "conv_id", "left").select(
        "conv_id", "head", "own1", "own2", *[F.coalesce(c, zero).alias(c) for c in ("head_length", "head1", "head2")])

    joined = F.arrow_udf(_branch, "struct<f1:long,f2:long>")

    def branch(side: str) -> Column:
        return joined("head1", "head2", "head_length", "own1", "own2", "head", f"{side}1", f"{side}2").alias(side)

    own = (turns.join(starts, "conv_id").where("place > head")
           .select("conv_id", (F.col("place") - F.col("head") + F.col("head_length")).alias("depth"), branch("after"),
                   branch("before"), "t1", "t2", "words")
           .select("conv_id", "depth", "after.f1", "after.f2", F.col("before.f1").alias("p1"), F.col("before.f2").alias("p2"),
                   "t1", "t2", "words"))
    root = branches.select("conv_id", *[zero.alias(c) for c in heads.columns[1:]])
    return heads.unionByName(own).unionByName(root)


def _from_here_on(rows: DataFrame, amounts: list[str]) -> DataFrame:
    """Each conversation's ``amounts`` summed from every depth to its end, however long it is."""
    rows = rows.withColumn("block", F.floor(F.col("depth") / DEPTHS))
    blocks = rows.groupBy("conv_id", "block").agg(*[F.sum(c).alias(f"{c}_later") for c in amounts])
    later = Window.partitionBy("conv_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("conv_id", "block").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    blocks = blocks.select("conv_id", "block", *[F.coalesce(F.sum(f"{c}_later").over(later), F.lit(0)).alias(f"{c}_later")
                                                 for c in amounts])
    sums = rows.select("conv_id", "block", "depth", "f1", "f2", *[F.sum(c).over(inside).alias(c) for c in amounts])
    return sums.join(blocks, ["conv_id", "block"]).select(
        "depth", "f1", "f2", *[(F.col(c) + F.col(f"{c}_later")).alias(c) for c in amounts])


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for each node over its sorted, comma-joined ids, which pass through one by one."""
    node, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(("depth", "f1", "f2"), node), ends_sha256=digest.hexdigest())])

    for batch in batches:
        for *key, conv_id in zip(*(batch[c].to_pylist() for c in ("depth", "f1", "f2", "id"))):
            if key != node:
                if node:
                    yield row()
                node, digest = key, hashlib.sha256(conv_id.encode())
            else:
                digest.update(f",{conv_id}".encode())
    if node:
        yield row()


def prefix_trie(turns: DataFrame, branches: DataFrame | None = None) -> DataFrame:
    """The tree of all beginnings that conversations share.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by ``turn``
    (null first), then by role and text; a null role or text is empty, and rows
    without conv_id are left out. ``branches`` (conv_id, base_id, head) has one
    row for each conversation of the tree: it consists of the first ``head``
    turns of ``base_id``, or all if that has fewer, and its own turns after its
    first ``head``. Without ``branches`` every conversation stands for itself.

    A node of depth d is a distinct row of d turns with which a conversation
    begins, from the root (0) down. Returns conv_id (the node's smallest
    member; with depth it names the node), depth, parent_conv_id, n_convs,
    n_children, n_leaves (nodes without children in its subtree), saved_tokens
    (words not needed again if each node of the subtree is stored once) and
    ends_sha256 (of the ids of the conversations that end here, in order). An
    empty table gives no node. Other columns are ignored.
    """
    spark, node = turns.sparkSession, ["depth", "f1", "f2"]
    if branches is None:
        ids = turns.where("conv_id is not null").select("conv_id").distinct()
        branches = ids.select("conv_id", F.col("conv_id").alias("base_id"), F.lit(0).alias("head"))
    branches = cut_lineage(branches.select("conv_id", "base_id", F.col("head").cast("long").alias("head")))
    for seed in count():
        written: list[str] = []
        members = cut_lineage(_prefixes(cut_lineage(scan_turns(turns, seed)), branches), written)
        origin = F.struct("p1", "p2", "t1", "t2")
        nodes = cut_lineage(members.groupBy(*node).agg(
            F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"), F.max("words").alias("words"),
            F.min(origin).alias("origin"), F.max(origin).alias("other")), written)
        # Members of a node are equal if their parents and last turns are, and turns if no other one has their hash.
        texts = _hashed(turns, seed).groupBy("t1", "t2").agg(F.min("said").alias("one"), F.max("said").alias("other"))
        if nodes.where("origin <> other").isEmpty() and texts.where("one <> other").isEmpty():
            break
        remove_written(spark, written)
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("f1").alias("p1"), F.col("f2").alias("p2"),
                           F.col("conv_id").alias("parent_conv_id"))
    children = (nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("origin.p1").alias("f1"),
                                                 F.col("origin.p2").alias("f2")).agg(F.count(F.lit(1)).alias("n_children")))
    nodes = cut_lineage(
        nodes.select(*node, "conv_id", "n_convs", "words", "origin.p1", "origin.p2")
        .join(children, node, "left").join(parents, ["depth", "p1", "p2"], "left")
        .select(*node, "conv_id", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
                ((F.col("n_convs") - 1) * F.col("words")).alias("saved")))
    # A node's amounts are counted once, along its smallest member, for all nodes above it.
    once = nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                        F.col("saved").alias("saved_tokens"))
    amounts = ["n_leaves", "saved_tokens"]
    below = (_from_here_on(members.select("conv_id", *node).join(once, ["conv_id", "depth"], "left").fillna(0, amounts), amounts)
             .groupBy(*node).agg(*[F.sum(c).alias(c) for c in amounts]))
    kind = turns.schema["conv_id"].dataType.simpleString()
    ends = (members.groupBy("conv_id").agg(F.max_by(F.struct(*node), "depth").alias("end")).select("conv_id", "end.*")
            .repartition(*node).sortWithinPartitions(*node, "conv_id").select(*node, F.col("conv_id").cast("string").alias("id"))
            .mapInArrow(_digest_ids, "depth long, f1 long, f2 long, ends_sha256 string"))
    return (nodes.join(below, node).join(ends, node, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *amounts,
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256")))
