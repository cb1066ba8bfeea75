"""Near-duplicate texts: a Jaccard join by the chosen-path method.

Every text is a set of word n-grams, embedded as a vector of minimum hashes.
A run starts with all texts in one bucket and splits buckets again and again on
a few coordinates sampled from the path so far: texts that agree there share
the next bucket, so similar texts stay together and others part. Buckets that
have become small are compared by brute force on a sketch; runs are repeated
until the target recall. Texts that look similar in some bucket form a group,
and within each group every two whole sets are compared.

The first splits are made where the text is read, without a shuffle. Buckets
that stay large are split further. What cannot be split (large groups of near
copies) is compared exhaustively in blocks spread over tasks. Texts with equal
sets are one text throughout, so copies never meet each other. Comparisons
give each text its number of links and a tree that joins it to its similar
texts; the pairs themselves, which grow with the square of a group, never leave
a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clutchspark.llm.components import connected_components
from clutchspark.llm.words import BASE, hash_words, mix, shingles, text_groups
from clutchspark.session import cut_lineage

NGRAM = 5
THRESHOLD = 0.8
TARGET_RECALL = 0.995
COORDINATES = 64
#: Splits made while reading, and most splits in all.
FIRST_SPLITS, MOST_SPLITS = 2, 4
#: Largest bucket that one task compares pair by pair.
BUCKET_ROWS = 1000
#: Most texts of a group whose whole sets one task compares at once.
GROUP_ROWS = 512
#: Standard deviations of the sketch estimate allowed below the threshold.
SKETCH_SLACK = 3.5

_ARROW_TEXT = pa.large_string()


def runs_for(recall: float, splits: int = MOST_SPLITS) -> int:
    """Runs after which a pair just at the threshold has met with probability ``recall``.

    The coordinates on which such a pair is kept together form a branching
    process with one child on average. Every split can part a pair, so the runs
    are those for a pair whose buckets stay large up to the last split.
    """
    apart = 0.0
    for _ in range(splits):
        apart = math.exp(apart - 1)
    return math.ceil(math.log(1 - recall) / math.log(apart))


def _children(path: np.ndarray, values: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows and new paths after one split. ``values``: a row of coordinates per path."""
    coordinate = np.arange(1, values.shape[1] + 1, dtype=np.uint64) * np.uint64(BASE)
    draw = mix(path[:, None] ^ coordinate[None, :])
    row, column = np.nonzero(draw < np.uint64(int(2 ** 64 / (threshold * values.shape[1]))))
    return row, mix(draw[row, column] + values[row, column].astype(np.uint64) * np.uint64(BASE))


def min_hashes(items: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """``COORDINATES`` minimum hashes (32 bits each) for the items of each text; 0 without items."""
    result = np.zeros((texts, COORDINATES), np.uint32)
    if not len(items):
        return result
    first = np.flatnonzero(np.diff(text, prepend=-1))
    factors = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
    for k, factor in enumerate(factors):
        hashed = ((items * factor) >> np.uint64(32)).astype(np.uint32)
        result[text[first], k] = np.minimum.reduceat(hashed, first)
    return result


def _distinct(items: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's items once, in order of their hash."""
    order = np.lexsort((items, text))
    items, text = items[order], text[order]
    keep = np.ones(len(items), bool)
    keep[1:] = (items[1:] != items[:-1]) | (text[1:] != text[:-1])
    return items[keep], text[keep]


def _set_keys(items: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Sixteen bytes that stand for the whole set of each text."""
    keys = np.zeros((texts, 2), np.uint64)
    first = np.flatnonzero(np.diff(text, prepend=-1))
    for k in range(2):
        if len(first):
            keys[text[first], k] = np.add.reduceat(mix(items + np.uint64(k + 1)), first)
    return keys


def _binary(rows: np.ndarray) -> pa.Array:
    """The bytes of each row of a two-dimensional array."""
    data = np.ascontiguousarray(rows)
    width = data.shape[1] * data.itemsize
    return pa.Array.from_buffers(pa.binary(), len(data), [
        None, pa.py_buffer(np.arange(len(data) + 1, dtype=np.int32) * np.int32(width)), pa.py_buffer(data)])


def _sets(texts: pa.Array, ngram: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    texts = texts.cast(_ARROW_TEXT)
    for start, stop in text_groups(texts):
        items, text = _distinct(*shingles(hash_words(texts.slice(start, stop - start)), ngram))
        yield start, stop, items, text, _set_keys(items, text, stop - start)


def _signatures(docs: DataFrame, ngram: int) -> DataFrame:
    """doc_id, set_key (null without words) and minimum hashes of every text."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, items, text, keys in _sets(batch["text"], ngram):
                empty = np.bincount(text, minlength=stop - start) == 0
                keys = pa.array([None if e else k for e, k in zip(empty, _binary(keys).to_pylist())], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(start, stop - start), keys,
                     _binary(min_hashes(items, text, stop - start))], names=["doc_id", "set_key", "hashes"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        sign, f"doc_id {kind}, set_key binary, hashes binary")


def _matrix(column: pa.Array, kind: str, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, width)


def _first_buckets(sets: DataFrame, runs: int, threshold: float) -> DataFrame:
    """path, set_key and sketch of every text in each bucket after the first splits."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = _matrix(batch["hashes"], "<u4", COORDINATES)
            sketches = _binary(hashes.astype(np.uint8))
            for run in range(runs):
                row = np.arange(len(hashes))
                path = np.full(len(hashes), mix(np.array([run + 1], np.uint64))[0])
                for _ in range(FIRST_SPLITS):
                    of, path = _children(path, hashes[row], threshold)
                    row = row[of]
                taken = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(path.view(np.int64)), batch["set_key"].take(taken), sketches.take(taken)],
                    names=["path", "set_key", "sketch"])

    return sets.mapInArrow(split, "path long, set_key binary, sketch binary")


def _split_again(buckets: DataFrame, threshold: float) -> DataFrame:
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, path = _children(batch["path"].to_numpy().view(np.uint64),
                                  _matrix(batch["sketch"], "u1", COORDINATES), threshold)
            taken = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array(path.view(np.int64)), batch["set_key"].take(taken), batch["sketch"].take(taken)],
                names=["path", "set_key", "sketch"])

    return buckets.mapInArrow(split, "path long, set_key binary, sketch binary")


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows in tables that never cut a ``path`` in two."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
        if not len(table):
            continue
        paths = table["path"].to_numpy()
        whole = int(np.searchsorted(paths, paths[-1]))
        held = table.slice(whole)  # the last bucket may go on
        if whole:
            yield table.slice(0, whole).combine_chunks()
    if held is not None and len(held):
        yield held.combine_chunks()


def _least_reachable(near: np.ndarray) -> np.ndarray:
    """For each row of some symmetric matrices, the first row that a chain of links leads to."""
    count, n, _ = near.shape
    near = near | np.eye(n, dtype=bool)
    reach = np.broadcast_to(np.arange(n, dtype=np.int32), (count, n))
    while True:
        further = np.where(near, reach[:, None, :], n).min(axis=2)
        if (further == reach).all():
            return reach
        reach = further


def _sides_meet(side: np.ndarray) -> np.ndarray:
    """Whether two rows are to be compared: within one block all, between two only across."""
    single = (side == side[:, :1]).all(axis=1)
    return single[:, None, None] | (side[:, :, None] != side[:, None, :])


def _similar_in_buckets(rows: DataFrame, least: float) -> DataFrame:
    """Edges (a, b) that join texts of a bucket whose sketches agree on ``least`` of the coordinates.

    ``rows``: path, part (the block a row comes from), set_key and sketch. A
    bucket gives fewer edges than it has rows.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_buckets(batches):
            paths, of, to = table["path"].to_numpy(), [], []
            first = np.flatnonzero(np.concatenate([[True], paths[1:] != paths[:-1]]))
            size = np.diff(np.append(first, len(paths)))
            if size.max() < 2:
                continue
            sketches, part = _matrix(table["sketch"], "u1", COORDINATES), table["part"].to_numpy()
            for n in np.unique(size[size > 1]):  # buckets of equal size are compared together
                starts = first[size == n]
                step = max(1, int(2_000_000 // (n * n)))
                for k in range(0, len(starts), step):
                    at = starts[k:k + step, None] + np.arange(n)
                    own = sketches[at]
                    agree = np.zeros((len(at), n, n), np.uint8)
                    for c in range(COORDINATES):
                        agree += own[:, :, None, c] == own[:, None, :, c]
                    root = _least_reachable((agree >= least * COORDINATES) & _sides_meet(part[at]))
                    i, a = np.nonzero(root != np.arange(n))
                    of.append(at[i, a])
                    to.append(at[i, root[i, a]])
            keys = table["set_key"].combine_chunks()
            keys = keys.chunk(0) if isinstance(keys, pa.ChunkedArray) else keys
            yield pa.RecordBatch.from_arrays(
                [keys.take(pa.array(np.concatenate(of))), keys.take(pa.array(np.concatenate(to)))], names=["a", "b"])

    return (rows.repartition("path").sortWithinPartitions("path", "part")
            .mapInArrow(compare, "a binary, b binary").where("a <> b"))


def _common_items(items: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """How many items every two texts share. Items of one text only cost nothing."""
    order = np.argsort(items, kind="stable")
    items, text = items[order], text[order]
    opens = np.flatnonzero(np.concatenate([[True], items[1:] != items[:-1]]))
    size = np.diff(np.append(opens, len(items)))
    column = np.repeat(np.cumsum(size > 1) - 1, size)
    shared = np.repeat(size > 1, size)
    column, text = column[shared], text[shared]
    common = np.zeros((texts, texts), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        low, high = np.searchsorted(column, (start, start + 4096))
        held = np.zeros((texts, 4096), np.float32)
        held[text[low:high], column[low:high] - start] = 1
        common += held @ held.T
    return common


def _exact_links(rows: DataFrame, threshold: float) -> DataFrame:
    """Each text's links within a block: set_key, root (a text it is joined to) and n_linked.

    ``rows``: path, part, set_key, n_copies and items.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_buckets(batches):
            paths = table["path"].to_numpy()
            columns = {name: table[name].combine_chunks() for name in ("set_key", "items")}
            keys, lists = (c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in columns.values())
            ends = lists.offsets.to_numpy().astype(np.int64)
            values, part, copies = lists.values.to_numpy(), table["part"].to_numpy(), table["n_copies"].to_numpy()
            first = np.flatnonzero(np.concatenate([[True], paths[1:] != paths[:-1], [True]]))
            of, to, linked = [], [], []
            for start, stop in zip(first[:-1].tolist(), first[1:].tolist()):
                n, sizes = stop - start, np.diff(ends[start:stop + 1])
                common = _common_items(values[ends[start]:ends[stop]], np.repeat(np.arange(n), sizes), n)
                near = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-3
                near &= _sides_meet(part[None, start:stop])[0] & ~np.eye(n, dtype=bool)
                some = np.flatnonzero(near.any(axis=1))
                of.append(start + some)
                to.append(start + _least_reachable(near[None])[0][some])
                linked.append((near @ copies[start:stop])[some])
            take = lambda found: keys.take(pa.array(np.concatenate(found)))
            yield pa.RecordBatch.from_arrays([take(of), take(to), pa.array(np.concatenate(linked).astype(np.int64))],
                                             names=["set_key", "root", "n_linked"])

    return (rows.repartition("path").sortWithinPartitions("path", "part")
            .mapInArrow(compare, "set_key binary, root binary, n_linked long"))


def _in_blocks(large: DataFrame, rows_together: int) -> DataFrame:
    """Deal each bucket of ``n`` rows into blocks and put every two blocks together.

    A bucket of at most ``rows_together`` rows stays whole.
    """
    dealt = (large.withColumn("blocks", F.when(F.col("n") <= rows_together, 1)
                              .otherwise(F.ceil(F.col("n") * 2 / rows_together)).cast("int"))
             .withColumn("part", F.expr("cast(pmod(xxhash64(set_key), blocks) as int)"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    return (dealt.withColumn("path", F.xxhash64("path", F.least("part", "other"), F.greatest("part", "other")))
            .drop("n", "blocks", "other"))


def _candidates(sets: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Edges (a, b) that join all texts which may be similar."""
    least = threshold - SKETCH_SLACK * math.sqrt(threshold * (1 - threshold) / COORDINATES)
    buckets = cut_lineage(_first_buckets(sets, runs_for(recall), threshold))
    found = []
    for splits in range(FIRST_SPLITS, MOST_SPLITS + 1):
        sizes = buckets.groupBy("path").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        large = cut_lineage(sizes.where(F.col("n") > BUCKET_ROWS))
        small = buckets.join(large, "path", "left_anti").withColumn("part", F.lit(0))
        found.append(cut_lineage(_similar_in_buckets(small, least).distinct()))
        if large.isEmpty():
            break
        rest = buckets.join(large.select("path"), "path", "left_semi")
        if splits == MOST_SPLITS:
            found.append(cut_lineage(_similar_in_buckets(_in_blocks(rest.join(large, "path"), BUCKET_ROWS), least).distinct()))
        else:
            buckets = cut_lineage(_split_again(rest, threshold))
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.union(more)
    return pairs.distinct() if len(found) > 1 else pairs


def _whole_sets(docs: DataFrame, wanted: DataFrame, ngram: int) -> DataFrame:
    """set_key and items of the texts in ``wanted`` (doc_id) and of those without a doc_id."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, items, text, keys in _sets(batch["text"], ngram):
                ends = np.searchsorted(text, np.arange(stop - start + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(items.view(np.int64)))
                yield pa.RecordBatch.from_arrays([_binary(keys), lists], names=["set_key", "items"])

    # Texts without a doc_id are all read; their sets are told apart by set_key.
    unnamed = docs.where("doc_id is null and text is not null").select("text")
    return (docs.select("doc_id", "text").where(F.col("text").isNotNull())
            .join(wanted, "doc_id", "left_semi").select("text").union(unnamed)
            .mapInArrow(read, "set_key binary, items array<long>"))


def near_duplicate_classes(docs: DataFrame, threshold: float = THRESHOLD, ngram: int = NGRAM,
                           recall: float = TARGET_RECALL) -> DataFrame:
    """The class of near duplicates of every row of ``docs`` (doc_id, text).

    Returns doc_id, class_id (the smallest doc_id of all texts joined to this
    one by a chain of links), n_links (other rows whose text is similar, copies
    included) and n_copies (rows with the same set, this one included). A text
    shorter than ``ngram`` words is one item; a null or blank text is alone in
    its class. Repeated rows are copies. Other columns are ignored, and an
    empty table gives an empty result.
    """
    signed = cut_lineage(_signatures(docs, ngram))
    known = signed.where("set_key is not null")
    # A row without a doc_id stands for its copies only if none has one.
    sets = known.groupBy("set_key").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "hashes")).alias("first"),
                                        F.count(F.lit(1)).alias("n_copies"))
    sets = cut_lineage(sets.select("set_key", "n_copies", "first.doc_id", "first.hashes"))
    groups = connected_components(_candidates(sets.select("set_key", "hashes"), threshold, recall))
    groups = cut_lineage(groups.select(F.col("node").alias("set_key"), F.xxhash64("root").alias("path")))
    sizes = groups.groupBy("path").agg(F.count(F.lit(1)).alias("n"))

    # Whole sets of the texts in groups, read again from their first document.
    wanted = sets.select("set_key", "n_copies", "doc_id").join(groups, "set_key")
    items = _whole_sets(docs, wanted.select("doc_id"), ngram).dropDuplicates(["set_key"])
    rows = wanted.drop("doc_id").join(sizes, "path").join(items, "set_key")
    links = cut_lineage(_exact_links(_in_blocks(rows, GROUP_ROWS), threshold))

    linked = links.groupBy("set_key").agg(F.sum("n_linked").alias("n_linked"))
    roots = connected_components(links.select(F.col("set_key").alias("a"), F.col("root").alias("b")))
    roots = roots.select(F.col("node").alias("set_key"), "root")
    joined = cut_lineage(sets.select("set_key", "n_copies", "doc_id").join(linked, "set_key", "left")
                         .join(roots, "set_key", "left").withColumn("root", F.coalesce("root", "set_key")))
    smallest = joined.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    described = joined.drop("doc_id").join(smallest, "root").drop("root")
    return signed.select("doc_id", "set_key").join(described, "set_key", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        (F.coalesce("n_linked", F.lit(0)) + F.coalesce("n_copies", F.lit(1)) - 1).alias("n_links"),
        F.coalesce("n_copies", F.lit(1)).alias("n_copies"))
