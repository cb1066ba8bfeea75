"""Grouping spelling variants: words that differ from a frequent one by a single character.

Two words are one edit apart exactly if their common prefix and common suffix
together reach the longer length minus one. Words are compared in dense tiles,
as padded matrices of code points, but only with words that can qualify: an
edit leaves the first or the second half of a word whole, so each word lies in
the tiles of its two halves. A tile with too many words is split again by the
halves of what is left between the parts that its words share. That ends when
at most one character is left, where only the alphabet limits the words, so no
word is ever left out and no tile grows with the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clutchspark.llm.words import ragged
from clutchspark.session import cut_lineage

LEAST_CHARACTERS = 7
LEAST_COUNT = 2
#: A variant's form occurs at least so many times as often as the variant.
FORM_RATIO = 10
#: Characters in the matrix of one tile, beyond which it is split.
TILE_CHARACTERS = 4096
#: Pairs of words compared at once.
PAIRS = 1 << 18

#: A tile holds words of ``length`` or one more characters that share their first
#: ``head`` and last ``tail`` ones. Of two words, only those count here whose common
#: prefix is below ``below``: others meet in another tile.
_TILE = ["length", "head", "tail", "below", "k1", "k2"]


def letter_runs(docs: DataFrame, letters: str = "A-Za-zÀ-ÿ", least: int = LEAST_CHARACTERS) -> DataFrame:
    """doc_id and word of every run of at least ``least`` ``letters`` in the texts, A-Z lower-cased."""
    runs = F.regexp_extract_all("text", F.lit(f"[{letters}]{{{least},}}"), F.lit(0))
    lower = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(runs).alias("word")).select("doc_id", lower.alias("word"))


def _in_tile(words: DataFrame, length: Column, head: Column, tail: Column, below: Column) -> DataFrame:
    """The words with their tile; its key is a 128-bit hash of all that its words share."""
    words = words.select("word", "n", length.cast("int").alias("length"), head.cast("int").alias("head"),
                         tail.cast("int").alias("tail"), below.cast("int").alias("below"))
    shared = [F.left("word", F.col("head")), F.right("word", F.col("tail")), "length", "head", "tail", "below"]
    return words.select("word", "n", "length", "head", "tail", "below",
                        F.xxhash64(*shared).alias("k1"), F.xxhash64(F.lit(1), *shared).alias("k2"))


def _split(tiles: DataFrame) -> DataFrame:
    """Each word in the two tiles of the halves between the parts that its tile shares."""
    half = F.floor((F.col("length") - F.col("head") - F.col("tail")) / 2)
    first = F.struct((F.col("head") + half).alias("head"), F.col("tail").alias("tail"), F.col("below").alias("below"))
    second = F.struct(F.col("head").alias("head"), (F.col("tail") + half).alias("tail"),
                      F.least("below", F.col("head") + half).alias("below"))
    return _in_tile(tiles.select("word", "n", "length", F.explode(F.array(first, second)).alias("to")),
                    F.col("length"), F.col("to.head"), F.col("to.tail"), F.col("to.below"))


def _tiles(words: DataFrame) -> DataFrame:
    """Every word in all its tiles, none of which is large."""
    length = F.length("word")
    whole = (words.select("word", "n", F.explode(F.array(length, length - 1)).alias("length")).where("length > 0")
             .select("*", F.lit(0).alias("head"), F.lit(0).alias("tail"), (F.col("length") + 1).alias("below")))
    left, small = _split(whole), []
    between = F.col("length") - F.col("head") - F.col("tail")
    while True:
        large = cut_lineage(left.groupBy(*_TILE).agg(F.count(F.lit(1)).alias("words"))
                            .where((between > 1) & (F.col("words") * (between + 1) > TILE_CHARACTERS)).select(_TILE))
        if large.isEmpty():
            return reduce(DataFrame.unionByName, [*small, left])
        small.append(left.join(large, _TILE, "left_anti"))
        left = cut_lineage(_split(left.join(large, _TILE, "left_semi")))


def _matrix(words: list[str], skip: int, width: int, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points from ``skip`` on, ``width`` for each word, aligned to the start and to the end of what is there.

    One row for each place, so that one place of many words lies together. Shorter words are padded with 0.
    """
    points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.cumsum(lengths) - lengths + skip
    at = np.arange(width)[:, None]
    inner = np.minimum(width, lengths - skip)
    left = np.where(at < inner, points[np.minimum(starts + at, len(points) - 1)], 0)
    right = np.where(at < inner, points[np.maximum(starts + inner - 1 - at, 0)], 0)
    return left, right


def _near(words: list[str], n: np.ndarray, tile: np.ndarray, length: int, head: int, tail: int,
          below: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Near words of each word in its tile: their number, and the place and count of the best.

    ``tile`` numbers the tiles, which all have the same shape and lie one after another.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    width = length + 1 - head - tail
    # What lies between the shared ends; of the shorter words that is one character less.
    inner = lengths - tail
    left, right = _matrix([w[:k] for w, k in zip(words, inner.tolist())], head, width, inner)
    ends = np.searchsorted(tile, tile, side="right")
    # The best has the largest count, then the smallest word.
    order = np.empty(len(words), np.int64)
    order[sorted(range(len(words)), key=lambda i: (-n[i], words[i]))] = np.arange(len(words), 0, -1)
    found, best = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
    partners = ends - np.arange(len(words)) - 1
    done, start = np.cumsum(partners), 0
    while start < len(words):
        stop = max(start + 1, int(np.searchsorted(done, (done[start - 1] if start else 0) + PAIRS, side="right")))
        a = np.repeat(np.arange(start, stop), partners[start:stop])
        b = ragged(np.arange(start, stop) + 1, partners[start:stop])
        # Two words of the longer length meet among the tiles of that length.
        meet = (lengths[a] == length) | (lengths[b] == length)
        a, b = a[meet], b[meet]
        prefix, suffix = np.zeros(len(a), np.int32), np.zeros(len(a), np.int32)
        for side, common in ((left, prefix), (right, suffix)):
            same = np.ones(len(a), bool)
            for place in side:
                same &= place[a] == place[b]
                common += same
        longer = np.maximum(inner[a], inner[b]) - head
        # Padding equals padding: two words of the shorter length share it.
        near = (np.minimum(prefix, longer) + np.minimum(suffix, longer) >= longer - 1) & (head + prefix < below)
        a, b = a[near], b[near]
        found += np.bincount(a, minlength=len(words)) + np.bincount(b, minlength=len(words))
        np.maximum.at(best, a, order[b])
        np.maximum.at(best, b, order[a])
        start = stop
    place = np.zeros(len(words) + 1, np.int64)
    place[order] = np.arange(len(words))
    return found, place[best], best > 0


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words by tile; the rows come sorted by tile, and one batch may end inside a tile."""
    rest: pa.Table | None = None

    def shapes(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        rows = rows.combine_chunks()
        columns = np.stack([rows[c].to_numpy() for c in _TILE])
        new_tile = np.concatenate([[True], (columns[:, 1:] != columns[:, :-1]).any(axis=0)])
        new_shape = np.concatenate([[True], (columns[:4, 1:] != columns[:4, :-1]).any(axis=0)])
        tile, edges = np.cumsum(new_tile), np.append(np.flatnonzero(new_shape), len(new_tile)).tolist()
        for start, stop in zip(edges, edges[1:]):
            part = rows.slice(start, stop - start)
            words, n = part["word"].to_pylist(), part["n"].to_numpy()
            found, place, has = _near(words, n, tile[start:stop], *columns[:4, start].tolist())
            hit = np.flatnonzero(has)
            best = pa.array(place[hit])
            yield pa.RecordBatch.from_arrays(
                [part["word"].take(pa.array(hit)).combine_chunks(), pa.array(found[hit]),
                 part["word"].take(best).combine_chunks(), part["n"].take(best).combine_chunks()],
                names=["word", "n_near", "form", "form_n"])

    for batch in batches:
        if not len(batch):
            continue
        rows = pa.Table.from_batches([batch])
        rows = rows if rest is None else pa.concat_tables([rest, rows])
        same = np.ones(len(rows), bool)
        for c in _TILE:
            same &= rows[c].to_numpy() == rows[c][-1].as_py()
        whole = len(rows) - int(np.argmin(same[::-1])) if not same.all() else 0
        if whole:
            yield from shapes(rows.slice(0, whole))
        rest = rows.slice(whole)
    if rest is not None and len(rest):
        yield from shapes(rest)


def near_words(words: DataFrame) -> DataFrame:
    """word, n_near, form and form_n for each of ``words`` (word, n; distinct) with a near word.

    ``form`` is the near word with the largest n, of several the first by code point.
    """
    kind = "word string, n_near long, form string, form_n long"
    part = (_tiles(words).repartition("k1", "k2").sortWithinPartitions(*_TILE).select("word", "n", *_TILE)
            .mapInArrow(_compare, kind))
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form"))
    return (part.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.rank")).alias("form_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """word and root: where the chain of forms that starts at each word ends."""
    # Every step multiplies the count, so the chains are short; each pass doubles the steps taken.
    chains = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = chains.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if chains.join(onward, "root", "left_semi").isEmpty():
            return chains
        chains = cut_lineage(chains.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")))


def spelling_variants(found: DataFrame, least_count: int = LEAST_COUNT, form_ratio: int = FORM_RATIO) -> DataFrame:
    """Group the words in ``found``, one row for each occurrence, with their likely right form.

    Words seen fewer than ``least_count`` times are left out, as are null and
    empty ones. Two words are near if they differ by exactly one inserted,
    deleted or replaced character. A word's form is its most frequent near word
    (of several the first by code point) if that occurs at least ``form_ratio``
    times as often, else null. ``root`` follows forms to the last one.

    Returns word, form, root, n, n_near (the number of near words) and form_n.
    Columns other than ``word`` are ignored. ``form_ratio`` must be above 1, so
    that chains of forms end.
    """
    if form_ratio <= 1:
        raise ValueError("form_ratio must be above 1")
    words = cut_lineage(found.where("word <> ''").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                        .where(F.col("n") >= least_count))
    near = cut_lineage(near_words(words))
    forms = near.where("form is not null").join(words, "word").where(F.col("form_n") >= form_ratio * F.col("n"))
    forms = cut_lineage(forms.select("word", "form", "form_n"))
    return (words.join(near.select("word", "n_near"), "word", "left").join(forms, "word", "left")
            .join(_roots(forms), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
