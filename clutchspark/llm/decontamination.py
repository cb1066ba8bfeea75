"""Finding benchmark items inside documents, with words edited.

Windows as long as an item are embedded by the CGK random walk: a pointer moves
through the window and is held or advanced by a random bit that depends on the
step and the word it stands on. Windows that differ in a few insertions,
deletions and substitutions give strings that differ in few places, so hashing
a few sampled places (repeated with fresh walks) finds the item. The edit
distance over words then decides.

Only windows that share a run of three words with some item are embedded: an
item within the edit limit always keeps such a run, so nothing is lost.

Items too short for edits to mean anything are found as they are, by a hash of
all their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clutchspark.llm.words import BASE, hash_words, mix, ragged, text_groups

#: Shorter items, of which an edited copy could be ordinary text, are only found unchanged.
MIN_WORDS = 8
#: Edited words allowed for each word of an item.
EDIT_SHARE = 0.2
RUN = 3
#: Places sampled from each walk.
PLACES = 2
#: Items searched in one pass over the documents.
ITEMS_PER_PASS = 20_000


def walks_for(length: np.ndarray) -> np.ndarray:
    """Walks that together find 99 % of windows at the edit limit; long windows differ in more places."""
    return np.maximum(24, np.ceil(0.3 * length)).astype(np.int64)


def _runs(hashes: np.ndarray, size: int = RUN) -> np.ndarray:
    """Hash of the ``size`` words from each position that has so many."""
    n = max(0, len(hashes) - size + 1)
    value = np.zeros(n, np.uint64)
    for k in range(size):
        value = value * np.uint64(BASE) + hashes[k:k + n]
    return mix(value)


def walk_signatures(words: np.ndarray, start: np.ndarray, length: np.ndarray, limit: np.ndarray,
                    walk: int) -> np.ndarray:
    """Sampled places of one CGK embedding of each window, hashed together with its length.

    ``limit`` is where each window's text ends; the walk reads blanks beyond it.
    """
    draw = np.random.default_rng(walk)
    # Places are drawn as shares of the window, so that equal lengths share them.
    shares = draw.random(PLACES)
    places = np.maximum(1, (shares[:, None] * 1.5 * length[None, :]).astype(np.int64))
    pointer = np.zeros(len(start), np.int64)
    result = length.astype(np.uint64) * np.uint64(BASE)
    for step in range(1, int(places.max(initial=0)) + 1):
        at = start + pointer
        symbol = np.where((pointer < length) & (at < limit), words[np.minimum(at, len(words) - 1)], np.uint64(0))
        for k in range(PLACES):
            here = places[k] == step
            result[here] = mix(result[here] + symbol[here] * np.uint64(2 * k + 3))
        pointer += (mix(symbol + np.uint64((step << 20) + walk)) >> np.uint64(63)).astype(np.int64)
    return mix(result + np.uint64(walk))


def edit_distance_within(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Fewest word edits that turn ``item`` into some part of ``text``, and where that part ends."""
    steps = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for i, word in enumerate(item, 1):
        best = np.minimum(row[1:] + 1, row[:-1] + (text != word))
        best = np.concatenate([[i], best])
        row = np.minimum.accumulate(best - steps) + steps
    end = int(row.argmin())
    return int(row[end]), end


@dataclass(frozen=True)
class ItemIndex:
    """Benchmark items prepared for search."""

    ids: list
    words: np.ndarray
    first: np.ndarray
    run_hashes: np.ndarray  # sorted; with the item length and offset at which each run occurs
    run_places: np.ndarray
    signatures: np.ndarray  # sorted; with the item each belongs to
    signed_item: np.ndarray
    short: dict[int, tuple[np.ndarray, list]]  # by number of words: sorted hashes of whole items, and the items

    @staticmethod
    def build(ids: list, texts: list[str | None]) -> ItemIndex:
        found = hash_words(pa.array([t or "" for t in texts], pa.large_string()))
        enough = np.flatnonzero(found.counts >= MIN_WORDS)
        lengths = found.counts[enough]
        words = found.hashes[ragged(found.first[enough], lengths)]
        first = np.concatenate([[0], np.cumsum(lengths)])
        offsets = ragged(np.zeros(len(enough), np.int64), lengths - RUN + 1)
        item = np.repeat(np.arange(len(enough)), lengths - RUN + 1)
        runs = _runs(words)[first[item] + offsets] if len(item) else np.zeros(0, np.uint64)
        table = np.unique(np.stack([runs.view(np.int64), lengths[item], offsets], axis=1), axis=0)
        signed, signed_item = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for walk in range(walks_for(lengths).max(initial=0)):
            of = np.flatnonzero(walks_for(lengths) > walk)
            signed.append(walk_signatures(words, first[of], lengths[of], first[of + 1], walk))
            signed_item.append(of)
        signed = np.concatenate(signed)
        order = np.argsort(signed, kind="stable")
        short = {}
        for size in np.unique(found.counts[(found.counts > 0) & (found.counts < MIN_WORDS)]).tolist():
            of = np.flatnonzero(found.counts == size)
            whole = _runs(found.hashes, size)[found.first[of]]
            short[size] = np.sort(whole), of[np.argsort(whole, kind="stable")]
        return ItemIndex([ids[i] for i in enough], words, first, table[:, 0], table[:, 1:], signed[order],
                         np.concatenate(signed_item)[order], {n: (h, [ids[i] for i in of]) for n, (h, of) in short.items()})

    def _find_short(self, hashes: np.ndarray, first: np.ndarray, leaks: list[list[dict]]) -> None:
        for size, (whole, ids) in self.short.items():
            runs = _runs(hashes, size)
            low, high = (np.searchsorted(whole, runs, side=side) for side in ("left", "right"))
            for at in np.flatnonzero(high > low).tolist():
                text = int(np.searchsorted(first, at, side="right")) - 1
                if at + size <= first[text + 1]:
                    begin = int(at - first[text])
                    leaks[text] += [{"item_id": ids[k], "first_word": begin, "end_word": begin + size, "edits": 0}
                                    for k in range(low[at], high[at])]

    def search(self, hashes: np.ndarray, first: np.ndarray) -> list[list[dict]]:
        """Leaks in each text: item, first word, end word and edits."""
        leaks: list[list[dict]] = [[] for _ in range(len(first) - 1)]
        self._find_short(hashes, first, leaks)
        if not len(self.ids) or len(hashes) < RUN:
            return leaks
        runs = _runs(hashes).view(np.int64)
        low = _lookup(self.run_hashes, runs)
        hit = np.flatnonzero(low >= 0)
        text = np.searchsorted(first, hit, side="right") - 1
        inside = hit + RUN <= first[text + 1]
        hit, text = hit[inside], text[inside]
        if not len(hit):
            return leaks
        low = low[hit]
        many = np.searchsorted(self.run_hashes, runs[hit], side="right") - low
        place = self.run_places[ragged(low, many)]
        windows = np.stack([np.repeat(text, many), np.maximum(np.repeat(hit, many) - place[:, 1],
                                                              np.repeat(first[text], many)), place[:, 0]], axis=1)
        windows = np.unique(windows, axis=0)
        text, start, length = windows.T
        candidates = []
        walks = walks_for(length)
        for walk in range(walks.max()):
            if walk and (more := walks > walk).sum() < len(walks):
                text, start, length, walks = text[more], start[more], length[more], walks[more]
            signed = walk_signatures(hashes, start, length, first[text + 1], walk)
            low = np.searchsorted(self.signatures, signed)
            many = np.searchsorted(self.signatures, signed, side="right") - low
            of = np.repeat(np.arange(len(start)), many)
            candidates.append(np.stack([text[of], self.signed_item[ragged(low, many)], start[of]], axis=1))
        checked: dict[tuple[int, int], int] = {}
        for t, i, s in np.unique(np.concatenate(candidates), axis=0).tolist():
            if s < checked.get((t, i), -1):
                continue  # inside the leak just found
            item = self.words[self.first[i]:self.first[i + 1]]
            most = int(EDIT_SHARE * len(item))
            begin, stop = max(s - most, first[t]), min(s + len(item) + most, first[t + 1])
            if len(set(item.tolist()).difference(hashes[begin:stop].tolist())) > most:
                continue  # each word of the item that is missing takes an edit
            edits, end = edit_distance_within(item, hashes[begin:stop])
            if edits <= most:
                checked[t, i] = int(begin) + end
                leaks[t].append({"item_id": self.ids[i], "first_word": int(s - first[t]),
                                 "end_word": int(begin + end - first[t]), "edits": edits})
        return leaks


def _lookup(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """First place of each value in the sorted ``table``, or -1. Most values are ruled out by a bit map."""
    bits = np.zeros(1 << 22, bool)
    bits[table & 0x3FFFFF] = True
    found = np.full(len(values), -1)
    maybe = np.flatnonzero(bits[values & 0x3FFFFF])
    place = np.searchsorted(table, values[maybe])
    good = table[np.minimum(place, len(table) - 1)] == values[maybe]
    found[maybe[good]] = place[good]
    return found


def item_indexes(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """The items of ``benchmark`` (item_id, text) in passes of bounded size."""
    ids, texts = [], []
    for row in benchmark.select("item_id", "text").toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        if len(ids) == ITEMS_PER_PASS:
            yield ItemIndex.build(ids, texts)
            ids, texts = [], []
    if ids:
        yield ItemIndex.build(ids, texts)


def leaks_in(text: Column, index: ItemIndex) -> Column:
    """Array of the items found in a text column: item_id, first_word, end_word, edits."""
    @F.arrow_udf("array<struct<item_id:long,first_word:long,end_word:long,edits:int>>")
    def search(texts: pa.Array) -> pa.Array:
        texts, found = texts.cast(pa.large_string()), []
        for start, stop in text_groups(texts):
            words = hash_words(texts.slice(start, stop - start))
            found += index.search(words.hashes, words.first)
        return pa.array(found, pa.list_(pa.struct([("item_id", pa.int64()), ("first_word", pa.int64()),
                                                   ("end_word", pa.int64()), ("edits", pa.int32())])))
    return search(F.coalesce(text, F.lit("")))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every benchmark item in every document, one row each.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Returns
    doc_id, item_id, first_word and end_word (counted from 0 in the document,
    end exclusive) and edits (changed words). An item is found when at most a
    fifth of its words are edited, one of under eight words only unchanged;
    null and empty texts match nothing. Item ids are whole numbers. Repeated rows are searched alike; without documents or
    items the result is empty; other columns are ignored.
    """
    found = None
    for index in item_indexes(benchmark):
        part = docs.select("doc_id", F.explode(leaks_in(F.col("text"), index)).alias("leak")).select("doc_id", "leak.*")
        found = part if found is None else found.union(part)
    return found if found is not None else docs.select(
        "doc_id", *(F.lit(0).cast(kind).alias(name) for name, kind in
                    (("item_id", "long"), ("first_word", "long"), ("end_word", "long"), ("edits", "int")))).limit(0)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item is found, with all their columns."""
    for index in item_indexes(benchmark):
        docs = docs.where(F.size(leaks_in(F.col("text"), index)) == 0)
    return docs
