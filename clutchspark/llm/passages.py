"""Removing passages that repeat across documents, keeping the first.

Texts are cut into units (lines, and sentences within them) whose words are
normalised for case and white space. A unit together with those after it, up to
a minimum number of words, is one passage; its digest is grouped over the whole
corpus. The earliest occurrence, by doc_id and place, stays; every other one is
cut from its text. Short phrases that many texts happen to share never reach
the minimum and stay.

Texts may also share a part of a long sentence, which holds no whole unit. So
further passages, of just the minimum number of words, start at words chosen by
content: the least word hash in each window of a few words. Equal runs of words
choose equal starts wherever they lie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clutchspark.llm.words import BASE, INVERSE, _powers, hash_words, mix, text_groups
from clutchspark.session import cut_lineage, remove_written

#: Words that a passage has at least. A shared passage embedded in running text
#: loses its first and last unit, so this is well under the length to be found.
PASSAGE_WORDS = 25
#: Every window of so many words holds the start of a passage. Texts that share a
#: run of PASSAGE_WORDS + START_WINDOW - 1 words thus share a passage.
START_WINDOW = 12
#: Size of the filter for repeated digests (8 MB). Once a corpus has far more of
#: them, more passages pass it and are shuffled, but the result stays the same.
FILTER_BITS = 26

_STOP = np.zeros(256, bool)
_STOP[[ord(c) for c in ".!?"]] = True


def _chosen_starts(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Words with the first least hash of some window that lies in one text."""
    if len(hashes) < START_WINDOW:
        return np.zeros(0, np.int64)
    least = np.lib.stride_tricks.sliding_window_view(hashes, START_WINDOW).argmin(axis=1)
    window = np.flatnonzero(text[:len(least)] == text[START_WINDOW - 1:])
    chosen = np.zeros(len(hashes), bool)
    chosen[window + least[window]] = True
    return np.flatnonzero(chosen)


def _passages(texts: pa.Array, least: int) -> tuple[np.ndarray, ...]:
    """Digest, text, first and end character of the passages that start at units and at chosen words.

    The last bit of a digest is set for those that start at chosen words.
    """
    words = hash_words(texts)
    n = len(words.hashes)
    if not n:
        return (np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3)))
    text = np.repeat(np.arange(len(texts)), words.counts)
    # A unit ends with a word that ends a sentence or a line, or the text.
    breaks = np.concatenate([[0], np.cumsum(words.data == 10)])
    ends = _STOP[words.data[words.end - 1]]
    ends[:-1] |= (breaks[words.start[1:]] != breaks[words.end[:-1]]) | (text[1:] != text[:-1])
    ends[-1] = True
    unit_end = np.flatnonzero(ends) + 1
    unit_start = np.concatenate([[0], unit_end[:-1]])
    last = np.searchsorted(unit_end, unit_start + least)
    whole = last < len(unit_end)
    chosen = _chosen_starts(words.hashes, text)
    start = np.concatenate([unit_start[whole], chosen])
    stop = np.concatenate([unit_end[last[whole]], chosen + least])
    by_content = np.arange(len(start)) >= len(start) - len(chosen)
    inside = stop <= words.first[text[start] + 1]
    start, stop, by_content = start[inside], stop[inside], by_content[inside]
    bits = max(16, n.bit_length())
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words.hashes * _powers(BASE, bits)[:n], out=sums[1:])
    digest = mix((sums[stop] - sums[start]) * _powers(INVERSE, bits)[start])
    digest = digest & ~np.uint64(1) | by_content.astype(np.uint64)
    characters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    of = text[start]
    base = characters[words.text_start[of]]
    return digest, of, characters[words.start[start]] - base, characters[words.end[stop - 1]] - base


def _may_repeat(digests: DataFrame) -> np.ndarray:
    """Bits, one for every value of a digest's first FILTER_BITS bits, set if one of ``digests`` begins with it."""
    slot = F.shiftrightunsigned("digest", 64 - FILTER_BITS)
    words = digests.groupBy(F.shiftright(slot, 6).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(63)).cast("int"))).alias("bits")).toArrow()
    bits = np.zeros(1 << FILTER_BITS - 6, np.uint64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return bits


def repeated_passages(docs: DataFrame, least_words: int = PASSAGE_WORDS, written: list[str] | None = None) -> DataFrame:
    """doc_id, text_hash, start, end (characters) and first_id for each repeat of an earlier passage.

    Most passages occur once. So the texts are cut twice: first for the bare
    digests, to find those that occur again, then for the places of these. The
    paths of the tables that the result reads are added to ``written``.
    """
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", F.xxhash64("text").alias("text_hash"), "text")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch["text"].cast(pa.large_string())
            for start, stop in text_groups(column):
                digest = _passages(column.slice(start, stop - start), least_words)[0]
                yield pa.RecordBatch.from_arrays([pa.array(digest.view(np.int64))], names=["digest"])

    once: list[str] = []
    again = cut_lineage(texts.select("text").mapInArrow(digests, "digest long").groupBy("digest")
                        .agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("digest"), once)
    may_repeat = _may_repeat(again)
    remove_written(docs.sparkSession, once)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch["text"].cast(pa.large_string())
            for start, stop in text_groups(column):
                digest, of, first, end = _passages(column.slice(start, stop - start), least_words)
                slot = digest >> np.uint64(64 - FILTER_BITS)
                kept = np.flatnonzero(may_repeat[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1))
                at = pa.array(of[kept] + start)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(digest[kept].view(np.int64)), batch["doc_id"].take(at), batch["text_hash"].take(at),
                     pa.array(first[kept].astype(np.int32)), pa.array(end[kept].astype(np.int32))],
                    names=["digest", "doc_id", "text_hash", "start", "end"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = cut_lineage(texts.mapInArrow(places, f"digest long, doc_id {kind}, text_hash long, start int, end int"), written)
    place = F.struct("doc_id", "text_hash", "start", "end")
    # Written, so that the join reads plain shuffles and can split a digest that very many texts share.
    # Passages that only look like repeated ones to the filter are dropped here.
    firsts = cut_lineage(found.groupBy("digest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
                         .where("n > 1").select("digest", "first"), written)
    # In words that repeat at once ("ha ha ha"), a passage may overlap the first one, which stays whole.
    overlaps = ((F.col("digest").bitwiseAND(F.lit(1)) == 1) & F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
                & (F.col("text_hash") == F.col("first.text_hash")))
    return (found.join(firsts, "digest").where(~place.eqNullSafe(F.col("first")))
            .select("doc_id", "text_hash",
                    F.when(overlaps, F.greatest("start", "first.end")).otherwise(F.col("start")).alias("start"),
                    "end", F.col("first.doc_id").alias("first_id")))


def _merge_and_cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    kept, removed = [], []
    for text, found in zip(texts.to_pylist(), spans.to_pylist()):
        merged: list[dict] = []
        for span in sorted(found or (), key=lambda s: (s["start"], s["end"])):
            if merged and span["start"] <= merged[-1]["end"] + 1:
                merged[-1]["end"] = max(merged[-1]["end"], span["end"])
            else:
                merged.append(dict(span))
        if merged:
            edges = [0, *(e for s in merged for e in (s["start"], s["end"])), len(text)]
            text = "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
        kept.append(text)
        removed.append(merged)
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("first_id", pa.string())])
    return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(removed, pa.list_(span))],
                                      names=["kept_text", "removed"])


def remove_repeated_passages(docs: DataFrame, least_words: int = PASSAGE_WORDS) -> DataFrame:
    """Cut every passage from ``docs`` (doc_id, text) that an earlier document or place has.

    Returns doc_id, kept_text, removed (start and end in characters of the
    original text, and the id of the document that keeps the passage; where
    passages of several documents meet, that of the first) and n_removed, the
    characters cut. A null text stays null and an empty one
    empty; rows equal in doc_id and text count as one document and are cut
    alike. Other columns are ignored.
    """
    written: list[str] = []
    repeats = repeated_passages(docs, least_words, written)
    spans = repeats.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct(
        "start", "end", F.col("first_id").cast("string").alias("first_id"))).alias("spans"))
    spans = cut_lineage(spans.select(F.col("doc_id").alias("of_doc"), F.col("text_hash").alias("of_text"), "spans"))
    remove_written(docs.sparkSession, written)

    @F.arrow_udf("struct<kept_text:string,removed:array<struct<start:int,end:int,first_id:string>>>")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        return _merge_and_cut(texts, found)

    return (docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
            .join(spans, F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_hash") == F.col("of_text")), "left")
            .select("doc_id", "text", cut("text", "spans").alias("cut"))
            .select("doc_id", "cut.kept_text", "cut.removed",
                    F.coalesce(F.length("text") - F.length("cut.kept_text"), F.lit(0)).alias("n_removed")))
