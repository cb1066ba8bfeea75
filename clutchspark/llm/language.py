"""Language identification with error-correcting output codes.

Each known language has a codeword of bits. One linear classifier over hashed
byte n-grams predicts each bit, and the language whose codeword lies nearest,
with each bit's loss weighted by how well that bit was learned, is the answer.
When two codewords lie almost equally near, the answer is marked ambiguous.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Labelled texts per language that the classifiers are fitted on, at most.
SAMPLE_PER_LANGUAGE = 500
DIMENSIONS = 4096
ORDERS = (2, 3, 4)
RIDGE = 1.0
#: Losses are turned into probabilities by exp(-loss * SHARPNESS).
SHARPNESS = 6.0
AMBIGUOUS_BELOW = 0.6
UNKNOWN = "und"

_FOLD = np.arange(256, dtype=np.uint8)
for _c in range(128):
    _FOLD[_c] = ord(chr(_c).lower()) if chr(_c).isalpha() else 32


def _groups(sizes: np.ndarray, most_bytes: int = 1 << 20, most_rows: int = 256) -> Iterator[tuple[int, int]]:
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        done = ends[start - 1] if start else 0
        stop = min(max(start + 1, int(np.searchsorted(ends, done + most_bytes, side="right"))), start + most_rows)
        yield start, stop
        start = stop


def ngram_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Unit-length rows of square-rooted n-gram frequencies, some texts at a time.

    All bytes of each text count; letters of the Latin alphabet are folded to
    lower case, digits and punctuation to blanks.
    """
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    for start, stop in _groups(np.diff(offsets)):
        cut = offsets[start:stop + 1]
        codes = _FOLD[data[cut[0]:cut[-1]]].astype(np.uint32)
        base = np.repeat(np.arange(stop - start) * DIMENSIONS, np.diff(cut))
        ends = np.repeat(cut[1:] - cut[0], np.diff(cut))
        counts = np.zeros((stop - start) * DIMENSIONS)
        for n in ORDERS:
            if len(codes) < n:
                continue
            key = codes[:len(codes) - n + 1].copy()
            blank = codes[:len(codes) - n + 1] == 32
            for k in range(1, n):
                key = key * np.uint32(257) + codes[k:len(codes) - n + 1 + k]
            slot = ((key * np.uint32(2654435761)) >> np.uint32(20)).astype(np.int64)
            inside = ends[:len(key)] >= np.arange(n, len(key) + n)
            if n > 2:  # of longer runs, those that start a word or lie within one
                inside &= ~blank
            counts += np.bincount((base[:len(key)] + slot)[inside], minlength=len(counts))
        rows = np.sqrt(counts.reshape(-1, DIMENSIONS))
        yield (rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def codewords(languages: int, seed: int = 3) -> np.ndarray:
    """A row of +1 and -1 per language.

    Up to six languages get every distinct way of splitting them in two; more
    get seeded random splits, fifteen for each doubling of their number.
    """
    if languages <= 6:
        splits = np.arange(1, max(2, 1 << (languages - 1)))
        return np.where(splits[None, :] >> np.arange(languages)[:, None] & 1, 1, -1)
    bits = 15 * int(np.ceil(np.log2(languages)))
    return np.random.default_rng(seed).permuted(
        np.where(np.arange(languages)[:, None] * 2 < languages, 1, -1).repeat(bits, 1), axis=0)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Loss-weighted decoding: hinge loss of every bit against every codeword."""
        margins = features @ self.weights + self.bias
        losses = np.maximum(0, 1 - margins[:, None, :] * self.codes[None]) @ self.trust
        near = np.exp(-SHARPNESS * (losses - losses.min(axis=1, keepdims=True)))
        return near / near.sum(axis=1, keepdims=True)


def _ridge(rows: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Ridge regression, solved over rows or columns, whichever are fewer; both give the same weights."""
    by_row = len(rows) < rows.shape[1]
    squares = rows @ rows.T if by_row else rows.T @ rows
    squares[np.diag_indices(len(squares))] += np.float32(RIDGE)
    return rows.T @ np.linalg.solve(squares, wanted) if by_row else np.linalg.solve(squares, rows.T @ wanted)


def _sample(labelled: DataFrame, per_language: int) -> DataFrame:
    """lang and text of at most ``per_language`` rows of each lang, those with the lowest hashed doc_id.

    Only a share of each language's ids, taken by their hash, is ranked at all.
    The share gives ten standard deviations more ids than wanted, so the ranking
    of a language stays as short however many rows it has.
    """
    usable = (labelled.where(F.col("lang").isNotNull() & F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
              .select("doc_id", "text", "lang", F.xxhash64("doc_id").alias("hash")))
    ranked = per_language + 10 * math.ceil(math.sqrt(per_language)) + 100
    highest = usable.groupBy("lang").agg(
        (F.least(F.lit(1.0), F.lit(float(ranked)) / F.count(F.lit(1))) * 2.0 ** 64 - 2.0 ** 63).alias("highest"))
    order = Window.partitionBy("lang").orderBy("hash", "doc_id")
    ids = (usable.select("lang", "doc_id", "hash").join(F.broadcast(highest), "lang")
           .where(F.col("hash") <= F.col("highest")).withColumn("k", F.row_number().over(order))
           .where(F.col("k") <= per_language).select("doc_id").distinct())
    return (usable.join(F.broadcast(ids), "doc_id", "left_semi").groupBy("doc_id")
            .agg(F.min(F.struct("lang", "text")).alias("row")).select("row.*"))


def _with_features(sample: DataFrame) -> DataFrame:
    """lang and features (``DIMENSIONS`` numbers of 32 bits) of each text, so that no text leaves its task."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row.tobytes() for group in ngram_features(batch["text"]) for row in group]
            yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(rows, pa.binary())], names=["lang", "features"])

    return sample.mapInArrow(read, "lang string, features binary")


def fit_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on at most ``per_language`` rows of each lang in ``labelled`` (doc_id, text, lang).

    The rows with the lowest hashed doc_id are taken, so a rerun takes the same
    ones. Rows without a lang or without a letter are left out. With no
    labelled row at all the model knows no language.
    """
    rows = _with_features(_sample(labelled, per_language)).toArrow()
    labels = rows["lang"].to_pylist()
    languages = tuple(sorted(set(labels)))
    if not languages:
        return LanguageModel((), np.zeros((0, 1)), np.zeros((DIMENSIONS, 1), np.float32), np.zeros(1), np.ones(1))
    features = np.frombuffer(b"".join(rows["features"].to_pylist()), np.float32).reshape(-1, DIMENSIONS)
    codes = codewords(len(languages))
    of = np.array([languages.index(name) for name in labels])
    wanted = codes[of].astype(np.float32)
    # Each language counts alike, however many rows it has.
    share = (len(labels) / len(languages) / np.bincount(of))[of].astype(np.float32)
    mean, centre = share @ features / share.sum(), share @ wanted / share.sum()
    left = (features - mean) * np.sqrt(share)[:, None]
    weights = _ridge(left, (wanted - centre) * np.sqrt(share)[:, None])
    bias = centre - mean @ weights
    correct = share @ ((features @ weights + bias) * wanted > 0) / share.sum()
    trust = np.maximum(correct - 0.5, 0.01)
    return LanguageModel(languages, codes, weights, bias, trust / trust.sum())


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct of lang, score (0 to 1) and ambiguous for a text column.

    ``und`` with score 0 where the text is null or has no letter, or the model
    knows no language. Whole texts are read, whatever their length.
    """
    names = np.array(model.languages, dtype=object)

    @F.arrow_udf("struct<lang:string,score:double,ambiguous:boolean>")
    def decode(texts: pa.Array) -> pa.Array:
        found = [model.probabilities(rows) for rows in ngram_features(texts)]
        chances = np.concatenate(found) if found else np.zeros((0, len(names)))
        score = chances.max(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(names[chances.argmax(axis=1)], pa.string()), pa.array(score.astype(float)),
             pa.array(score < AMBIGUOUS_BELOW)], names=["lang", "score", "ambiguous"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    if not model.languages:
        return unknown
    has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.when(has_letter, decode(F.coalesce(text, F.lit("")))).otherwise(unknown)
