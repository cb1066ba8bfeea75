"""Token ids of a corpus in files that are compressed and readable at random.

Documents are put in order of doc_id, encoded, and written in blocks. Each
block is compressed by Re-Pair: the most frequent pairs of neighbouring ids are
replaced by new symbols, again and again, and the rules are stored with the
block. The stored length of each rule's expansion tells where any document's
ids lie without expanding what comes before.

Spark writes the blocks as binary values in Parquet files, so a lost task is
written again and a half-written file never counts. A block (little endian)::

    4s        magic "RPR1"
    4 x u32   documents, symbols, rules, first rule symbol
    u32[]     ids per document        u32[]  symbols per document
    u32[][2]  rules: left, right      u32[]  ids each rule expands to
    u16[] or u32[]  symbols (u16 if every symbol fits)
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clutchspark.llm.words import ragged

MAGIC = b"RPR1"
#: Text bytes per block; a longer document has a block of its own.
BLOCK_BYTES = 2 << 20
ROUNDS = 6
RULES_PER_ROUND = 2048
#: A rule must save more than it costs to store.
MIN_PAIR_COUNT = 8
#: Words whose ids a worker remembers between batches.
CACHED_WORDS = 550_000
#: Pieces that the tokenizer gets at once; its results take far more memory than their ids.
PIECES = 8192

_SPACE, _MARK, _LETTER = 1, 2, 3
_CLASS = np.zeros(256, np.uint8)
for _c in range(128):
    if chr(_c) in " \t\n\x0b\f\r":
        _CLASS[_c] = _SPACE
    elif chr(_c).isalnum():
        _CLASS[_c] = _LETTER
    elif _c > 32 and chr(_c) not in "'<|>\x7f":
        _CLASS[_c] = _MARK
#: Indexed by the classes of two neighbouring bytes: whether tokens always end between them.
_CUT = np.zeros(16, bool)
for _a, _b in ((_LETTER, _MARK), (_MARK, _LETTER), *((_SPACE, k) for k in range(4))):
    _CUT[_a * 4 + _b] = True


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Pieces of the texts that the tokenizer treats one by one, and where each text's pieces start.

    Cuts lie at white space and between letters or digits and punctuation.
    Case is folded early so that more pieces are equal, unless a combining
    accent or a special token could make that differ from folding it later.
    """
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = bytes(memoryview(texts.buffers()[2])[offsets[0]:offsets[-1]]) if offsets[-1] > offsets[0] else b""
    offsets = offsets - offsets[0]
    if not (b"<|" in data or b"\xcc" in data or b"\xcd" in data):
        data = data.lower()
    raw = np.frombuffer(data, np.uint8)
    kind = _CLASS[raw]
    latin = np.flatnonzero(raw[:-1] == 0xC3)  # letters U+00C0 to U+00FF, but for the two signs among them
    latin = latin[(raw[latin + 1] != 0x97) & (raw[latin + 1] != 0xB7)]
    kind[latin] = kind[latin + 1] = _LETTER
    cut = np.zeros(len(raw) + 1, bool)
    cut[offsets] = True
    cut[1:-1] |= _CUT[kind[:-1] * 4 + kind[1:]]
    keep = kind != _SPACE
    starts = np.flatnonzero(cut[:-1] & keep)
    new_place = np.cumsum(keep, dtype=np.int64)
    kept = raw[keep]
    bounds = np.append(new_place[starts] - 1, len(kept))
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(kept))
    return words, np.searchsorted(starts, offsets)


class WordEncoder:
    """Encodes texts with a tokenizer, running it once for each distinct piece."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.forget()

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.ends = np.zeros(1, np.int64)
        self.again = np.zeros(0, bool)

    def forget_rare(self) -> None:
        """Keep only the pieces that came again since they were learned or last kept."""
        kept = np.flatnonzero(self.again)
        words = list(self.place)  # in order of their places
        lengths = np.diff(self.ends)[kept]
        words = [words[k] for k in kept.tolist()]
        self.place = {}  # given back before the new one takes its memory
        self.place = dict(zip(words, range(len(words))))
        self.ids = self.ids[ragged(self.ends[kept], lengths)]
        self.ends = np.concatenate([[0], np.cumsum(lengths)])
        self.again = np.zeros(len(kept), bool)
        if len(kept) > CACHED_WORDS // 2:
            self.forget()

    def _learn(self, words: list[str]) -> None:
        for start in range(0, len(words), PIECES):
            self._learn_some(words[start:start + PIECES])

    def _learn_some(self, words: list[str]) -> None:
        coded = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        lengths = np.fromiter(map(len, coded), np.int64, len(coded))
        used, more = int(self.ends[-1]), int(lengths.sum())
        if used + more > len(self.ids):
            self.ids = np.concatenate([self.ids[:used], np.zeros(used + 2 * more, np.uint32)])
        self.ids[used:used + more] = np.fromiter(chain.from_iterable(coded), np.uint32, more)
        self.place.update(zip(words, range(len(self.ends) - 1, len(self.ends) - 1 + len(words))))
        self.ends = np.concatenate([self.ends, used + np.cumsum(lengths)])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, each followed by ``end_id``, and the number per text."""
        words, first = split_words(texts)
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.place) > CACHED_WORDS:
            self.forget_rare()
        place = np.fromiter(map(self.place.get, distinct, repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(place < 0)
        self.again[place[place >= 0]] = True
        if len(new):
            place[new] = len(self.place) + np.arange(len(new))
            self._learn([distinct[k] for k in new.tolist()])
            self.again = np.concatenate([self.again, np.zeros(len(new), bool)])
        word = place[coded.indices.to_numpy()] if len(distinct) else place
        lengths = self.ends[word + 1] - self.ends[word]
        before = np.concatenate([[0], np.cumsum(lengths)])
        counts = before[first[1:]] - before[first[:-1]] + 1
        ids = np.full(int(counts.sum()), end_id, np.uint32)
        inner = np.ones(len(ids), bool)
        inner[np.cumsum(counts) - 1] = False
        ids[inner] = self.ids[ragged(self.ends[word], lengths)]
        return ids, counts


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> WordEncoder:
    return WordEncoder(tokenizer_file)


def compress(ids: np.ndarray, counts: np.ndarray) -> bytes:
    """One block: Re-Pair over the ids of some documents. No rule spans two documents."""
    symbols = ids.astype(np.int64)
    first_rule = int(symbols.max()) + 1 if len(symbols) else 0
    ends_document = np.zeros(len(symbols), bool)
    ends_document[np.cumsum(counts) - 1] = True
    rules, next_symbol = [np.zeros((0, 2), np.int64)], first_rule
    for _ in range(ROUNDS):
        if len(symbols) < 2:
            break
        # Sorting takes most of the time, and half as much for pairs of 32 bits.
        bits = 16 if next_symbol <= 1 << 16 else 32
        pairs = (symbols[:-1] << bits | symbols[1:]).astype(np.uint32 if bits == 16 else np.uint64)
        inner = ~ends_document[:-1]
        ordered = np.sort(pairs[inner])
        if not len(ordered):
            break
        edges = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        seen = np.diff(np.append(edges, len(ordered)))
        frequent = np.flatnonzero(seen >= MIN_PAIR_COUNT)
        if not len(frequent):
            break
        if len(frequent) > RULES_PER_ROUND:
            frequent = frequent[np.argsort(-seen[frequent], kind="stable")[:RULES_PER_ROUND]]
        chosen = np.sort(ordered[edges[frequent]])
        # A table from hashes to rules finds the chosen pairs; a rule whose place
        # another one took is left for the next round.
        table = np.full(1 << 18, -1, np.int32)
        table[_slot(chosen)] = np.arange(len(chosen))
        rule = table[_slot(pairs)]
        at = np.flatnonzero(rule >= 0)
        rule = rule[at]
        hit = (chosen[rule] == pairs[at]) & inner[at]
        at, rule = at[hit], rule[hit]
        # Of overlapping pairs, every second one from the left is replaced.
        opens = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        lengths = np.diff(np.append(opens, len(at)))
        take = ragged(np.zeros(len(opens), np.int64), lengths) & 1 == 0
        at, rule = at[take], rule[take]
        symbols[at] = next_symbol + rule
        ends_document[at] = ends_document[at + 1]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, ends_document = symbols[keep], ends_document[keep]
        chosen = chosen.astype(np.int64)
        rules.append(np.stack([chosen >> bits, chosen & ((1 << bits) - 1)], axis=1))
        next_symbol += len(chosen)
    table = np.concatenate(rules)
    lengths = np.ones(next_symbol, np.int64)
    done = first_rule
    for part in rules:  # a rule only uses symbols of earlier rounds
        lengths[done:done + len(part)] = lengths[part].sum(axis=1)
        done += len(part)
    per_document = np.diff(np.flatnonzero(ends_document), prepend=-1)
    kind = np.dtype("<u2" if next_symbol <= 1 << 16 else "<u4")
    return b"".join([
        MAGIC, struct.pack("<4I", len(counts), len(symbols), len(table), first_rule),
        *(np.ascontiguousarray(a, "<u4").tobytes() for a in (counts, per_document, table, lengths[first_rule:])),
        symbols.astype(kind).tobytes()])


def _slot(pairs: np.ndarray) -> np.ndarray:
    """Places in a table of 2**18 rules."""
    if pairs.dtype == np.uint32:
        return (pairs * np.uint32(0x9E3779B1)) >> np.uint32(14)
    return (pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(46)


class Block:
    """A compressed block opened for reading."""

    def __init__(self, data: bytes):
        if data[:4] != MAGIC:
            raise ValueError("not a token block")
        documents, symbols, rules, self.first_rule = struct.unpack("<4I", data[4:20])
        at = 20

        def take(n: int, kind: str = "<u4") -> np.ndarray:
            nonlocal at
            part = np.frombuffer(data, kind, n, at)
            at += part.nbytes
            return part

        self.counts = take(documents).astype(np.int64)
        self.symbol_ends = np.cumsum(take(documents), dtype=np.int64)
        table, sizes = take(2 * rules).reshape(-1, 2), take(rules).astype(np.int64)
        self.symbols = take(symbols, "<u2" if self.first_rule + rules <= 1 << 16 else "<u4")
        # Full expansion of every rule, written out in order of the rules.
        self.sizes, self.starts = sizes, np.cumsum(sizes) - sizes
        self.expanded = np.zeros(int(sizes.sum()), np.uint32)
        for k, (left, right) in enumerate(table.tolist()):
            put = int(self.starts[k])
            for part in (left, right):
                if part < self.first_rule:
                    self.expanded[put] = part
                    put += 1
                else:
                    j = part - self.first_rule
                    n, s = int(sizes[j]), int(self.starts[j])
                    self.expanded[put:put + n] = self.expanded[s:s + n]
                    put += n

    def _expand(self, symbols: np.ndarray) -> np.ndarray:
        symbols = symbols.astype(np.int64)
        is_rule = symbols >= self.first_rule
        rule = symbols[is_rule] - self.first_rule
        lengths = np.ones(len(symbols), np.int64)
        lengths[is_rule] = self.sizes[rule]
        starts = np.cumsum(lengths) - lengths
        ids = np.empty(int(lengths.sum()), np.uint32)
        ids[starts[~is_rule]] = symbols[~is_rule]
        ids[ragged(starts[is_rule], lengths[is_rule])] = self.expanded[ragged(self.starts[rule], self.sizes[rule])]
        return ids

    def all_ids(self) -> np.ndarray:
        return self._expand(self.symbols)

    def document(self, k: int) -> np.ndarray:
        """Ids of the k-th document alone."""
        return self._expand(self.symbols[self.symbol_ends[k - 1] if k else 0:self.symbol_ends[k]])


BLOCK_SCHEMA = "shard int, offset long, n_tokens long, doc_ids array<long>, block binary"
_BLOCK_ARROW = pa.schema([("shard", pa.int32()), ("offset", pa.int64()), ("n_tokens", pa.int64()),
                          ("doc_ids", pa.list_(pa.int64())), ("block", pa.binary())])


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text) and write its token blocks to ``path``.

    Documents lie in ascending doc_id order across the shards (null first,
    repeated ids side by side); each is followed by ``end_id``. A null or empty
    text has just that id. An empty table gives a table without blocks. Other
    columns are ignored. ``tokenizer_file`` must be readable on every worker.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, offset, shard = _encoder(tokenizer_file), 0, TaskContext.get().partitionId()
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False).astype(np.int64))
            start = 0
            while start < len(batch):
                done = sizes[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(sizes, done + BLOCK_BYTES, side="right")))
                part = batch.slice(start, stop - start)
                ids, counts = encoder.encode(part["text"], end_id)
                yield pa.RecordBatch.from_arrays([
                    pa.array([shard], pa.int32()), pa.array([offset]), pa.array([len(ids)]),
                    pa.array([part["doc_id"].to_pylist()], pa.list_(pa.int64())),
                    pa.array([compress(ids, counts)], pa.binary())], schema=_BLOCK_ARROW)
                offset += len(ids)
                start = stop

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
     .repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInArrow(encode, BLOCK_SCHEMA).write.parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read token blocks back: doc_id, start, n_tokens and ids_crc32 of every document.

    ``start`` is the number of ids of all documents before it, ``ids_crc32``
    the CRC of its ids as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("in_shard"))
    # One row for each file that was written, however long the texts are.
    starts = shards.select("shard", (F.sum("in_shard").over(Window.orderBy("shard")) - F.col("in_shard")).alias("base"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _encoder.cache_clear()  # a worker that has written tokens still remembers its words
        for batch in batches:
            for base, doc_ids, data in zip(batch["base"].to_pylist(), batch["doc_ids"], batch["block"]):
                block = Block(data.as_py())
                ids, ends = block.all_ids(), np.cumsum(block.counts)
                begins = ends - block.counts
                crcs = [zlib.crc32(ids[a:b]) for a, b in zip(begins.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(begins + base), pa.array(block.counts), pa.array(crcs, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return (blocks.join(starts, "shard").select((F.col("base") + F.col("offset")).alias("base"), "doc_ids", "block")
            .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long"))
