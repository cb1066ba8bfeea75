"""Mixing sources to target weights by Sainte-Lague apportionment.

The mixture is a number of equal blocks of words. They go to the sources by
highest quotient, target / (2 * blocks so far + 1), which gives every shard of
the mixture a whole number of blocks from each source. The method never takes a
block back when more are handed out, so each shard's quotas are the difference
of two apportionments and every shard matches the targets.

Each source is then laid out as a line of words in seeded-shuffled document
order and cut into blocks; shards take the next blocks in turn, starting the
line again when a source is repeated.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clutchspark.llm.ordering import running_total, seeded_hash
from clutchspark.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
#: Words in a block. Small, so that even a small source comes near its target.
BLOCK_WORDS = 16
#: Most times any document may be used.
MAX_REPEATS = 3
#: A mixture names its sources one by one; more than this is not a mixture.
MAX_SOURCES = 100_000


def capped_targets(sizes: Sequence[int], weights: Sequence[float], total: float,
                   max_repeats: float = MAX_REPEATS) -> list[float]:
    """Share ``total`` by weight; no target exceeds ``max_repeats`` times its size.

    What a capped source leaves over is shared again by weight among the rest.
    """
    targets = [0.0] * len(sizes)
    free = [i for i, size in enumerate(sizes) if size > 0 and weights[i] > 0]
    left = float(total)
    while free and left > 0:
        unit = left / sum(weights[i] for i in free)
        above = [i for i in free if weights[i] * unit > max_repeats * sizes[i]]
        if not above:
            for i in free:
                targets[i] = weights[i] * unit
            break
        for i in above:
            targets[i] = float(max_repeats * sizes[i])
            left -= targets[i]
        free = [i for i in free if i not in set(above)]
    return targets


def sainte_lague(targets: Sequence[float], blocks: int) -> list[int]:
    """Hand out ``blocks`` by highest quotient target / (2 * held + 1); ties go to the first."""
    total = sum(targets)
    if total <= 0 or blocks <= 0:
        return [0] * len(targets)
    # Every block with a quotient above this divisor is surely handed out.
    sure = blocks - len(targets) / 2
    held = [int(t * sure / total + 0.5) if sure > 0 else 0 for t in targets]
    if sum(held) > blocks:
        held = [max(0, h - 1) for h in held]
    queue = [(-t / (2 * h + 1), i) for i, (t, h) in enumerate(zip(targets, held)) if t > 0]
    heapq.heapify(queue)
    for _ in range(blocks - sum(held)):
        _, i = heapq.heappop(queue)
        held[i] += 1
        heapq.heappush(queue, (-targets[i] / (2 * held[i] + 1), i))
    return held


def shard_quotas(targets: Sequence[float], block_words: int, shards: int) -> list[list[int]]:
    """Per source, the number of blocks handed out by the end of each shard."""
    blocks = round(sum(targets) / block_words)
    by_shard = [sainte_lague(targets, blocks * (k + 1) // shards) for k in range(shards)]
    ends = [list(column) for column in zip(*by_shard)] if targets else []
    for source in ends:  # equal quotients may be broken differently by rounding
        for k in range(1, shards):
            source[k] = max(source[k], source[k - 1])
    return ends


def word_count(text: str | Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_sizes(sized: DataFrame) -> list[tuple[str | None, int]]:
    """Total size of each source in code point order, null last."""
    rows = sized.groupBy("source").agg(F.sum("size").alias("size")).limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources: group them before mixing")
    return sorted(((r["source"], int(r["size"])) for r in rows), key=lambda r: (r[0] is None, r[0] or ""))


def mix_sources(docs: DataFrame, weigh, share: float = 1.0, shards: int = 40, seed: int = 5,
                block_words: int = BLOCK_WORDS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Decide how many words of each document a weighted mixture takes.

    ``weigh`` maps the list of (source, words), in code point order with the
    null source last, to a weight for each. The mixture has ``share`` times the
    words of all documents.

    Returns doc_id, size, source_size, target (of the source), taken (words the
    mixture takes, repeats counted), source, and pieces: for each shard that
    uses the document, the shard, the first word and the number of words. A
    null or blank text has size 0 and nothing is taken; a null source is a
    source of its own; repeated rows count each; an empty table gives an empty
    result. A rerun takes the same words. Other columns are ignored.
    """
    spark = docs.sparkSession
    sized = cut_lineage(docs.select(
        "doc_id", "source", word_count("text").alias("size"),
        seeded_hash(seed, "doc_id").alias("shuffle_key"), F.xxhash64("text").alias("text_hash")))
    sources = source_sizes(sized)
    sizes = [size for _, size in sources]
    targets = capped_targets(sizes, weigh(sources), share * sum(sizes), max_repeats)
    ends = shard_quotas(targets, block_words, shards)
    plan = spark.createDataFrame(
        [(name, float(target), [min(e * block_words, max_repeats * size) for e in end])
         for (name, size), target, end in zip(sources, targets, ends)],
        "mix_source string, target double, shard_ends array<long>")

    laid = running_total(sized, "source", "size", ["doc_id", "size", "text_hash"])
    laid = laid.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("mix_source")))
    # Where the document lies on its source's line, once for each repeat.
    shard_start = "if(k = 0, 0L, shard_ends[k - 1])"
    pieces = F.expr(f"""
        filter(flatten(transform(sequence(0, {max_repeats - 1}), e -> transform(sequence(0, {shards - 1}), k ->
            named_struct(
                'shard', k,
                'first_word', greatest(e * total + before, {shard_start}) - e * total - before,
                'words', least(e * total + before + size, shard_ends[k])
                         - greatest(e * total + before, {shard_start}))))), p -> p.words > 0)""")
    return (laid.withColumn("pieces", pieces)
            .select("doc_id", "size", F.col("total").alias("source_size"), "target",
                    F.expr("aggregate(pieces, 0L, (s, p) -> s + p.words)").alias("taken"),
                    "source", "pieces"))


def cycling_weights(sources: Sequence[tuple[str | None, int]]) -> list[float]:
    """Weights 1, 2, 3, repeating."""
    return [float(i % 3 + 1) for i in range(len(sources))]


def tempered_weights(sources: Sequence[tuple[str | None, int]], power: float = 0.7) -> list[float]:
    """Weight by size to a power below 1, which lifts small sources and holds back large ones."""
    return [float(size) ** power for _, size in sources]
