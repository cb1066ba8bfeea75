"""Quality rules: a table of thresholds compiled into one Spark projection.

Counts of words, symbols, stop words and lines are taken once per text; each
rule bounds a ratio of two of them. Everything runs as built-in expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "be", "to", "of", "and", "that", "have", "with", "in", "is", "a", "for", "was", "this",
    "der", "die", "das", "und", "ist", "nicht", "ein", "eine", "zu", "den", "mit", "auf", "sich",
    "le", "la", "les", "de", "des", "et", "un", "une", "du", "est", "que", "dans", "pour", "qui",
    "el", "los", "las", "y", "en", "una", "por", "para", "se", "del", "no",
)
#: Other languages are known by their short words, which are mostly function words too.
SHORT_WORD = 3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Room for a word's position beside part of a hash in one long.
POSITION_BITS = 26


@dataclass(frozen=True)
class Rule:
    """``low <= part / whole <= high``; ``part`` and ``whole`` are count columns."""

    name: str
    part: str
    whole: str
    low: float | None = None
    high: float | None = None

    def holds(self) -> Column:
        bounds = []
        if self.low is not None:
            bounds.append(F.col(self.part) >= F.col(self.whole) * F.lit(self.low))
        if self.high is not None:
            bounds.append(F.col(self.part) <= F.col(self.whole) * F.lit(self.high))
        return reduce(lambda a, b: a & b, bounds)


RULES = (
    Rule("word_length", "word_chars", "n_words", low=2.0, high=12.0),
    Rule("symbols", "n_symbols", "n_words", high=0.1),
    Rule("exclamations", "n_exclamations", "n_words", high=0.3),
    Rule("stop_words", "n_stop_words", "n_words", low=0.02),
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=0.5),
)


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _is_function_word(word: Column) -> Column:
    """A listed stop word, or a short word with a letter that has two cases."""
    lower = F.lower(word)
    return lower.isin(*STOP_WORDS) | ((F.length(word) <= SHORT_WORD) & (lower != F.upper(word)))


def _repeated_words(words: Column) -> Column:
    """Words lying in a window of three words that occurs at least twice.

    A first sort over plain numbers (part of the window's hash, then its
    position) leaves the few windows that can be repeats; those are compared by
    their whole hash. The work grows as n log n with the words of a text.
    """
    def window(w: Column, i: Column) -> Column:
        return F.xxhash64(F.get(w, i - 1), F.get(w, i), F.get(w, i + 1))

    def candidates(w: Column) -> Column:
        every = F.sequence(F.lit(1), F.size(w) - 2)
        packed = F.transform(every, lambda i: F.shiftleft(
            F.shiftrightunsigned(window(w, i), POSITION_BITS), POSITION_BITS).bitwiseOR(i.cast("long")))
        near = _let(F.sort_array(packed), lambda p: F.zip_with(p, F.slice(p, 2, F.size(p)), neighbours))
        hits = F.array_distinct(F.flatten(F.filter(near, lambda pair: pair.isNotNull())))
        return F.when(F.size(w) < 1 << POSITION_BITS, hits).otherwise(every)

    def neighbours(a: Column, b: Column) -> Column:
        mask = F.lit((1 << POSITION_BITS) - 1).cast("long")
        return F.when(F.shiftright(a, POSITION_BITS) == F.shiftright(b, POSITION_BITS),
                      F.array(a.bitwiseAND(mask).cast("int"), b.bitwiseAND(mask).cast("int")))

    def count(w: Column) -> Column:
        windows = F.transform(candidates(w), lambda i: F.struct(window(w, i).alias("h"), i.alias("i")))
        return _let(F.sort_array(windows), covered)

    def covered(s: Column) -> Column:
        pairs = F.zip_with(s, F.slice(s, 2, F.size(s)), lambda a, b: F.when(
            a["h"] == b["h"], F.array(a["i"], a["i"] + 1, a["i"] + 2, b["i"], b["i"] + 1, b["i"] + 2)))
        return F.size(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))

    return F.when(F.size(words) < 4, F.lit(0)).otherwise(_let(words, count))


def quality_report(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Judge every text of ``docs`` (doc_id, text) by the rule table.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines and
    n_repeat_words; base_failed (under 50 words, or over half of the words in
    repeated three-word windows); kept (not base_failed and no rule broken);
    and broken, the names of the broken rules. A null text counts as empty and
    fails, repeated rows are judged alike, other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = (docs.select("doc_id", text.alias("text"), words.alias("words"), lines.alias("lines")).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.length("text") - F.length(F.replace("text", F.lit("!"), F.lit("")))).cast("long").alias("n_exclamations"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", _is_function_word)).cast("long").alias("n_stop_words"),
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words")))
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT)
    broken = F.filter(F.array(*(F.when(~rule.holds(), F.lit(rule.name)) for rule in rules)),
                      lambda name: name.isNotNull())
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & (F.size(broken) == 0)).alias("kept"),
        broken.alias("broken"))
