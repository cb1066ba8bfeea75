"""Finding personal data in whole texts with built-in Spark expressions.

Patterns propose spans, checks confirm them (address parts, digit counts, the
Luhn and mod-97 checksums), and words just before a span adjust its score.
E-mail addresses, IPv4 addresses, card and phone numbers are kept whenever
their check passes; account numbers (IBAN) and secret keys need a score.

The patterns use possessive repeats and start only where a run of their
characters starts, so the time stays proportional to the text, also for very
long runs without a match.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_SCORE = 0.5
#: Characters before a span in which context words count.
CONTEXT_CHARS = 30

#: Countries by the length of their account numbers (IBAN).
_ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}
#: The country fixes where a number ends, also when capitals or digits follow after a space.
_ACCOUNT = (r"(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2})(?:" + "|".join(
    rf"(?:{'|'.join(countries.split())})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _ACCOUNT_LENGTHS.items()) + r")(?![A-Za-z0-9])")

_PART = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _characters(text: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: text.substr(i, F.lit(1)))


def luhn(digits: Column) -> Column:
    """True if a string of digits passes the Luhn checksum."""
    def weigh(digit: Column, i: Column) -> Column:
        value = digit.cast("int")
        twice = F.when(value > 4, value * 2 - 9).otherwise(value * 2)
        return F.when(i % 2 == 1, twice).otherwise(value)
    return F.aggregate(F.transform(_characters(F.reverse(digits)), weigh), F.lit(0), lambda s, d: s + d) % 10 == 0


def mod97(account: Column) -> Column:
    """True if an account number without spaces passes the IBAN checksum."""
    turned = F.concat(account.substr(F.lit(5), F.length(account)), account.substr(1, 4))
    def step(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)
    return F.aggregate(_characters(turned), F.lit(0), step) == 1


def _card(match: Column) -> Column:
    return F.when(F.length(_digits(match)).between(13, 19), luhn(_digits(match))).otherwise(False)


def _account(match: Column) -> Column:
    compact = F.replace(match, F.lit(" "), F.lit(""))
    return mod97(compact)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: pattern, a cheap test that a text may hold it, check, and scores."""

    name: str
    pattern: str
    hint: str
    check: object = None
    score: float = 1.0
    context: str = ""
    boost: float = 0.0
    base: bool = field(default=True)


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         score=0.9, context=r"(?i)mail|contact|write", boost=0.1),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".",
         check=lambda m: m.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"), score=0.6, context=r"(?i)\bip\b|address|host", boost=0.3),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "", check=_card, score=0.7, context=r"(?i)card|visa|credit", boost=0.3),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+",
         check=lambda m: F.length(_digits(m)).between(9, 15), score=0.7, context=r"(?i)phone|tel|call|fax", boost=0.3),
    Kind("iban", _ACCOUNT, "", check=_account,
         score=0.6, context=r"(?i)iban|account|konto|compte|cuenta", boost=0.4, base=False),
    Kind("secret", r"(?<![A-Za-z0-9])[A-Fa-f0-9]{32,128}+(?![A-Za-z0-9])", "",
         score=0.3, context=r"(?i)token|secret|password|api.?key", boost=0.6, base=False),
)


def _let(value: Column, use) -> Column:
    return F.element_at(F.transform(F.array(value), use), 1)


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda s, v: s + v)


def running_sums(values: Column) -> Column:
    """Sum of each element and all before it, block by block (n ** 1.5 steps for n elements)."""
    def blocks(v: Column) -> Column:
        step = F.ceil(F.sqrt(F.size(v))).cast("int")
        parts = F.transform(F.sequence(F.lit(0), F.size(v) - 1, step), lambda i: F.slice(v, i + 1, step))
        return _let(parts, lambda p: _let(F.transform(p, _sum), lambda sums: F.flatten(F.transform(
            p, lambda part, b: _let(_sum(F.slice(sums, F.lit(1), b)), lambda ahead: F.transform(
                part, lambda _, j: ahead + _sum(F.slice(part, F.lit(1), j + 1))))))))
    return F.when(F.size(values) == 0, F.array().cast("array<int>")).otherwise(_let(values, blocks))


def _spans(text: Column, kind: Kind) -> Column:
    """Checked, scored spans of one kind in order of their start."""
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")

    def located(found: Column) -> Column:
        between = F.split(text, kind.pattern, -1)
        steps = F.zip_with(F.slice(between, F.lit(1), F.size(found)), found, lambda gap, m: F.length(gap) + F.length(m))
        return _let(running_sums(steps), lambda ends: F.filter(F.zip_with(found, ends, scored), lambda s: s.isNotNull()))

    def scored(match: Column, end: Column) -> Column:
        start = end - F.length(match)
        near = text.substr(F.greatest(start - CONTEXT_CHARS, F.lit(0)) + 1, F.least(start, F.lit(CONTEXT_CHARS)))
        score = F.lit(kind.score) + F.when(near.rlike(kind.context), kind.boost).otherwise(0.0)
        good = kind.check(match) if kind.check else F.lit(True)
        if not kind.base:
            good = good & (score >= MIN_SCORE)
        return F.when(good, F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"),
                                     score.cast("double").alias("score")))

    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    return F.when(text.contains(kind.hint), _let(found, lambda f: F.when(F.size(f) > 0, located(f)).otherwise(empty))
                  ).otherwise(empty)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every text of ``docs`` (doc_id, text).

    Offsets count code points from 0, the end is exclusive. Returns doc_id,
    n_email, n_ip, n_card, n_phone, base_sha256 (SHA-256 of those four kinds'
    spans written ``kind:start:end``, by kind and start, joined by commas),
    spans (all kinds, written likewise) and found (kind, start, end, score). A
    null or empty text has no spans; repeated rows are searched alike; other
    columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select("doc_id", text.alias("text")).select(
        "doc_id", *(_spans(F.col("text"), kind).alias(kind.name) for kind in KINDS))
    base = [kind.name for kind in KINDS if kind.base]
    return found.select(
        "doc_id", *(F.size(name).cast("long").alias(f"n_{name}") for name in base),
        F.sha2(_joined(F.concat(*base)), 256).alias("base_sha256"),
        _joined(F.concat(*(kind.name for kind in KINDS))).alias("spans"),
        F.concat(*(kind.name for kind in KINDS)).alias("found"))
