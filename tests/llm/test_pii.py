"""Personal data against plain regular expressions. All addresses and numbers are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from clutchspark.llm.pii import find_personal_data


def luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (2 if i % 2 else 1)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


BASE = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
)


def spans(text: str | None) -> list[list[str]]:
    return [[f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text or "") if good(m[0])]
            for kind, pattern, good in BASE]


def test_base_spans_equal_plain_patterns(spark):
    draw = random.Random(7)
    pieces = ["4111 1111 1111 1111", "4111-1111-1111-1112", "10.0.0.1", "1.2.3.4.5.6.7.8", "999.1.1.1", "+49 (0) 30 1234567",
              "+1", "a.b@c.de", "x@y@z.com", "@a.b", "a@b", "é@b.co", "ü🙂", "\n", "5500000000000004", "0012.003.1.1",
              "+1 2 +3 4567890", "..", "a@b.c.", "--", "1" * 40, "a@b.c@d.e", "DE89 3704 0044 0532 0130 00"]
    texts = [None, "", "9" * 50_000, "a" * 50_000 + "@", "1.2.3." * 5000, "+1 " * 5000, "mail a@b.co " * 3000]
    texts += ["".join(draw.choice(pieces) + draw.choice(["", " ", ".", "-"]) for _ in range(draw.randint(1, 25)))
              for _ in range(600)]
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, email int")).collect()
    assert len(found) == len(rows)
    for r in found:
        expected = spans(texts[r.doc_id])
        joined = ",".join(s for kind in expected for s in kind)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(map(len, expected)), texts[r.doc_id][:300]
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest(), texts[r.doc_id][:300]
        assert r.spans.startswith(joined)


def test_account_needs_its_checksum(spark):
    rows = [(1, "IBAN DE89 3704 0044 0532 0130 00 please"), (2, "IBAN DE88 3704 0044 0532 0130 00 please")]
    found = {r.doc_id: r.spans for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert "iban:5:32" in found[1] and "iban" not in found[2]
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_account_before_capitals_and_digits(spark):
    numbers = ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "NO93 8601 1117 947", "FR14 2004 1010 0505 0001 3M02 606",
               "MT84 MALT 0110 0001 2345 MTLC AST0 01S"]
    after = ["", " Please pay", " BITTE ZAHLEN", " 12 Euro", " A", ", BIC", " DE89 3704 0044 0532 0130 00"]
    rows = [(i, f"Konto {n}{a}") for i, (n, a) in enumerate((n, a) for n in numbers for a in after)]
    found = {r.doc_id: r.spans for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        number = numbers[i // len(after)]
        assert f"iban:6:{6 + len(number)}" in found[i].split(","), text
        assert found[i].count("iban") == 1 + (i % len(after) == len(after) - 1), text
