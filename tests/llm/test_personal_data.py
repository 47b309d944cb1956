"""Spans of personal data against plain regular expressions. All addresses and numbers are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from lakeload.llm.personal_data import personal_data
from lakeload.llm.queries import document_personal_data

MAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _holds(kind: str, match: str) -> bool:
    digits = [int(c) for c in match if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def _brute(text: str) -> list[tuple[int, int, str]]:
    found = [(m.start(), place, m.end(), kind) for place, (kind, pattern) in enumerate(MAIN.items())
             for m in re.finditer(pattern, text or "") if _holds(kind, m[0])]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    parts = ["a", "Z9", "@", ".", "-", " ", "+", "(", ")", "7", "12", "255", "256", "4539148803436467", "\n", "é", "\U0001f600",
             "me@mail.example", "10.0.0.1", "+1 (651) 555-8500", "4539 1488 0343 6467", "_", "00"]
    made = ["".join(draw.choices(parts, k=draw.randint(1, 40))) for _ in range(3000)]
    made += [None, "", "9" * 30000, "1 " * 20000, "a" * 5000 + "@", "x@" * 5000, "+1" * 9000, "1.1.1.1 " * 500]
    return [(i if i else None, text, 1) for i, text in enumerate(made)]


def test_main_kinds_equal_plain_expressions(spark, rows, tmp_path):
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int").repartition(4)
    got = {row.doc_id: [(x.start, x.end, x.kind) for x in row.spans if x.kind in MAIN] for row in personal_data(docs).collect()}
    want = {i: _brute(text) for i, text, _ in rows}
    assert got == want and sum(map(len, want.values())) > 1000
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for row in document_personal_data(spark, str(tmp_path)).collect():
        spans = want[row.doc_id]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(x[2] == kind for x in spans) for kind in MAIN]
        assert row.base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for a, b, k in spans).encode()).hexdigest()
    assert personal_data(docs.limit(0)).count() == 0


def test_checksums_and_context_decide(spark):
    texts = {
        "Pay to IBAN DE89 3704 0044 0532 0130 00 AND smile": {("iban", "DE89 3704 0044 0532 0130 00")},
        "Pay to IBAN DE88 3704 0044 0532 0130 00 now": set(),  # wrong check digits
        "GB82WEST12345698765432": {("iban", "GB82WEST12345698765432")},
        "Phone: (651) 555-8500": {("local_phone", "(651) 555-8500")},
        "Part (651) 555-8500": set(),  # nothing says that this is a phone number
        "SSN 123-45-6789": {("social_security", "123-45-6789")},
        "lot 123-45-6789": set(),
    }
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    by_id = dict(enumerate(texts))
    for row in personal_data(docs).collect():
        text = by_id[row.doc_id]
        assert {(x.kind, text[x.start: x.end]) for x in row.spans} == texts[text]
