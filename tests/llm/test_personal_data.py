"""Personal data against plain patterns; every name, number and secret here is made up for the test."""

import hashlib
import random
import re

import pytest

from stocktake.llm import personal_data as pd

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        total += digit if place % 2 == 0 else sum(map(int, str(2 * digit)))
    return total % 10 == 0


def plain_spans(text: str) -> list:
    sound = {
        "email": lambda found: True,
        "ip": lambda found: all(len(part.lstrip("0")) < 4 and int(part) <= 255 for part in found.split(".")),
        "card": lambda found: 13 <= len(re.sub(r"\D", "", found)) <= 19 and luhn(re.sub(r"\D", "", found)),
        "phone": lambda found: 9 <= len(re.sub(r"\D", "", found)) <= 15,
    }
    return [(kind, m.start(), m.end()) for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text)
            if sound[kind](m[0])]


def spans_of(spark, texts: list) -> list:
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, spans string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in pd.find_personal_data(docs).collect()}
    return [found[i] for i in range(len(texts))]


def test_base_kinds_match_plain_patterns(spark):
    pick = random.Random(5)
    pieces = ["@", ".", "+", "-", " ", "(", ")", "1", "25", "300", "4111 1111 1111 1111", "5500-0000-0000-0004", "a", "b.co",
              "é", "🙂", "ann@mail.example", "+49 30 1234567", "10.0.0.1", "\n", "_", "00255"]
    texts = [None, "", "x" * 50_000 + "@" * 1000 + " 1.2.3.4", "9" * 5000 + ".1.1.1"]
    texts += ["".join(pick.choices(pieces, k=pick.randint(1, 25))) for _ in range(3000)]
    base = set(PLAIN)
    for text, found in zip(texts, spans_of(spark, texts), strict=True):
        assert [span for span in found if span[0] in base] == plain_spans(text or ""), repr(text)


@pytest.mark.parametrize(("text", "kind", "expected"), [
    ("see (https://example.org/a?b=c).", "url", "https://example.org/a?b=c"),
    ("http:// nothing", "url", None),
    ("é IBAN: DE89 3704 0044 0532 0130 00, thanks", "account", "DE89 3704 0044 0532 0130 00"),
    ("Account number 12-345678 is closed", "account", "12-345678"),
    ("accounts 12345678", "account", None),
    ("account of someone", "account", None),
    ("password=ab12cd34ef end", "secret", "ab12cd34ef"),
    ('token = "0123456789abcdef"', "secret", "0123456789abcdef"),
    ("a token of thanks", "secret", None),
])
def test_kinds_with_a_cue(spark, text, kind, expected):
    found = [text[start:end] for name, start, end in spans_of(spark, [text])[0] if name == kind]
    assert found == ([expected] if expected else [])


def test_documents(spark, odd):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    for row in pd.personal_data_in_documents(spark, odd).collect():
        spans = plain_spans(texts[row.doc_id])
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest() and row.spans.startswith(listed)
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[0] == kind for s in spans) for kind in PLAIN]


def test_no_rows(spark):
    assert pd.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


def test_redacted_text(spark):
    docs = spark.createDataFrame([(1, "é ann@mail.example or 10.0.0.1", "clash"), (1, None, "clash")],
                                 "doc_id long, text string, spans string")
    assert [r.text for r in pd.redact(docs).collect()] == ["é [email] or [ip]", None]
    assert pd.redact(docs).columns == docs.columns
