"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    kept_own_columns,
    with_conflicting_columns,
)
from weirhouse.llm.pii import detect_pii, redact_pii

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

REDACTION_CASES = {
    "\U0001f600 a.b@mail.example.com, 192.0.2.1.": "\U0001f600 [EMAIL], [IP].",
    "4111 1111 1111 1111 or 4111 1111 1111 1112": "[CARD] or 4111 1111 1111 1112",
    "192.0.2.123 4111111111111111": "[IP] [CARD]",
    "+1 (202) 555-0100 4111111111111111": "[PHONE] [CARD]",
    "DE89 3704 0044 0532 0130 00, not DE88370400440532013000": "[IBAN], not DE88370400440532013000",
    "BE68 5390 0754 7034 EUR": "[IBAN] EUR",
    "from 2001:db8::8a2e:7334 at 12:30:45": "from [IP] at 12:30:45",
    "Call 202-555-0100": "Call [PHONE]",
    "Part 202-555-0100": "Part 202-555-0100",
    "SSN: 078-05-1120": "SSN: [SSN]",
    "SSN: 000-05-1120": "SSN: 000-05-1120",
    "Call about order 202-555-0100": "Call about order 202-555-0100",
    "On 2024-01-31 it cost 1,234.50 in 256.1.1.1": "On 2024-01-31 it cost 1,234.50 in 256.1.1.1",
}


def brute_force_pii_spans(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(char) for char in reversed(match[0]) if char in "0123456789"]
            luhn_sum = sum(
                sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 14 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


def test_base_spans_match_reference_patterns(documents):
    rng = random.Random(8)
    parts = [
        *"@@...  -+()a_é٣",
        "1",
        "25",
        "0255",
        "256",
        ".1",
        ".2.3",
        "4111111",
        "x.org",
    ]
    texts = ["".join(rng.choices(parts, k=120)) for _ in range(3000)]
    kinds = set()
    for row in detect_pii(documents(texts)).collect():
        expected = sorted(brute_force_pii_spans(row.text), key=lambda span: span[1])
        assert [span[:3] for span in row.spans if span.base] == expected
        kinds.update(span[0] for span in expected)
    assert kinds == set(REFERENCE_PATTERNS)


def test_redaction_uses_checksums_and_context(documents):
    rows = sorted(redact_pii(documents(REDACTION_CASES)).collect())
    assert [row.text for row in rows] == list(REDACTION_CASES.values())


def test_context_adjusts_score_but_never_removes_base_span(documents):
    docs = documents(f"{word} 192.0.2.1" for word in ("version", "see", "client"))
    rows = sorted(detect_pii(docs).collect())
    assert [row.spans[0].score for row in rows] == [0.3, 0.6, 0.9]


def test_handles_edge_case_texts_long_texts_and_duplicate_rows(documents):
    non_pii_texts = [
        *EDGE_CASE_TEXTS,
        *(300_000 * part + "@" for part in ("a", "9", "1 ", "+1", "a@", "999.")),
    ]
    docs = with_conflicting_columns(
        documents([*non_pii_texts, *2 * [(None, "a@b.example")]]), "spans"
    )
    rows = redact_pii(docs).collect()
    assert len(rows) == len(non_pii_texts) + 2 and kept_own_columns(rows)
    assert {row.doc_id: row.text for row in rows} == {
        None: "[EMAIL]",
        **dict(enumerate(non_pii_texts)),
    }
