"""PII detection and redaction using regexes, checksum validation and context keyword scoring."""

import ipaddress
import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from weirhouse.llm.workers import prepare_workers, to_utf8_list

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, score: double, base: boolean>>"
)
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "score": pa.float64(),
        "base": pa.bool_(),
    }
)

# Every PII span contains a digit or "@", so texts with neither can be skipped.
_PREFILTER_PATTERN = "[0-9@]"
_EMAIL_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NOT_A_DIGIT = re.compile("[^0-9]")
_LETTERS = re.compile(r"[^\W\d_]+")

_CONTEXT_CHARACTERS = 40
_CONTEXT_WEIGHT = 0.3

# English, German, French and Spanish context keywords for each PII kind. The key order is the
# tie-breaker when sorting spans with the same start offset.
_CONTEXT_KEYWORDS = {
    "email": {"email", "mail", "contact", "kontakt", "courriel", "correo"},
    "ip": {"ip", "ipv", "address", "host", "client", "login", "adresse", "dirección"},
    "card": {
        "card",
        "credit",
        "debit",
        "visa",
        "mastercard",
        "kreditkarte",
        "carte",
        "tarjeta",
    },
    "phone": {
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    },
    "iban": {"iban", "account", "bank", "konto", "compte", "cuenta"},
    "ssn": {"ssn", "social", "taxpayer"},
}
# Keywords that suggest a nearby number is a non-personal identifier.
_NEGATIVE_CONTEXT_KEYWORDS = {
    "version",
    "build",
    "isbn",
    "order",
    "serial",
    "sku",
    "tracking",
}

PII_KINDS = tuple(_CONTEXT_KEYWORDS)


def detect_pii(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add ``spans``, an array of PII matches (``kind``, ``start``, ``end``, ``score``, ``base``).

    Offsets are zero-based code point indices with exclusive ends. Spans are sorted by start, then
    by ``PII_KINDS`` order. Base spans (email addresses, IPv4 addresses, card numbers and
    international phone numbers in standard formats) are reported regardless of score. Other spans
    must reach ``min_score`` and are dropped if earlier matches fully cover them. Spans may overlap.

    Null or empty text has no spans. Rows are processed independently, in time linear in the text
    length, so duplicates and null ids need no special handling. Empty input returns no rows. Other
    columns pass through, except that an existing ``spans`` column is overwritten.
    """
    prepare_workers(docs.sparkSession)

    def detect_batch(texts: pa.Array) -> pa.Array:
        is_candidate = pc.match_substring_regex(texts, _PREFILTER_PATTERN).fill_null(
            False
        )
        spans = [[] for _ in range(len(texts))]
        for row_index, text in zip(
            np.flatnonzero(is_candidate), to_utf8_list(texts.filter(is_candidate))
        ):
            spans[row_index] = _find_spans(text.decode(errors="replace"), min_score)
        return pa.array(spans, pa.list_(_SPAN_TYPE))

    detect_udf = arrow_udf(detect_batch, _SPANS_SCHEMA).asNondeterministic()
    return docs.withColumn("spans", detect_udf(col("text").cast("string")))


def redact_pii(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Run ``detect_pii`` and replace each span in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder. Null text stays null.
    """

    def redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        has_pii = pc.greater(pc.list_value_length(spans), 0)
        pairs = zip(
            to_utf8_list(texts.filter(has_pii)), spans.filter(has_pii).to_pylist()
        )
        redacted = [
            _redact_spans(text.decode(errors="replace"), row_spans)
            for text, row_spans in pairs
        ]
        return pc.replace_with_mask(texts, has_pii, pa.array(redacted, texts.type))

    redacted = arrow_udf(redact_batch, "string")(col("text").cast("string"), "spans")
    return detect_pii(docs, min_score).withColumn("text", redacted)


def passes_luhn(digits: str) -> bool:
    """Return whether a payment card number has a valid Luhn checksum."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod97(iban: str) -> bool:
    """Return whether an IBAN has a valid mod-97 checksum."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _make_card_validator(min_digits: int) -> Callable[[str], bool]:
    def is_valid_card(found: str) -> bool:
        digits = _NOT_A_DIGIT.sub("", found)
        return min_digits <= len(digits) <= 19 and passes_luhn(digits)

    return is_valid_card


def _is_phone(found: str) -> bool:
    return 10 <= len(_NOT_A_DIGIT.sub("", found)) <= 15


def _is_ipv4(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_ipv6(found: str) -> bool:
    try:
        ipaddress.IPv6Address(found)
    except ValueError:
        return False
    return any(char.isdigit() for char in found)


def _is_iban(found: str) -> bool:
    iban = found.replace(" ", "")
    return 15 <= len(iban) <= 34 and passes_mod97(iban)


def _is_ssn(found: str) -> bool:
    area, group, serial = map(int, found.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _make_regex_finder(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    compiled = re.compile(pattern, re.ASCII)
    return lambda text: (match.span() for match in compiled.finditer(text))


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans, matching the domain before the local part to avoid rescanning long words."""
    search_start = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end()
            search_start = domain.end()
        else:
            search_start = domain.start()


_find_iban_candidates = _make_regex_finder(
    r"\b[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?\b"
)


def _find_ibans(text: str) -> Iterator[tuple[int, int]]:
    """Yield IBAN spans, trimming trailing groups until the checksum passes.

    Trimming is needed because a short word after an IBAN can match as another group.
    """
    for start, end in _find_iban_candidates(text):
        while end > start and not _is_iban(text[start:end]):
            end = text.rfind(" ", start, end)
        if end > start:
            yield start, end


@dataclass(frozen=True)
class _Recogniser:
    kind: str
    propose: Callable[[str], Iterator[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float
    base: bool = False


_RECOGNISERS = (
    _Recogniser("email", _find_emails, bool, 0.8, base=True),
    _Recogniser(
        "ip",
        _make_regex_finder(r"\d(?<!\d\d)\d*+(?:\.\d++){3}"),
        _is_ipv4,
        0.6,
        base=True,
    ),
    _Recogniser(
        "card",
        _make_regex_finder(r"\d(?:[ -]?\d)++"),
        _make_card_validator(14),
        0.7,
        base=True,
    ),
    _Recogniser(
        "phone", _make_regex_finder(r"\+\d[ ().\d-]+\d"), _is_phone, 0.7, base=True
    ),
    # Card and phone numbers that the base patterns miss because another number is adjacent.
    _Recogniser(
        "card",
        _make_regex_finder(r"\d(?<!\w\d)\d{13,18}\b"),
        _make_card_validator(14),
        0.6,
    ),
    _Recogniser(
        "card",
        _make_regex_finder(r"\d(?<!\w\d)\d{3}(?:[ .-]\d{4}){3}\b"),
        _make_card_validator(16),
        0.4,
    ),
    _Recogniser(
        "phone",
        _make_regex_finder(r"\+\d{1,3} ?\(\d{2,4}\) ?\d{3,4}[ .-]\d{4}\b"),
        _is_phone,
        0.6,
    ),
    # Ambiguous formats that need a nearby context keyword to reach the default threshold.
    _Recogniser(
        "card", _make_regex_finder(r"4(?<!\w4)\d{12}\b"), _make_card_validator(13), 0.3
    ),
    _Recogniser(
        "phone",
        _make_regex_finder(r"(?:\(\d{3}\) ?|\b\d{3}[ .-])\d{3}[ .-]\d{4}\b"),
        bool,
        0.3,
    ),
    _Recogniser(
        "phone",
        _make_regex_finder(r"0(?<![\w.]0)\d(?:[ ./-]?\d){8,11}\b"),
        _is_phone,
        0.3,
    ),
    _Recogniser(
        "ssn",
        _make_regex_finder(r"\d(?<![\w-]\d)\d\d-\d\d-\d{4}(?![\w-])"),
        _is_ssn,
        0.3,
    ),
    _Recogniser("iban", _find_ibans, _is_iban, 0.8),
    _Recogniser(
        "ip",
        _make_regex_finder(r"(?i)(?<![\w:])[\da-f]{4}(?:::?[\da-f]{1,4}){1,7}\b"),
        _is_ipv6,
        0.6,
    ),
)


def _find_spans(text: str, min_score: float) -> list[tuple]:
    spans, covered = [], bytearray(len(text))
    for recogniser in _RECOGNISERS:
        for start, end in recogniser.propose(text):
            if not recogniser.confirm(text[start:end]):
                continue
            score = _score_span(recogniser, text, start, end)
            if recogniser.base or (score >= min_score and 0 in covered[start:end]):
                spans.append((recogniser.kind, start, end, score, recogniser.base))
                covered[start:end] = b"\1" * (end - start)
    return sorted(spans, key=lambda span: (span[1], PII_KINDS.index(span[0]), span[2]))


def _score_span(recogniser: _Recogniser, text: str, start: int, end: int) -> float:
    left_context = text[max(0, start - _CONTEXT_CHARACTERS) : start]
    context_words = set(
        _LETTERS.findall(
            f"{left_context} {text[end : end + _CONTEXT_CHARACTERS]}".lower()
        )
    )
    context_signal = bool(context_words & _CONTEXT_KEYWORDS[recogniser.kind]) - bool(
        context_words & _NEGATIVE_CONTEXT_KEYWORDS
    )
    return round(
        min(1.0, max(0.0, recogniser.score + context_signal * _CONTEXT_WEIGHT)), 2
    )


def _redact_spans(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
