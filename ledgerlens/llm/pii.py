"""PII detection and masking.

A regex finds candidate spans, a validator checks them, and context words adjust their confidence
scores. Email addresses, IP addresses, card numbers and international phone numbers score high
enough to be kept in any context. Ambiguous patterns require a supporting context word.

Texts are processed independently, in one pass without a shuffle. Every regex runs in linear time.
"""

import re
from collections.abc import Callable, Iterator
from ipaddress import IPv6Address
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_SCORE = 0.5

CONTEXT_BEFORE, CONTEXT_AFTER = 48, 24
SUPPORT, DOUBT = 0.3, 0.2

# Context words that indicate a serial or reference number rather than PII.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "build invoice isbn order release section serial sku version".split()
)
PHONE_CONTEXT_WORDS = (
    "call cell fax mobile phone tel telefon telephone teléfono téléphone"
)
CARD_CONTEXT_WORDS = "card carte credit karte tarjeta visa"
IP_CONTEXT_WORDS = "address client host ip ipv server"

# Every PII span contains one of these characters, so texts without any can be skipped.
PREFILTER_PATTERN = "[0-9@:]"

CONTEXT_WORD_RE = re.compile(r"[^\W\d_]+")
NON_DIGIT_RE = re.compile(r"[^0-9]")

EMAIL_RE = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
EMAIL_AT_RUN_START_RE = re.compile(rf"(?<![A-Za-z0-9._%+-]){EMAIL_RE.pattern}")
IP_RE = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# CARD_RE and PHONE_RE greedily consume adjacent numbers. These match common formats in such a run.
ADJOINED_CARD_RE = re.compile(
    r"[0-9](?<!\w.)[0-9]{3}(?:[0-9]{9,15}|(?:[ -][0-9]{4}){3})\b"
)
ADJOINED_PHONE_RE = re.compile(
    r"\+[0-9]{1,3}(?:[0-9]{8,12}|[ .-]?\(?[0-9]{3}\)?(?:[ .-][0-9]{3,4}){2})\b"
)
IBAN_RE = re.compile(
    r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b"
)
SOCIAL_SECURITY_RE = re.compile(
    r"[0-9](?<![\w-].)[0-9]{2}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])"
)
LOCAL_PHONE_RE = re.compile(
    r"[(0-9](?<![\w+().-].)[0-9]{1,4}\)?(?:[ ./-]?[0-9]){5,9}(?!\w)"
)
IPV6_RE = re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])")

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, score: double>>"
SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "score": pa.float64(),
        }
    )
)


class Span(NamedTuple):
    """A PII match with code point offsets ``start`` (inclusive) and ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    score: float


def _find_emails(text: str) -> Iterator[re.Match]:
    """Yield leftmost email matches, trying only valid starts so long words are scanned once."""
    end = 0 if "@" in text else len(text)
    while match := EMAIL_RE.match(text, end) or EMAIL_AT_RUN_START_RE.search(text, end):
        yield match
        end = match.end()


def _find_ibans(text: str) -> Iterator[re.Match]:
    """Yield IBAN matches, trimming short uppercase words that were matched as trailing groups."""
    for match in IBAN_RE.finditer(text):
        while match and not passes_mod_97(match[0]):
            match = IBAN_RE.fullmatch(
                text, match.start(), match.start() + match[0].rfind(" ")
            )
        if match:
            yield match


def _find_ipv6_addresses(text: str) -> Iterator[re.Match]:
    return IPV6_RE.finditer(text if ":" in text else "")


def _extract_digits(found: str) -> str:
    return NON_DIGIT_RE.sub("", found)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    compact = iban.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _is_ip(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    digits = _extract_digits(found)
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(found: str) -> bool:
    return 9 <= len(_extract_digits(found)) <= 15


def _is_social_security(found: str) -> bool:
    digits = _extract_digits(found)
    area = int(digits[:3])
    group = int(digits[3:5])
    serial = int(digits[5:])
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_ipv6(found: str) -> bool:
    try:
        return not IPv6Address(found).is_reserved
    except ValueError:
        return False


class Recogniser(NamedTuple):
    kind: str
    propose: Callable[[str], Iterator[re.Match]]
    confirm: Callable[[str], bool]
    score: float
    supporting_words: str


CORE_RECOGNISERS = (
    Recogniser("email", _find_emails, bool, 0.9, "contact correo courriel email mail"),
    Recogniser("ip", IP_RE.finditer, _is_ip, 0.7, IP_CONTEXT_WORDS),
    Recogniser("card", CARD_RE.finditer, _is_card, 0.7, CARD_CONTEXT_WORDS),
    Recogniser("phone", PHONE_RE.finditer, _is_phone, 0.7, PHONE_CONTEXT_WORDS),
)
EXTENDED_RECOGNISERS = (
    Recogniser(
        "iban", _find_ibans, passes_mod_97, 0.8, "account bank compte cuenta iban konto"
    ),
    Recogniser(
        "adjoined_card", ADJOINED_CARD_RE.finditer, _is_card, 0.6, CARD_CONTEXT_WORDS
    ),
    Recogniser(
        "adjoined_phone",
        ADJOINED_PHONE_RE.finditer,
        _is_phone,
        0.6,
        PHONE_CONTEXT_WORDS,
    ),
    Recogniser("ipv6", _find_ipv6_addresses, _is_ipv6, 0.6, IP_CONTEXT_WORDS),
    Recogniser(
        "ssn",
        SOCIAL_SECURITY_RE.finditer,
        _is_social_security,
        0.3,
        "security social ssn",
    ),
    Recogniser(
        "local_phone", LOCAL_PHONE_RE.finditer, _is_phone, 0.3, PHONE_CONTEXT_WORDS
    ),
)
CORE_KINDS = tuple(recogniser.kind for recogniser in CORE_RECOGNISERS)


def _score_span(recogniser: Recogniser, text: str, start: int, end: int) -> float:
    context = f"{text[max(0, start - CONTEXT_BEFORE) : start]} {text[end : end + CONTEXT_AFTER]}"
    context_words = set(CONTEXT_WORD_RE.findall(context.lower()))
    has_positive = not context_words.isdisjoint(recogniser.supporting_words.split())
    has_negative = not context_words.isdisjoint(NEGATIVE_CONTEXT_WORDS)
    return round(
        min(1.0, recogniser.score + SUPPORT * has_positive - DOUBT * has_negative), 2
    )


def find_spans(text: str, min_score: float = MIN_SCORE) -> list[Span]:
    """Return the PII spans in ``text``, sorted by start offset and then by recogniser order.

    Spans of the same kind are leftmost and non-overlapping; a match that fails validation is not
    retried with a shorter span. Extended recognisers skip matches fully covered by earlier kinds.
    """
    spans, covered = [], bytearray(len(text))
    for recogniser in CORE_RECOGNISERS + EXTENDED_RECOGNISERS:
        for match in recogniser.propose(text):
            start, end = match.span()
            is_eligible = (
                recogniser.kind in CORE_KINDS or covered.find(0, start, end) >= 0
            )
            if not (is_eligible and recogniser.confirm(match[0])):
                continue
            if (score := _score_span(recogniser, text, start, end)) >= min_score:
                spans.append(Span(recogniser.kind, start, end, score))
                covered[start:end] = b"\1" * (end - start)
    return sorted(spans, key=lambda span: span.start)


def mask_spans(text: str, spans: list[Span]) -> str:
    """Replace spans with placeholders like ``[EMAIL]``; overlaps merge and use the first kind."""
    parts, end = [], 0
    for span in spans:
        if span.start >= end:
            parts += text[end : span.start], f"[{span.kind.split('_')[-1].upper()}]"
        end = max(end, span.end)
    return "".join([*parts, text[end:]])


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    """Return the texts as a list, replacing those that cannot contain a PII span with None."""
    return pc.if_else(
        pc.match_substring_regex(texts, PREFILTER_PATTERN), texts, None
    ).to_pylist()


def detect_personal_data_spans(
    text: Column | str, min_score: float = MIN_SCORE
) -> Column:
    """Return the PII spans ``(kind, start, end, score)`` of a text column; see ``find_spans``."""

    @F.arrow_udf(SPANS_SCHEMA)
    def find_spans_udf(texts: pa.Array) -> pa.Array:
        spans = [
            find_spans(text, min_score) if text else []
            for text in _prefilter_texts(texts)
        ]
        return pa.array(spans, SPANS_TYPE)

    return find_spans_udf(text)


def find_personal_data(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add a ``spans`` column to ``docs`` with the PII detected in each row's full ``text``.

    Null or empty text has no spans. Rows are processed independently, so duplicates are preserved
    and empty input gives empty output. An existing ``spans`` column is replaced; other columns pass
    through.
    """
    return docs.withColumn("spans", detect_personal_data_spans("text", min_score))


def mask_personal_data(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Mask the spans that ``find_personal_data`` detects in ``text``, preserving nulls."""

    @F.arrow_udf("string")
    def mask_udf(texts: pa.Array) -> pa.Array:
        masked = [
            text and mask_spans(text, find_spans(text, min_score))
            for text in _prefilter_texts(texts)
        ]
        return pc.coalesce(pa.array(masked, texts.type), texts)

    return docs.withColumn("text", mask_udf("text"))
