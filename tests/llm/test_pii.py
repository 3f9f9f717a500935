"""Tests for PII detection and masking. All addresses and card, account and phone numbers are fake."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm import pii, queries
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


def extract_digits(found: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", found)]


def is_card(found: str) -> bool:
    digits = extract_digits(found)[::-1]
    luhn_sum = sum(
        2 * digit - 9 * (digit > 4) if i % 2 else digit
        for i, digit in enumerate(digits)
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda found: max(map(int, found.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda found: 9 <= len(extract_digits(found)) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


TEXT_FRAGMENTS = [
    *"a@.+- (01😀\n",
    "a@b.c",
    "1.2",
    ".255",
    ".256",
    "4111111111111111",
    "+4912345",
    "0000",
]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=3, max_size=25).map("".join))
def test_high_confidence_spans_match_reference_patterns(text):
    actual = pii.find_spans(f"{text} order")
    assert [
        span[:3] for span in actual if span.kind in REFERENCE_RULES
    ] == reference_spans(text)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("pay GB82 WEST 1234 5698 7654 32 now", "pay [IBAN] now"),
        ("pay BE68 5390 0754 7034 EUR 5", "pay [IBAN] EUR 5"),
        ("pay GB82WEST12345698765432.", "pay [IBAN]."),
        ("pay GB83WEST12345698765432.", None),
        ("4111111111111111 5500 0000 0000 0004", "[CARD] [CARD]"),
        ("+1 (555) 555-0100 10.20.30.40", "[PHONE] [IP]"),
        ("ssn 219-09-9999", "ssn [SSN]"),
        ("part 219-09-9999", None),
        ("ssn 666-09-9999", None),
        ("Call (555) 010-0199.", "Call [PHONE]."),
        ("Call about order (555) 010-0199.", None),
        ("from 2001:db8::8a2e:370:7334 at 10:30:45", "from [IPV6] at 10:30:45"),
        ("1.2.3.4@example.com, 4111 1111 1111 1112", "[EMAIL], 4111 1111 1111 1112"),
    ],
)
def test_masking_depends_on_checksums_and_context(text, expected):
    assert pii.mask_spans(text, pii.find_spans(text)) == (expected or text)


def test_context_words_adjust_confidence_score():
    scores = [
        pii.find_spans(f"{word} 10.1.2.3")[0].score
        for word in ("version", "see", "Server")
    ]
    assert scores == [0.5, 0.7, 1.0]


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "1.", "+1(", "a@", "a:", "AB12 "])
def test_find_spans_runs_in_linear_time_on_repetitive_input(unit):
    start_time = time.process_time()
    spans = pii.find_spans(unit * 100_000 + " @ x@example.com")
    assert spans[-1].kind == "email" and time.process_time() - start_time < 10


def test_handles_edge_case_rows_and_preserves_other_columns(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "😀 a@example.com")] * 2]
    docs_df = documents(spark, rows)
    result_df = pii.find_personal_data(docs_df)
    assert result_df.columns == docs_df.columns
    assert [row.spans for row in result_df.collect()] == [[]] * 7 + [
        [("email", 2, 15, 0.9)]
    ] * 2
    assert [row.text for row in pii.mask_personal_data(docs_df).collect()] == [
        *EDGE_CASE_TEXTS,
        *["😀 [EMAIL]"] * 2,
    ]
    assert pii.find_personal_data(documents(spark, [])).collect() == []


def test_query_hashes_and_counts_high_confidence_spans(spark, medium_dir):
    texts = dict(
        queries.read(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    rows = queries.personal_data_spans(spark, medium_dir).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = reference_spans(texts[row.doc_id] or "")
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert list(row[1:5]) == [
            [span[0] for span in spans].count(kind) for kind in REFERENCE_RULES
        ]
