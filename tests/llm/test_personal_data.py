"""All addresses, numbers and credentials in this module are synthetic test data."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermart.llm import queries
from ordermart.llm.personal_data import (
    BASE_KINDS,
    find_personal_data,
    mask_personal_data,
    masked,
    find_pii_spans,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    row_multiset,
    documents,
    sample_rows,
)

CARD_NUMBER = "4111111111111111"


def reference_spans(text):
    """Return the expected base PII spans, using one regular expression per kind."""

    def extract_digits(value):
        return [int(character) for character in value if character.isdigit()]

    def is_valid_card_number(value):
        luhn_terms = (
            digit * (1 + index % 2)
            for index, digit in enumerate(extract_digits(value)[::-1])
        )
        return (
            14 <= len(extract_digits(value)) <= 19
            and sum(n // 10 + n % 10 for n in luhn_terms) % 10 == 0
        )

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (r"[0-9]+(\.[0-9]+){3}", lambda value: max(map(int, value.split("."))) <= 255),
        (r"[0-9]([ -]?[0-9])+", is_valid_card_number),
        (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    ]
    matches = sorted(
        (match.start(), kind_index, match.end())
        for kind_index, (pattern, is_valid) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )
    return [(BASE_KINDS[kind_index], start, end) for start, kind_index, end in matches]


TEXT_FRAGMENTS = [
    *"@.+- ()a1İ😀",
    "0",
    "255",
    "256",
    "1.2.",
    "x@y.z",
    "+49 30",
    "12345",
    CARD_NUMBER,
    "tel:",
]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25))
@settings(max_examples=1500, deadline=None)
def test_base_spans_match_reference_regexes(fragments):
    text = "".join(fragments)
    assert [
        span for span in find_pii_spans(text) if span.kind in BASE_KINDS
    ] == reference_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("😀 mailto:a.b@example.org.", "😀 mailto:[EMAIL]."),
        ("ann [at] example [dot] org!", "[SPELLED_EMAIL]!"),
        ("ftp://ann:hunter2@localhost/x", "ftp://[LOGIN]@localhost/x"),
        ("root@10.0.0.1 and 10.0.0.256", "[EMAIL] and 10.0.0.256"),
        (
            "Phone: (555) 010-0199, hotel 5550100199",
            "Phone: [LOCAL_PHONE], hotel 5550100199",
        ),
        (f"10.0.0.1 {CARD_NUMBER}", "[IP] [ADJOINED_CARD]"),
        (f"{CARD_NUMBER} 1225", "[ADJOINED_CARD] 1225"),
        ("4111 1111 1111 1111 12/25", "[ADJOINED_CARD] 12/25"),
        ("since 2021 4111-1111-1111-1111", "since 2021 [ADJOINED_CARD]"),
        ("1990 1991 1992 1993 1994 1995 1996 1997", None),
        ("+1 (555) 010-0199 192.168.10.1", "[ADJOINED_PHONE] [IP]"),
        (f"+49 30 5550100. {CARD_NUMBER}", "[ADJOINED_PHONE]. [CARD]"),
        ("+12345678901234567890 points", None),
        (
            "call (555) 010-0199 in (2020) 100-2000",
            "call [LOCAL_PHONE] in (2020) 100-2000",
        ),
        ("from 2001:db8::8a2e:370:7334.", "from [IPV6]."),
        ("std::vector, Face::add and 12:30:45", None),
        ("IBAN GB82 WEST 1234 5698 7654 32.", "IBAN [IBAN]."),
        ("IBAN GB83 WEST 1234 5698 7654 32.", None),
        ("Account no.: 12-345678, account 5", "Account no.: [ACCOUNT], account 5"),
        ("SSN 123-45-6789 or ssn 000-45-6789", "SSN [NATIONAL_ID] or ssn 000-45-6789"),
        ('auth_token = "0f3a99c1d2e4"', 'auth_token = "[SECRET]"'),
        ("a token: something given", None),
        ("at 12 Old Mill Road, down the road", "at [STREET_ADDRESS], down the road"),
        ("version 1.2.3 costs 1 000 000 @ home", None),
    ],
)
def test_masking_uses_context_cues_and_checksums(text, expected):
    assert masked(text, find_pii_spans(text)) == (expected or text)


@pytest.mark.parametrize("text", ["Phone: (555) 010-0199", "+1 (555) 010-0199 today"])
def test_phone_number_is_reported_once(text):
    assert len(find_pii_spans(text)) == 1


@pytest.mark.parametrize(
    "unit",
    ["a", "a@", "1", "1.", "1 ", "1:", "+1", "(2", "://a:", "token=", "1 A road "],
)
def test_adversarial_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    find_pii_spans(unit * (100_000 // len(unit)))
    assert time.process_time() - start_time < 3


def test_sample_data_matches_reference(spark, medium_data):
    report = {
        row.doc_id: row
        for row in queries.personal_data_report(spark, medium_data).collect()
    }
    for doc_id, text, *_ in sample_rows(medium_data):
        base_spans, row = reference_spans(text), report[doc_id]
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in base_spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in base_spans) for kind in BASE_KINDS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert all(any(row[f"n_{kind}"] for row in report.values()) for kind in BASE_KINDS)


def test_masks_pii_at_end_of_long_text(spark):
    docs = documents(spark, [(1, f"{LONG_TEXT} ann@example.org")])
    assert mask_personal_data(docs).first().text == f"{LONG_TEXT} [EMAIL]"


def test_edge_case_rows(odd_docs, no_docs):
    assert [row.spans for row in find_personal_data(odd_docs).collect()] == [[]] * len(
        EDGE_CASE_ROWS
    )
    assert row_multiset(mask_personal_data(odd_docs)) == row_multiset(odd_docs)
    assert find_personal_data(no_docs).count() == 0
