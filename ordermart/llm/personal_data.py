"""Detect and mask personally identifiable information (PII) using anchor expansion.

A single Aho-Corasick pass finds the anchors in a text: at-signs, digits, URL schemes and keywords
such as "IBAN" or "password". A small parser for each PII kind then expands its anchor to the span
boundaries and validates the candidate. Text without anchors is never rescanned, and runtime is
linear in the text length for any input. No shuffle is required.

Base kinds use leftmost matching, and spans of the same kind do not overlap. A candidate that
fails validation is consumed without backtracking to shorter matches.

========= ==========================================================================
``email`` an ASCII address whose domain has at least two labels
``ip``    four dot-separated numbers of at most 255
``card``  14 to 19 digits, with single spaces or hyphens, that pass the Luhn check
``phone`` a plus sign and 10 to 15 digits, with spaces, brackets, dots or hyphens
========= ==========================================================================

Additional kinds require a scheme, keyword, checksum or strict format, and never replace a base
span: ``spelled_email``, ``login``, ``ipv6``, ``local_phone``, ``adjoined_phone``,
``adjoined_card``, ``iban``, ``account``, ``national_id``, ``secret`` and ``street_address``.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cache
from ipaddress import AddressValueError, IPv6Address
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from ordermart.functions.text import quoted
from ordermart.llm.rows import unnest_row, nest_row
from ordermart.llm.tasks import with_derived_columns

BASE_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_FIRST_HEXTET_PATTERN = re.compile(r"(?<![\w:])[0-9A-Fa-f]{1,4}\Z")
_MAX_STREET_NAME_LENGTH = 80
_STREET_ADDRESS_PATTERN = re.compile(
    r"\b[0-9]{1,5}[A-Za-z]?( [A-Z0-9][\w'.-]*){1,4} \Z"
)

# Separators allowed between a keyword and its value, as in `account no.: 123` or `"token" = "abc"`.
_LABEL_SUFFIX_PATTERN = r"(?i: ?(?:number|no\.?|#))?(?i: is)?[ :=#\"']{1,5}"
_ASSIGNMENT_PATTERN = r"[\"']? {0,3}[:=] {0,3}[\"']?"
# A card number after its first digit: contiguous, or in four groups if the issuer digit is 3-6.
_CARD_SUFFIX_PATTERN = (
    r"(?:[0-9]{13,18}|(?<=[3-6])[0-9]{3}(?:[ -][0-9]{4}){3})(?![0-9])"
)


class Span(NamedTuple):
    """A PII match from code point ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class PiiParser:
    """Rules for parsing one PII kind around its ``anchors``.

    ``right`` is matched at the end of the anchor. If it has a ``value`` group, that group is the
    span. Otherwise the span starts at the offset returned by ``left`` (the anchor by default),
    which receives the text, the anchor's start and the end of the parser's previous candidate.
    """

    kind: str
    anchors: Iterable[str]
    right: re.Pattern
    left: Callable[[str, int, int], int | None] = lambda text, anchor, floor: anchor
    valid: Callable[[str], bool] = bool

    def expand(
        self, text: str, anchor: int, anchor_end: int, floor: int
    ) -> Span | None:
        if text[anchor].isalpha() and text[anchor - 1 : anchor].isalnum():
            return None  # The keyword is only a suffix of a longer word.
        match = self.right.match(text, anchor_end)
        if not match:
            return None
        if "value" in self.right.groupindex:
            return Span(self.kind, *match.span("value"))
        start = self.left(text, anchor, floor)
        return None if start is None else Span(self.kind, start, match.end())


def _find_local_part_start(text: str, anchor: int, floor: int) -> int | None:
    start = anchor
    while start > floor and text[start - 1] in _LOCAL_PART_CHARS:
        start -= 1
    return start if start < anchor else None


def _find_first_hextet_start(text: str, anchor: int, floor: int) -> int | None:
    match = _FIRST_HEXTET_PATTERN.search(text, max(floor, anchor - 4), anchor)
    return match.start() if match else None


def _find_house_number_start(text: str, anchor: int, floor: int) -> int | None:
    match = _STREET_ADDRESS_PATTERN.search(
        text, max(floor, anchor - _MAX_STREET_NAME_LENGTH), anchor
    )
    return match.start() if match else None


def _extract_digits(value: str) -> str:
    return re.sub(r"[^0-9]", "", value)


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_ipv6(value: str) -> bool:
    """Validate an IPv6 address.

    Require at least three groups and a digit to avoid matching scoped names in source code.
    """
    try:
        IPv6Address(value)
    except AddressValueError:
        return False
    return len(re.split(":+", value)) >= 3 and bool(_extract_digits(value))


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    if not 14 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    number = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
    return len(compact) >= 15 and int(number) % 97 == 1


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[str], bool]:
    return lambda value: min_digits <= len(_extract_digits(value)) <= max_digits


PARSERS = (
    PiiParser(
        "email",
        ["@"],
        re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        _find_local_part_start,
    ),
    PiiParser(
        "ip", string.digits, re.compile(r"[0-9]*(?:\.[0-9]+){0,3}"), valid=_is_ip
    ),
    PiiParser(
        "card", string.digits, re.compile(r"[0-9]*(?:[ -][0-9]+)*"), valid=_is_card
    ),
    PiiParser(
        "phone",
        ["+"],
        re.compile(r"[0-9][ ().0-9-]+[0-9]"),
        valid=_make_digit_count_validator(10, 15),
    ),
    PiiParser(
        "spelled_email",
        ["[at]", "(at)", " [at] ", " (at) "],
        re.compile(r"[A-Za-z0-9-]+(?:(?:\.| ?[\[(](?i:dot)[\])] ?)[A-Za-z0-9-]+)+"),
        _find_local_part_start,
    ),
    PiiParser("login", ["://"], re.compile(r"(?P<value>[^\s/@:]+:[^\s/@]+)@")),
    PiiParser(
        "ipv6",
        [":"],
        re.compile(r"(?:[0-9A-Fa-f]{0,4}:){1,6}[0-9A-Fa-f]{1,4}(?!:?\w)"),
        _find_first_hextet_start,
        _is_ipv6,
    ),
    PiiParser(
        "local_phone",
        ["tel", "telephone", "phone", "mobile", "fax", "sms"],
        re.compile(rf"\.?{_LABEL_SUFFIX_PATTERN}(?P<value>\(?[0-9][ ().0-9-]+[0-9])"),
        valid=_make_digit_count_validator(7, 15),
    ),
    # The North American format needs no keyword. With a country code it matches as a base phone.
    PiiParser(
        "local_phone",
        ["("],
        re.compile(r"(?<!\+1 .)[2-9][0-9]{2}\) ?[0-9]{3}-[0-9]{4}\b"),
    ),
    # Catch numbers that the base parsers miss because they are adjacent to another number.
    PiiParser(
        "adjoined_phone",
        ["+"],
        re.compile(
            r"[0-9](?=(?:[ ().-]{0,3}[0-9]){15})(?:[ ().-]{0,3}[0-9]){9,14}(?=[).]{0,2} )"
        ),
    ),
    PiiParser(
        "adjoined_card",
        string.digits,
        re.compile(
            rf"(?<=[0-9][ -].){_CARD_SUFFIX_PATTERN}|(?<![0-9].){_CARD_SUFFIX_PATTERN}(?=[ -][0-9])"
        ),
        valid=_is_card,
    ),
    PiiParser(
        "iban",
        ["iban"],
        re.compile(
            _LABEL_SUFFIX_PATTERN
            + r"(?P<value>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"
        ),
        valid=_is_iban,
    ),
    PiiParser(
        "account",
        ["account", "acct", "routing"],
        re.compile(rf"\.?{_LABEL_SUFFIX_PATTERN}(?P<value>[0-9]+(?:[ -][0-9]+)*)"),
        valid=_make_digit_count_validator(6, 20),
    ),
    PiiParser(
        "national_id",
        ["ssn", "social security"],
        re.compile(
            _LABEL_SUFFIX_PATTERN
            + r"(?P<value>(?!000|666|9)[0-9]{3}-?(?!00)[0-9]{2}-?[0-9]{4})\b"
        ),
    ),
    PiiParser(
        "secret",
        [
            "password",
            "passwd",
            "secret",
            "token",
            "apikey",
            "api_key",
            "api key",
            "access_key",
        ],
        re.compile(_ASSIGNMENT_PATTERN + r"(?P<value>[^\s\"',;]{8,})"),
        valid=lambda value: any(map(str.isdigit, value)),
    ),
    PiiParser(
        "street_address",
        ["street", "avenue", "boulevard", "road", "lane", "drive"],
        re.compile(r"\b"),
        _find_house_number_start,
    ),
)


@cache
def _build_anchor_automaton() -> ahocorasick.Automaton:
    """Build an automaton that maps each anchor to its length and the indices of its parsers."""
    parsers_by_anchor = defaultdict(list)
    for parser_index, parser in enumerate(PARSERS):
        for anchor in parser.anchors:
            parsers_by_anchor[anchor].append(parser_index)
    automaton = ahocorasick.Automaton()
    for anchor, parser_indices in parsers_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), parser_indices))
    automaton.make_automaton()
    return automaton


def find_pii_spans(text: str) -> list[Span]:
    """Return the PII spans in ``text``, sorted by start offset and then by ``PARSERS`` order."""
    matches = []
    consumed_until = [0] * len(PARSERS)
    # Lowercasing bytes affects only ASCII, which preserves character offsets.
    for last_pos, (length, parser_indices) in _build_anchor_automaton().iter(
        text.encode().lower().decode()
    ):
        anchor = last_pos + 1 - length
        for parser_index in parser_indices:
            if anchor < consumed_until[parser_index]:
                continue
            parser = PARSERS[parser_index]
            if span := parser.expand(
                text, anchor, last_pos + 1, consumed_until[parser_index]
            ):
                consumed_until[parser_index] = span.end
                if parser.valid(text[span.start : span.end]):
                    matches.append((span.start, parser_index, span))
    return list(dict.fromkeys(span for _, _, span in sorted(matches)))


def masked(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with a label like ``[EMAIL]``, merging overlaps under the first label."""
    parts, offset = [], 0
    for kind, start, end in spans:
        if start >= offset:
            parts += [text[offset:start], f"[{kind.upper()}]"]
        offset = max(offset, end)
    return "".join([*parts, text[offset:]])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add a ``spans`` column with the kind, start and end of each PII match in ``text``.

    All rows are preserved, including duplicates. Null or empty text yields no spans, and long
    text is scanned without truncation. An existing ``spans`` column is replaced.
    """

    def find_spans_in_batch(texts: pa.Array) -> list:
        return [[find_pii_spans(text) for text in texts.to_pylist()]]

    return with_derived_columns(
        docs,
        "text",
        find_spans_in_batch,
        "spans array<struct<kind string, start long, end long>>",
    )


def mask_personal_data(docs: DataFrame, length_col: str = "n_chars") -> DataFrame:
    """Replace PII in the ``text`` column with placeholder labels.

    If ``length_col`` exists, it is recomputed for masked rows. All rows and other columns are
    preserved. Null text and text without PII are left unchanged.
    """

    def mask_batch(texts: pa.Array) -> list:
        texts_with_spans = ((text, find_pii_spans(text)) for text in texts.to_pylist())
        return [
            [masked(text, spans) if spans else None for text, spans in texts_with_spans]
        ]

    masked_df = with_derived_columns(
        nest_row(docs, "text"), "text", mask_batch, "masked string"
    )
    row = col("row").withField("text", coalesce("masked", "row.text"))
    if length_col in docs.columns:
        masked_length = F.length("masked").cast(docs.schema[length_col].dataType)
        row = row.withField(
            quoted(length_col), coalesce(masked_length, col("row")[length_col])
        )
    return unnest_row(masked_df.select(row.alias("row")))
