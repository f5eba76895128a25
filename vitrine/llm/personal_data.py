"""Personal data (PII) detection and masking by anchor expansion.

A single Aho-Corasick pass finds every anchor: at-signs, URL schemes, digits and keywords. At each
anchor, a small parser matches left and right to find the value's boundaries, and a validator
accepts or rejects it. Text without anchors needs no further work, regardless of the number of kinds.
"""

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from string import digits
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column

from vitrine.llm.batches import as_objects, map_texts_with_setup

BASE_KINDS = ("email", "ip", "card", "phone")
SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "kind": pa.string()})
)


class Span(NamedTuple):
    """A PII match. Offsets are in code points, and `end` is exclusive."""

    start: int
    end: int
    kind: str


class Parser(NamedTuple):
    """The rule for matching one kind of PII around its lowercase `anchors`.

    `after` is matched from the anchor's start, and `before` backwards from there. If a group named
    `value` is present, the span covers only that group. With `shrinks`, a value that fails
    validation is retried with its trailing space-separated parts removed one at a time.
    """

    kind: str
    anchors: Sequence[str]
    after: str
    before: str = ""
    is_valid: Callable[[str], bool] = bool
    shrinks: bool = False


def find_personal_data(text: Column | str) -> Column:
    """Return all `Span` structs in a text, sorted by start offset and then by `PARSERS` order.

    Within a kind, matches are leftmost and non-overlapping, and a match that fails validation still
    consumes its text. Spans of the `BASE_KINDS` are always kept, even if they overlap. Other spans
    are kept unless an earlier span covers them. A null or empty text has no spans.
    """
    return_type = "array<struct<start: int, end: int, kind: string>>"
    return map_texts_with_setup(lambda: _Scanner().find_all, text, return_type)


def mask_personal_data(text: Column | str) -> Column:
    """Replace each span with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans share one placeholder, named after the first. Null becomes an empty string.
    """
    return map_texts_with_setup(lambda: _Scanner().mask_all, text, "string")


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[str], bool]:
    return lambda value: min_digits <= sum(map(value.count, digits)) <= max_digits


def _is_ipv4(value: str) -> bool:
    octets = (octet.lstrip("0").zfill(3) for octet in value.split("."))
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return sum(map(bool, value.split(":"))) >= 3


def _is_card(value: str) -> bool:
    """Return whether the value has 12 to 19 digits and passes the Luhn check."""
    card_digits = [int(char) for char in reversed(value) if char in digits]
    doubled = (sum(divmod(2 * digit, 10)) for digit in card_digits[1::2])
    return (
        12 <= len(card_digits) <= 19
        and (sum(card_digits[::2]) + sum(doubled)) % 10 == 0
    )


def _is_iban(value: str) -> bool:
    iban = value.replace(" ", "")
    numeric_iban = "".join(str(int(char, 36)) for char in iban[4:] + iban[:4])
    return 15 <= len(iban) <= 34 and int(numeric_iban) % 97 == 1


def _make_keyword_parser(
    kind: str, keywords: Sequence[str], value: str, **options
) -> Parser:
    """Build a parser for a value that only a preceding keyword distinguishes from other numbers."""
    separator = r"[^\w(+]{0,3}(?:(?:number|num|no|nr|is)[^\w(+]{1,3}){0,2}"
    return Parser(
        kind,
        keywords,
        rf"(?i:\b(?:{'|'.join(keywords)}){separator})(?P<value>{value})\b",
        **options,
    )


_MAILBOX = r"[A-Za-z0-9._%+-]++"
_DOMAIN_LABEL = r"[A-Za-z0-9-]++"
_LETTERS = r"\p{Latin}\p{Greek}\p{Cyrillic}0-9"
_STREET_SUFFIXES = (
    "Street",
    "Avenue",
    "Road",
    "Lane",
    "Boulevard",
    "Drive",
    "Terrace",
    "Square",
)
PARSERS = (
    Parser("email", "@", rf"@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})++", before=_MAILBOX),
    Parser("ip", digits, r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", is_valid=_is_ipv4),
    Parser("card", digits, r"[0-9](?:[ -]?[0-9]++)++", is_valid=_is_card),
    Parser(
        "phone",
        "+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        is_valid=_make_digit_count_validator(9, 15),
    ),
    Parser(
        "unicode_email",
        "@",
        rf"@[{_LETTERS}-]++(?:\.[{_LETTERS}-]++)++",
        before=rf"[{_LETTERS}._%+-]{{1,64}}",
    ),
    Parser(
        "spelled_email",
        ("[at]", "(at)", "{at}"),
        rf".... ?{_DOMAIN_LABEL}(?:(?:\.| ?[\[({{](?i:dot)[\])}}] ?){_DOMAIN_LABEL})++",
        before=rf"{_MAILBOX} ?",
    ),
    Parser("url_login", ("://",), r"://(?P<value>[^\s/@:?#]++(?::[^\s/@]*+)?)@"),
    Parser(
        "ipv6",
        ":",
        r"(?::[0-9A-Fa-f]{0,4}){1,6}:[0-9A-Fa-f]{1,4}\b",
        before=r"(?<![\w:])[0-9A-Fa-f]{0,4}",
        is_valid=_is_ipv6,
    ),
    Parser(
        "street_address",
        [f" {suffix.lower()}" for suffix in _STREET_SUFFIXES],
        rf" (?:{'|'.join(_STREET_SUFFIXES)})\b",
        before=r"\b[0-9]{1,5}[A-Za-z]?(?: (?:\p{Lu}[\w.'-]{0,20}|[0-9]{1,3}[a-z]{2})){1,3}",
    ),
    Parser(
        "iban",
        digits,
        r"(?<=[A-Z])[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        before=r"\b[A-Z]{2}",
        is_valid=_is_iban,
        shrinks=True,
    ),
    # Card and phone numbers adjacent to other digits, which the base parsers would reject.
    Parser(
        "adjoined_card",
        "23456",
        r"\b(?:[0-9]{15,16}|[0-9]{4}(?:[ -][0-9]{4}){3})\b",
        is_valid=_is_card,
    ),
    Parser(
        "adjoined_phone",
        "+",
        r"\+[0-9]{1,3} ?\([0-9]{2,4}\) ?[0-9]{3,4}[ -][0-9]{4}\b",
    ),
    _make_keyword_parser(
        "local_phone",
        (
            "tel",
            "telephone",
            "phone",
            "mobile",
            "fax",
            "telefon",
            "teléfono",
            "téléphone",
        ),
        r"\(?[0-9][ ()./0-9-]{5,22}[0-9]",
        is_valid=_make_digit_count_validator(7, 15),
        shrinks=True,
    ),
    _make_keyword_parser(
        "account",
        ("account", "acct", "routing", "konto", "kontonummer", "compte", "cuenta"),
        r"[0-9](?:[ -]?[0-9]){5,25}",
    ),
    _make_keyword_parser(
        "national_id",
        ("ssn", "social security"),
        r"(?!000|666|9)[0-9]{3}[ -]?(?!00)[0-9]{2}[ -]?(?!0000)[0-9]{4}",
    ),
    _make_keyword_parser(
        "passport",
        ("passport",),
        r"[A-Z0-9]{6,9}",
        is_valid=_make_digit_count_validator(4, 9),
    ),
)


class _Scanner:
    """Holds the anchor automaton and the compiled parser patterns. Built once per task."""

    def __init__(self):
        self._after = [regex.compile(parser.after).match for parser in PARSERS]
        self._before = [
            regex.compile(parser.before, regex.REVERSE).match for parser in PARSERS
        ]
        self._anchors = ahocorasick.Automaton()
        for parser_id, parser in enumerate(PARSERS):
            for anchor in parser.anchors:
                _, existing_ids = self._anchors.get(anchor, (0, ()))
                self._anchors.add_word(
                    anchor, (len(anchor), (*existing_ids, parser_id))
                )
        self._anchors.make_automaton()

    def find_all(self, texts: pa.Array) -> pa.Array:
        return pa.array([spans for _, spans in self._scan(texts)], SPANS_ARROW_TYPE)

    def mask_all(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [_mask(text, spans) for text, spans in self._scan(texts)], pa.string()
        )

    def _scan(self, texts: pa.Array) -> Iterator[tuple[str, list[Span]]]:
        # ASCII-only lowercasing preserves character offsets.
        for text, lower_text in zip(
            as_objects(texts), as_objects(pc.ascii_lower(texts)), strict=True
        ):
            spans, max_end = [], 0
            for start, parser_id, end in sorted(self._expand_anchors(text, lower_text)):
                if (kind := PARSERS[parser_id].kind) in BASE_KINDS or end > max_end:
                    spans.append(Span(start, end, kind))
                    max_end = max(max_end, end)
            yield text, spans

    def _expand_anchors(
        self, text: str, lower_text: str
    ) -> Iterator[tuple[int, int, int]]:
        cursors = [0] * len(PARSERS)
        for last_index, (length, parser_ids) in self._anchors.iter(lower_text):
            anchor_start = last_index + 1 - length
            for parser_id in parser_ids:
                if anchor_start < cursors[parser_id] or not (
                    right := self._after[parser_id](text, anchor_start)
                ):
                    continue
                if not (
                    left := self._before[parser_id](
                        text, cursors[parser_id], anchor_start
                    )
                ):
                    continue
                start, end = (
                    right.span("value")
                    if right.lastgroup
                    else (left.start(), right.end())
                )
                match_length = _valid_length(PARSERS[parser_id], text[start:end])
                cursors[parser_id] = start + match_length if match_length else end
                if match_length:
                    yield start, parser_id, start + match_length


def _valid_length(parser: Parser, value: str) -> int:
    while value and not parser.is_valid(value):
        value = value.rpartition(" ")[0] if parser.shrinks else ""
    return len(value)


def _mask(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
