"""Detection and redaction of plain and obfuscated personally identifiable information (PII)."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

PII_TYPES = ("email", "ip", "card", "phone")

_LOCAL_PART_PATTERN = re.compile(r"[A-Za-z0-9._%+-]+")
_AT_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_TLD_PATTERN = re.compile(r"\.[A-Za-z]{2,}\Z")
# Match only from the first digit of a sequence to avoid rescanning long digit sequences.
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_IP_OCTET_PATTERN = re.compile(r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Digits 0 to 9 spelled out in English, French, German and Spanish, excluding words that are also articles.
DIGIT_NAMES = (
    "zero zéro null cero",
    "one eins uno",
    "two deux zwei dos",
    "three trois drei tres",
    "four quatre vier cuatro",
    "five cinq fünf cinco",
    "six sechs seis",
    "seven sept sieben siete",
    "eight huit acht ocho",
    "nine neuf neun nueve",
)
_DIGIT_NAME_PATTERN = "|".join(" ".join(DIGIT_NAMES).split())
_DIGIT_CAPTURE_PATTERN = "|".join(
    f"({names.replace(' ', '|')})" for names in DIGIT_NAMES
)
_BRACKETED_TEMPLATE = r" {0,3}[\[({<] ?(?:%s) ?[\])}>] {0,3}"
_OBFUSCATED_DOT_PATTERN = (
    _BRACKETED_TEMPLATE % r"dot|punkt|point|punto|\." + "| dot |_dot_|-dot-"
)
# A plain "at" is treated as an ordinary word unless the domain after it is also obfuscated.
_OBFUSCATED_AT_PATTERN = (
    _BRACKETED_TEMPLATE % "at|arroba|arobase|@" + "| @ ?|@ |(?-i: AT )"
)
_PLAIN_AT_PATTERN = (
    rf"(?: at |_at_|-at-)(?=[a-z0-9.-]{{1,253}}(?:{_OBFUSCATED_DOT_PATTERN}))"
)


class Span(NamedTuple):
    """A match for one of the ``PII_TYPES``. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


class Edit(NamedTuple):
    """Maps a range of a transducer's output to the input range that it replaces."""

    start: int
    end: int
    source_start: int
    source_end: int


class Transducer(NamedTuple):
    """A regex substitution that tracks the alignment between input and output offsets."""

    pattern: re.Pattern
    replacement: Callable[[re.Match], str]

    def rewrite(self, text: str) -> tuple[str, list[Edit]]:
        edits = [Edit(0, 0, 0, 0)]

        def replace(match: re.Match) -> str:
            new_text = self.replacement(match)
            start = edits[-1].end + match.start() - edits[-1].source_end
            edits.append(Edit(start, start + len(new_text), *match.span()))
            return new_text

        return self.pattern.sub(replace, text), edits


TRANSDUCERS = (
    # Strip soft hyphens, zero-width characters and direction marks.
    Transducer(re.compile(r"[\xad\u200b-\u200f\u2060\ufeff]+"), lambda match: ""),
    Transducer(
        re.compile(f"{_OBFUSCATED_AT_PATTERN}|{_PLAIN_AT_PATTERN}", re.IGNORECASE),
        lambda match: "@",
    ),
    Transducer(re.compile(_OBFUSCATED_DOT_PATTERN, re.IGNORECASE), lambda match: "."),
    Transducer(
        re.compile(
            rf"\b(?:{_DIGIT_CAPTURE_PATTERN})\b(?:(?:-|,? )(?=(?:{_DIGIT_NAME_PATTERN})\b))?",
            re.IGNORECASE,
        ),
        lambda match: str(match.lastindex - 1),
    ),
    Transducer(re.compile(r"\bplus ?(?=[0-9])", re.IGNORECASE), lambda match: "+"),
)
# Prefilter that matches any text that contains a homoglyph or would be changed by a transducer.
_OBFUSCATION_HINT_PATTERN = rf"[^\x00-\x7f\xc0-\xff]|(?i:{_OBFUSCATED_AT_PATTERN}|{_OBFUSCATED_DOT_PATTERN}|\b(?:{_DIGIT_NAME_PATTERN})\b|plus ?[0-9])"


def find_spans(texts: pa.Array, homoglyphs: dict[int, str]) -> dict:
    """Return each text's unobfuscated PII as ``plain_spans``, and both plain and obfuscated PII as ``spans``."""
    result = {"plain_spans": [], "spans": []}
    for text, has_hint in zip(texts.to_pylist(), _has_obfuscation_hint(texts)):
        plain_spans = _detect_spans(text)
        result["plain_spans"].append(plain_spans)
        result["spans"].append(
            _add_obfuscated_spans(text, plain_spans, homoglyphs)
            if has_hint
            else plain_spans
        )
    return result


def redact(texts: pa.Array, homoglyphs: dict[int, str]) -> dict:
    """Replace the PII in each text with a placeholder for its type, such as ``[EMAIL]``.

    One identifier can prevent an adjacent one from matching, so each text is rescanned until no matches remain.
    """
    redacted = []
    for text, has_hint in zip(texts.to_pylist(), _has_obfuscation_hint(texts)):
        while spans := (
            _add_obfuscated_spans(text, _detect_spans(text), homoglyphs)
            if has_hint
            else _detect_spans(text)
        ):
            parts, last_end = [], 0
            for kind, start, end in sorted(spans, key=attrgetter("start")):
                if start >= last_end:
                    parts += [text[last_end:start], f"[{kind.upper()}]"]
                last_end = max(last_end, end)
            text = "".join([*parts, text[last_end:]])
        redacted.append(text)
    return {"redacted": redacted}


def _has_obfuscation_hint(texts: pa.Array) -> list[bool]:
    return pc.match_substring_regex(texts, _OBFUSCATION_HINT_PATTERN).to_pylist()


def _add_obfuscated_spans(
    text: str, plain_spans: list[Span], homoglyphs: dict[int, str]
) -> list[Span]:
    normalised = text.translate(homoglyphs)
    alignments = []
    for transducer in TRANSDUCERS:
        normalised, edits = transducer.rewrite(normalised)
        alignments.append(edits)
    spans = set(plain_spans)
    for kind, start, end in _detect_spans(normalised):
        if kind != "email" or _TLD_PATTERN.search(normalised, start, end):
            for edits in reversed(alignments):
                start = _get_source_range(start, edits)[0]
                end = _get_source_range(end - 1, edits)[1]
            spans.add(Span(kind, start, end))
    return sorted(
        spans, key=lambda span: (PII_TYPES.index(span.kind), span.start, span.end)
    )


def _get_source_range(position: int, edits: list[Edit]) -> tuple[int, int]:
    """Map a character position in a transducer's output back to the input range that produced it."""
    edit = edits[bisect_right(edits, position, key=attrgetter("start")) - 1]
    if position < edit.end:
        return edit.source_start, edit.source_end
    source_position = edit.source_end + position - edit.end
    return source_position, source_position + 1


def _detect_spans(text: str) -> list[Span]:
    numeric_rules = (
        ("ip", _IP_PATTERN, _is_ip_address),
        ("card", _CARD_PATTERN, _is_card_number),
        ("phone", _PHONE_PATTERN, _is_phone_number),
    )
    spans = list(_find_emails(text)) if "@" in text else []
    for kind, pattern, is_valid in numeric_rules:
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans, matching each local part backwards from its ``@``.

    A left-to-right search would take quadratic time on long words.
    """
    reversed_text, last_end = text[::-1], 0
    for domain in _AT_DOMAIN_PATTERN.finditer(text):
        if local_part := _LOCAL_PART_PATTERN.match(
            reversed_text, len(text) - domain.start(), len(text) - last_end
        ):
            last_end = domain.end()
            yield Span("email", len(text) - local_part.end(), last_end)


def _is_ip_address(number: str) -> bool:
    return all(map(_IP_OCTET_PATTERN.fullmatch, number.split(".")))


def _is_card_number(number: str) -> bool:
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(number: str) -> bool:
    return 8 <= sum(map(str.isdigit, number)) <= 15
