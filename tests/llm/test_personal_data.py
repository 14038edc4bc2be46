"""Plain identifiers follow their patterns, and disguised ones map back to the source. All are made up."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crowdlens.llm import queries
from crowdlens.llm.kernels import identifiers
from crowdlens.llm.personal_data import homoglyphs, redact_personal_data
from tests.llm.support import collect_by_id, sha256

CARD = "4111111111111111"
TEXT_FRAGMENTS = [
    *"@. -+(a1é",
    "b.c",
    "25",
    "256",
    "007",
    CARD,
    "1.2.3.4",
    "+1 555",
    " at ",
    " dot ",
]


def passes_luhn(digits):
    doubled = "".join(
        str(int(digit) * (1 + place % 2))
        for place, digit in enumerate(reversed(digits))
    )
    return sum(map(int, doubled)) % 10 == 0


def plain_spans(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda found, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda found, digits: max(map(int, found.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda found, digits: 16 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda found, digits: 8 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    ]


def detect_spans(text):
    found = identifiers.find_spans(pa.array([text]), homoglyphs())
    return found["plain_spans"][0], found["spans"][0]


@settings(max_examples=1_000, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_plain_spans_follow_the_patterns_and_none_survives_redaction(text):
    plain, every = detect_spans(text)
    assert plain == plain_spans(text)
    assert set(plain) <= set(every)
    assert (
        plain_spans(identifiers.redact(pa.array([text]), homoglyphs())["redacted"][0])
        == []
    )


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "jane [at] example [dot] com"),
        ("email", "jane dot doe at mail dot example dot org"),
        ("email", "jane(AT)example.com"),
        ("email", "jane AT example.com"),
        ("email", "jane @ example.com"),
        ("email", "j\N{CYRILLIC SMALL LETTER A}ne＠example．com"),
        ("email", "jane@exam\N{ZERO WIDTH SPACE}ple.com"),
        ("ip", "10[.]0[.]0[.]1"),
        ("ip", "one nine two dot 168 dot zero dot one"),
        ("card", "four one one one 1111 1111 one-one-one-one"),
        ("card", "４１１１ １１１１ 𝟏𝟏𝟏𝟏 ١١١١"),
        ("phone", "plus one, two, zero, two 555 zero one four three"),
        ("phone", "+49 drei null fünf fünf fünf 0143"),
    ],
)
def test_a_disguise_maps_back_to_its_own_characters(kind, disguise):
    before = "😀 two\N{SOFT HYPHEN} cats [dot] write: "
    assert detect_spans(f"{before}{disguise}, thanks") == (
        [],
        [(kind, len(before), len(before) + len(disguise))],
    )


@pytest.mark.parametrize(
    "text",
    ["look at example.com", "we met at noon. Then", "one or two, plus three", "AT 1.5"],
)
def test_ordinary_words_are_no_disguise(text):
    assert detect_spans(f"so {text}") == ([], [])


def test_long_runs_take_linear_time():
    text = "a" * 10**6 + " " + "1" * 10**6 + " at " * 10**5 + "; jane@example.com"
    assert detect_spans(text)[0] == [("email", len(text) - 16, len(text))]


def test_redaction(corpus):
    texts = [
        None,
        "",
        "clean",
        "é jane [at] example [dot] com!",
        f"1.2.3.4 {CARD}",
        "+1 (202) 555-0143",
    ]
    redacted = collect_by_id(redact_personal_data(corpus(texts)), "text")
    assert [redacted[number] for number in range(6)] == [
        None,
        "",
        "clean",
        "é [EMAIL]!",
        "[IP] [CARD]",
        "[PHONE]",
    ]


def test_the_query_on_generated_documents(spark, data_dir, stored):
    result = queries.personal_data_spans(spark, data_dir)
    found = collect_by_id(result, *result.columns[1:])
    for doc_id, text in stored().items():
        spans = plain_spans(text)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        listed = ",".join(":".join(map(str, span)) for span in spans)
        assert found[doc_id] == (*counts, sha256(listed), listed)
