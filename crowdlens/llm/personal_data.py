"""PII detection and redaction for plain or obfuscated email addresses, IP addresses, card and phone numbers.

A chain of transducers normalises homoglyphs, invisible characters, "at" and "dot", and spelled-out digits. Each
tracks the alignment between its input and output, so an identifier detected in the normalised text
maps back to its exact character span in the source.

An IP address has four octets of at most 255, a card number has 16 to 19 digits that pass the Luhn check, and a
phone number has a leading plus and 8 to 15 digits. Matches of each type are leftmost and non-overlapping; those that
fail validation are dropped. Each row is processed independently and in full, without a shuffle.
"""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import DataFrame

from crowdlens.llm.kernels import identifiers
from crowdlens.llm.texts import (
    apply_kernel,
    broadcast_value,
    preserve_null,
    sanitize_utf8,
    expand_struct,
)

SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"

# Cyrillic letters, Greek letters and punctuation, each paired with their ASCII look-alikes.
CONFUSABLES = (
    ("асԁеһіјорԛѕԝхуАВСЕНІЈКМОРЅТХУ", "acdehijopqswxyABCEHIJKMOPSTXY"),
    ("αικορυνΑΒΕΗΙΚΜΝΟΡΤΧΥΖ", "aikopuvABEHIKMNOPTXYZ"),
    ("‐‑‒–−。｡", "-----.."),
)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``plain_spans`` (unobfuscated PII only) and ``spans`` (all PII, including obfuscated matches).

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Both arrays are sorted by kind
    (email, ip, card, phone) and start, and are empty for null or empty texts. All rows are preserved, including
    duplicates. Existing columns with the output names are overwritten.
    """
    homoglyphs_bc = broadcast_value(docs.sparkSession, homoglyphs())
    schema = f"plain_spans {SPANS_TYPE}, spans {SPANS_TYPE}"
    return expand_struct(
        docs,
        apply_kernel(
            identifiers.find_spans, [sanitize_utf8(text)], schema, [homoglyphs_bc]
        ),
    )


def redact_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace each PII match with ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]``.

    Overlapping matches share one placeholder. All rows and other columns are preserved, and null texts stay null.
    """
    homoglyphs_bc = broadcast_value(docs.sparkSession, homoglyphs())
    redacted = apply_kernel(
        identifiers.redact, [sanitize_utf8(text)], "redacted string", [homoglyphs_bc]
    )["redacted"]
    return docs.withColumn(text, preserve_null(text, redacted))


@cache
def homoglyphs() -> dict[int, str]:
    """Map confusables, digits of all scripts, and full-width, bold or circled characters to ASCII."""
    mapping = {}
    for character in map(chr, range(0x80, 0x20000)):
        normalised = str(
            unicodedata.decimal(character, unicodedata.normalize("NFKC", character))
        )
        if len(normalised) == 1 and normalised.isascii():
            mapping[ord(character)] = normalised
    for confusables, normalised in CONFUSABLES:
        mapping.update(zip(map(ord, confusables), normalised, strict=True))
    return mapping
