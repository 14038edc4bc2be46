"""Convert texts to and from flat byte arrays and tokenise them into words."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from crowdlens.llm.kernels.blocks import lengths_to_offsets, lengths_to_parent_indices

SPACE = ord(" ")


class TokenizedTexts(NamedTuple):
    """The ordered words of a block of texts, with each word's source text index and each text's word count."""

    values: pa.Array
    text: np.ndarray
    counts: np.ndarray


def build_translation_table(separator_pattern: bytes, lower_case: bool = True) -> bytes:
    """Return a translation table that optionally lowercases A-Z, then maps separator bytes to spaces."""
    all_bytes = bytes(range(256))
    return re.sub(
        separator_pattern, b" ", all_bytes.lower() if lower_case else all_bytes
    )


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of an Arrow array. The array must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray | bytes, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` into consecutive values of the given lengths."""
    offsets = lengths_to_offsets(lengths).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def split_words(texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
    """Normalise the texts with a table from ``build_translation_table`` and split them on spaces."""
    data, offsets = get_bytes_and_offsets(texts)
    data = np.insert(
        np.frombuffer(data.tobytes().translate(translation_table), np.uint8),
        offsets,
        SPACE,
    )
    is_word_byte = data != SPACE
    starts, ends = (
        np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]).reshape(-1, 2).T
    )
    counts = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
    return TokenizedTexts(
        to_binary_array(data[is_word_byte], ends - starts),
        lengths_to_parent_indices(counts),
        counts,
    )
