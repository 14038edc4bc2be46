"""Build a hash index of benchmark word windows (n-grams) and scan training texts for matches."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crowdlens.llm.kernels.blocks import (
    first_occurrence_indices,
    group_into_lists,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_runs,
)
from crowdlens.llm.kernels.words import split_words, build_translation_table

# Word characters are ASCII letters, ASCII digits and all non-ASCII characters.
ALPHABET = build_translation_table(rb"[\x00-\x2f\x3a-\x60\x7b-\x7f]")
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WindowIndex(NamedTuple):
    """Distinct windows of one length, sorted by hash, each mapped to the slice of ``items`` that contain it."""

    hashes: np.ndarray
    starts: np.ndarray
    item_starts: np.ndarray
    item_counts: np.ndarray
    items: np.ndarray


class BenchmarkIndex(NamedTuple):
    """Benchmark items as a flat ``words`` array of ``vocabulary`` indices, with one window index per length."""

    item_ids: pa.Array
    vocabulary: pa.Array
    words: np.ndarray
    by_length: dict[int, WindowIndex]


def build_benchmark_index(
    item_ids: pa.Array, texts: pa.Array, window_words: int
) -> BenchmarkIndex:
    """Index every sliding window of ``window_words`` words in each item. Shorter items form a single window."""
    tokens = split_words(texts, ALPHABET)
    encoded = tokens.values.dictionary_encode()
    words = np.asarray(encoded.indices)
    lengths = np.minimum(tokens.counts, window_words)
    by_length = {}
    for length in set(lengths.tolist()) - {0}:
        counts = np.where(lengths == length, tokens.counts - length + 1, 0)
        starts = concat_ranges(lengths_to_offsets(tokens.counts)[:-1], counts)
        ngrams = np.lib.stride_tricks.sliding_window_view(words, length)[starts]
        hashes = np.zeros(len(starts), dtype=np.uint64)
        for column in ngrams.T:
            hashes = _extend_hashes(hashes, column)
        window_ids = first_occurrence_indices(ngrams)
        order = np.lexsort((window_ids, hashes))
        run_starts, run_lengths = find_runs(window_ids[order])
        by_length[length] = WindowIndex(
            hashes[order[run_starts]],
            starts[order[run_starts]],
            run_starts,
            run_lengths,
            lengths_to_parent_indices(counts)[order],
        )
    return BenchmarkIndex(item_ids, encoded.dictionary, words, by_length)


def scan(texts: pa.Array, benchmark: BenchmarkIndex) -> dict:
    """Return each text's ``n_words``, matched word positions (``hit_words``) and matching benchmark ``items``."""
    tokens = split_words(texts, ALPHABET)
    words = np.append(
        pc.index_in(tokens.values, benchmark.vocabulary).fill_null(-1), -1
    )
    word_to_text = np.append(tokens.text, -1)
    is_hit = np.zeros(len(words), dtype=bool)
    starts = np.arange(len(words))
    hashes = np.zeros(len(words), dtype=np.uint64)
    text_item_pairs = [np.empty((2, 0), dtype=np.int64)]
    for length in range(1, max(benchmark.by_length, default=0) + 1):
        last_idx = starts + length - 1
        is_valid = (words[last_idx] >= 0) & (
            word_to_text[last_idx] == word_to_text[starts]
        )
        starts = starts[is_valid]
        hashes = _extend_hashes(hashes[is_valid], words[last_idx[is_valid]])
        if windows := benchmark.by_length.get(length):
            hit_starts, window_idx = _find_verified_hits(
                words, starts, hashes, benchmark, length
            )
            for offset in range(length):
                is_hit[hit_starts + offset] = True
            text_idx, window_idx = _distinct_pairs(word_to_text[hit_starts], window_idx)
            counts = windows.item_counts[window_idx]
            text_item_pairs.append(
                [
                    np.repeat(text_idx, counts),
                    windows.items[
                        concat_ranges(windows.item_starts[window_idx], counts)
                    ],
                ]
            )
    text_idx, item_idx = _distinct_pairs(*np.hstack(text_item_pairs))
    hits = np.flatnonzero(is_hit)
    positions = (hits - lengths_to_offsets(tokens.counts)[word_to_text[hits]]).astype(
        np.int32
    )
    return {
        "n_words": tokens.counts,
        "hit_words": group_into_lists(positions, word_to_text[hits], len(texts)),
        "items": group_into_lists(
            benchmark.item_ids.take(item_idx), text_idx, len(texts)
        ),
    }


def cut_out(texts: pa.Array, hit_words: pa.Array) -> dict:
    """Remove each run of matched words, including separators within it, and return the remaining text as ``kept``."""
    cleaned_texts = []
    for text, positions in zip(texts.to_pylist(), hit_words.to_pylist()):
        word_spans = (
            [match.span() for match in re.finditer(rb"[^ ]+", text.translate(ALPHABET))]
            if positions
            else []
        )
        segments, cursor, prev_position = [], 0, None
        for position in positions:
            if position - 1 != prev_position:
                segments.append(text[cursor : word_spans[position][0]])
            cursor = word_spans[position][1]
            prev_position = position
        cleaned_texts.append(b"".join([*segments, text[cursor:]]))
    return {"kept": cleaned_texts}


def _find_verified_hits(
    words: np.ndarray,
    starts: np.ndarray,
    hashes: np.ndarray,
    benchmark: BenchmarkIndex,
    length: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Match start positions to benchmark windows by hash, then compare words to rule out hash collisions."""
    windows = benchmark.by_length[length]
    lower, upper = (
        np.searchsorted(windows.hashes, hashes, side) for side in ("left", "right")
    )
    hit_starts = np.repeat(starts, upper - lower)
    window_idx = concat_ranges(lower, upper - lower)
    for offset in range(length):
        is_match = (
            words[hit_starts + offset]
            == benchmark.words[windows.starts[window_idx] + offset]
        )
        hit_starts = hit_starts[is_match]
        window_idx = window_idx[is_match]
    return hit_starts, window_idx


def _extend_hashes(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    return hashes * _MULTIPLIER + words.astype(np.uint64)


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique((left << 32) + right), 1 << 32)
