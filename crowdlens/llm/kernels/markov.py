"""The forward-backward algorithm for a hidden Markov model (HMM), vectorized across texts."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crowdlens.kernels.arrays import to_list_array
from crowdlens.llm.kernels.blocks import (
    group_into_lists,
    lengths_to_offsets,
    slice_texts_by_bytes,
)
from crowdlens.llm.kernels.words import (
    to_binary_array,
    get_bytes_and_offsets,
    split_words,
    build_translation_table,
)

ALPHABET = build_translation_table(rb"[ \t-\r]")
PRIOR_COUNT = 0.5

# Symbol ID layout: word shapes first, then the end-of-text symbol, then words with a dedicated symbol.
NUM_WORD_SHAPES = 2048
END_SYMBOL = NUM_WORD_SHAPES

_BLOCK_SYMBOLS = 1 << 20
_COUNT_BLOCK_BYTES = 6 << 20


class Lexicon(NamedTuple):
    """The most frequent ``words`` with their ``counts``, and the smoothed count of each symbol."""

    words: pa.Array
    counts: np.ndarray
    symbol_counts: np.ndarray


class HmmParameters(NamedTuple):
    """Initial-state, transition and emission probabilities. Each row of ``transition`` sums to 1."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray


def tally_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the ``shape`` and per-block ``count`` of each ``word``. The empty word represents end-of-text."""
    for batch in batches:
        for rows in slice_texts_by_bytes(batch[0], _COUNT_BLOCK_BYTES):
            words, counts = pc.value_counts(
                split_words(batch[0][rows], ALPHABET).values
            ).flatten()
            yield pa.record_batch(
                {"word": words, "shape": compute_word_shapes(words), "count": counts}
            )
        yield pa.record_batch(
            {"word": [b""], "shape": np.int32([END_SYMBOL]), "count": [len(batch)]}
        )


def compute_word_shapes(words: pa.Array) -> np.ndarray:
    """Bucket non-empty words by hashing their first two and last two bytes, which indicate language and inflection."""
    data, offsets = get_bytes_and_offsets(words)
    first, last = offsets[:-1], offsets[1:] - 1
    affixes = data[
        np.column_stack(
            [first, np.minimum(first + 1, last), np.maximum(last - 1, first), last]
        )
    ]
    hashes = affixes.view(np.uint32).ravel() * np.uint64(0x9E3779B97F4A7C15)
    return ((hashes >> np.uint64(40)) % NUM_WORD_SHAPES).astype(np.int32)


def encode(texts: pa.Array, lexicon: Lexicon) -> dict:
    """Encode each text as 16-bit ``symbols`` and compute its token statistics from the lexicon.

    ``log_counts`` sums the log10 smoothed token counts, treating out-of-vocabulary ``rare_words`` as unseen.
    """
    words, text_idx, word_counts = split_words(texts, ALPHABET)
    encoded = words.dictionary_encode()
    lexicon_idx = np.asarray(
        pc.index_in(encoded.dictionary, lexicon.words).fill_null(-1)
    )
    has_word_symbol = (lexicon_idx >= 0) & (
        END_SYMBOL + 1 + lexicon_idx < len(lexicon.symbol_counts)
    )
    symbols = np.where(
        has_word_symbol,
        END_SYMBOL + 1 + lexicon_idx,
        compute_word_shapes(encoded.dictionary),
    ).astype(np.uint16)
    log_counts = np.log10(np.append(lexicon.counts, 0)[lexicon_idx] + PRIOR_COUNT)
    codes = np.asarray(encoded.indices)
    end_count = lexicon.symbol_counts[END_SYMBOL]
    oov_idx = np.flatnonzero((lexicon_idx < 0)[codes])
    return {
        "symbols": to_binary_array(
            np.insert(symbols[codes], lengths_to_offsets(word_counts)[1:], END_SYMBOL),
            2 * (word_counts + 1),
        ),
        "n_tokens": word_counts + 1,
        "n_known": word_counts
        - np.bincount(text_idx[oov_idx], minlength=len(texts))
        + (end_count > PRIOR_COUNT),
        "log_counts": np.bincount(text_idx, log_counts[codes], len(texts))
        + np.log10(end_count),
        "rare_words": group_into_lists(
            words.take(oov_idx), text_idx[oov_idx], len(texts)
        ),
    }


def score(texts: pa.Array, lexicon: Lexicon, model: HmmParameters) -> dict:
    """Return the ``encode`` columns plus ``log_symbols``.

    A text's log10 probability is ``log_symbols + log_counts``, once ``log_counts`` includes the rare word counts.
    """
    encoded = pa.concat_batches(
        [
            pa.record_batch(encode(texts[rows], lexicon))
            for rows in slice_texts_by_bytes(texts)
        ]
    )
    symbols, text_idx, step_offsets = _pack_sequences(encoded["symbols"])
    scales = np.empty(len(symbols))
    for (start, end), (_, scale) in zip(
        pairwise(step_offsets), _forward(symbols, step_offsets, model)
    ):
        scales[start:end] = scale
    scales /= lexicon.symbol_counts[symbols]
    log_symbols = np.bincount(text_idx, np.log10(scales, out=scales), len(texts))
    return {
        **dict(zip(encoded.column_names, encoded.columns)),
        "log_symbols": log_symbols,
    }


def compute_expected_counts(
    batches: Iterator[pa.RecordBatch], model: HmmParameters
) -> Iterator[pa.RecordBatch]:
    """Sum the expected state ``counts`` over a partition of encoded texts (the Baum-Welch E-step).

    Rows are indexed by ``line``. Row 0 holds the initial-state counts, followed by one row of transition counts
    per state and one row of emission counts per symbol.
    """
    model = HmmParameters(*[param.astype(np.float32) for param in model])
    n_states, n_symbols = model.emission.shape
    counts = np.zeros((1 + n_states + n_symbols, n_states))
    for batch in batches:
        for rows in slice_texts_by_bytes(batch[0], 2 * _BLOCK_SYMBOLS):
            symbols, _, step_offsets = _pack_sequences(batch[0][rows])
            posterior, transitions = _forward_backward(symbols, step_offsets, model)
            counts[0] += posterior[:, : step_offsets[1]].sum(axis=1)
            counts[1 : 1 + n_states] += transitions
            symbols = symbols.astype(np.intp)
            counts[1 + n_states :] += np.column_stack(
                [
                    np.bincount(symbols, state_probs, n_symbols)
                    for state_probs in posterior
                ]
            )
    nonzero_rows = np.flatnonzero(counts.any(axis=1))
    yield pa.record_batch(
        {"line": nonzero_rows, "counts": to_list_array(counts[nonzero_rows])}
    )


def _pack_sequences(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Pack symbols in time-major order, longest text first, so that each time step is vectorized across texts.

    Returns the packed symbols, the text index of each symbol, and the offsets of the time steps.
    """
    data, offsets = get_bytes_and_offsets(encoded)
    lengths = np.diff(offsets) // 2
    step_offsets = lengths_to_offsets(
        len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    )
    symbols = np.empty(step_offsets[-1], dtype=np.uint16)
    text_idx = np.empty(step_offsets[-1], dtype=np.int32)
    for rank, row in enumerate(np.argsort(-lengths, kind="stable")):
        positions = step_offsets[: lengths[row]] + rank
        symbols[positions], text_idx[positions] = (
            data[offsets[row] : offsets[row + 1]].view(np.uint16),
            row,
        )
    return symbols, text_idx, step_offsets.tolist()


def _forward(
    symbols: np.ndarray, step_offsets: list[int], model: HmmParameters
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each time step's filtered state probabilities and scaling factors, P(symbol | previous symbols)."""
    predicted = model.start[:, None]
    for start, end in pairwise(step_offsets):
        joint = model.emission.take(symbols[start:end], axis=1)
        joint *= predicted[:, : end - start]
        scale = np.add.reduce(joint)
        joint /= scale
        yield joint, scale
        predicted = model.transition.T @ joint


def _forward_backward(
    symbols: np.ndarray, step_offsets: list[int], model: HmmParameters
) -> tuple[np.ndarray, np.ndarray]:
    """Return the state posteriors at each symbol given its whole text, and the expected transition counts."""
    posterior = np.empty((len(model.start), len(symbols)), dtype=model.start.dtype)
    for (start, end), (filtered, _) in zip(
        pairwise(step_offsets), _forward(symbols, step_offsets, model)
    ):
        posterior[:, start:end] = filtered
    transition_weights = np.zeros(model.transition.shape)
    for prev_start, start, end in zip(
        step_offsets[-3::-1], step_offsets[-2::-1], step_offsets[::-1]
    ):
        filtered = posterior[:, prev_start : prev_start + end - start]
        correction = posterior[:, start:end] / (model.transition.T @ filtered)
        transition_weights += filtered @ correction.T
        filtered *= model.transition @ correction
    return posterior, transition_weights * model.transition
