"""Tests that HMM forward-backward matches brute-force path enumeration and training beats the unigram baseline."""

import math
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from crowdlens.llm import queries
from crowdlens.llm.kernels import markov
from crowdlens.llm.language_model import train_language_model
from tests.llm.support import collect_by_id

TRAINING_TEXTS = [
    "the cat sat",
    "The cat\tate the fish",
    "der Hund aß",
    None,
    "",
    "the cat sat",
    "x" * 200,
]


def tokens(text):
    return [*(text or "").encode().lower().split(), b""]


def path_weights(symbols, model):
    for path in product(range(len(model.start)), repeat=len(symbols)):
        transition_prob = math.prod(model.transition[pair] for pair in pairwise(path))
        yield path, model.start[path[0]] * transition_prob * math.prod(
            model.emission[pair] for pair in zip(path, symbols)
        )


def token_to_symbol(token, lexicon):
    frequent_words = lexicon.words.to_pylist()[
        : len(lexicon.symbol_counts) - markov.END_SYMBOL - 1
    ]
    if token in [b"", *frequent_words]:
        return markov.END_SYMBOL + [b"", *frequent_words].index(token)
    return markov.compute_word_shapes(pa.array([token]))[0]


@pytest.fixture(scope="module")
def small_model(corpus):
    return train_language_model(
        corpus(TRAINING_TEXTS), states=3, rounds=2, own_symbols=2, lexicon_words=3
    )


def test_scores_match_sum_over_all_state_paths(corpus, small_model):
    counts = Counter(token for text in TRAINING_TEXTS for token in tokens(text))
    texts = [*TRAINING_TEXTS, "THE unseen Hund", "AẞÉ"]
    actual = collect_by_id(small_model.score(corpus(texts)), "score", "n_known")
    for doc_id, text in enumerate(texts):
        symbols = [
            token_to_symbol(token, small_model.lexicon) for token in tokens(text)
        ]
        token_probs = (
            np.array([counts[token] + 0.5 for token in tokens(text)])
            / small_model.lexicon.symbol_counts[symbols]
        )
        likelihood = (
            sum(weight for _, weight in path_weights(symbols, small_model.parameters))
            * token_probs.prod()
        )
        assert actual[doc_id] == pytest.approx(
            (math.log10(likelihood), sum(token in counts for token in tokens(text)))
        )


def test_word_and_hmm_probabilities_are_normalized(small_model):
    expected = np.zeros_like(small_model.lexicon.symbol_counts)
    expected[: markov.NUM_WORD_SHAPES] = 0.5
    for token, count in Counter(
        token for text in TRAINING_TEXTS for token in tokens(text)
    ).items():
        expected[token_to_symbol(token, small_model.lexicon)] += count + 0.5
    assert small_model.lexicon.symbol_counts == pytest.approx(expected)
    assert all(
        probs.sum(axis=-1) == pytest.approx(1) for probs in small_model.parameters
    )


def test_expected_counts_match_sum_over_all_state_paths():
    rng = np.random.default_rng(0)
    model = markov.HmmParameters(
        rng.dirichlet(np.ones(3)),
        rng.dirichlet(np.ones(3), 3),
        rng.dirichlet(np.ones(4), 3),
    )
    sequences = [[3], [0, 1, 1, 2, 3], [2, 3], [1, 0, 3], [2, 3]]
    expected = np.zeros((1 + 3 + 4, 3))
    for symbols in sequences:
        weights = dict(path_weights(symbols, model))
        for path, weight in weights.items():
            row_indices = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in symbols),
            ]
            np.add.at(
                expected, (row_indices, path + path), weight / sum(weights.values())
            )
    batch = pa.record_batch(
        {"symbols": [np.uint16(symbols).tobytes() for symbols in sequences]}
    )
    (actual,) = markov.compute_expected_counts([batch[:2], batch[2:]], model)
    assert np.array(actual["counts"].to_pylist()) == pytest.approx(expected, rel=1e-5)


def test_very_long_text_does_not_underflow(corpus, small_model):
    scores = collect_by_id(
        small_model.score(corpus(["the cat " * 20_000, "the cat " * 40_000])), "score"
    )
    assert -math.inf < scores[1] < -1_000
    assert scores[1] == pytest.approx(2 * scores[0], rel=1e-3)


def test_empty_training_set_treats_all_tokens_as_unknown(corpus):
    (row,) = train_language_model(corpus([]), rounds=1).score(corpus(["a b"])).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, pytest.approx(0))
    assert -math.inf < row.score < 0


def test_query_has_exact_counts_and_beats_baseline_on_held_out_texts(
    spark, data_dir, stored
):
    tokens_by_id = {doc_id: tokens(text) for doc_id, text in stored().items()}
    held_out_ids = {
        doc_id for doc_id in tokens_by_id if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = Counter(
        token
        for doc_id in tokens_by_id.keys() - held_out_ids
        for token in tokens_by_id[doc_id]
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    rows = queries.language_model_scores(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == list(tokens_by_id)
    for row in rows:
        doc_tokens = tokens_by_id[row.doc_id]
        assert row[1:5] == (
            row.doc_id in held_out_ids,
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[token] + 0.5) / total) for token in doc_tokens)
        )
    gain = sum(row.score - row.base_score for row in rows if row.held_out)
    assert gain / sum(row.n_tokens for row in rows if row.held_out) > 0.2
