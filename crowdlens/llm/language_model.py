"""A hidden Markov language model, trained with Baum-Welch and scored with the scaled forward algorithm.

Texts are tokenised by lowercasing A-Z, splitting on ASCII whitespace and appending an end token. A state
emits a word in two steps: it samples a symbol, then samples one of that symbol's words in proportion to their
smoothed counts. Frequent words get dedicated symbols; the rest are bucketed by word shape, and each shape
reserves probability mass for unseen words. The model therefore covers the full corpus vocabulary while the
parameter size per task stays bounded. The vocabulary is a table, and only the frequent words are broadcast.

Each training iteration processes every text in full. Expected counts are pre-aggregated per task, then summed with
a group-by. A task needs four bytes per state per token, for a million tokens or its longest text if that is longer.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.kernels.arrays import to_matrix
from crowdlens.llm.kernels import markov
from crowdlens.llm.kernels.markov import END_SYMBOL, PRIOR_COUNT, Lexicon, HmmParameters
from crowdlens.llm.saved import load_parameters, require_empty_folder, save_parameters
from crowdlens.llm.texts import (
    apply_kernel,
    broadcast_value,
    text_bytes,
    temp_column_name,
)
from crowdlens.operators.joins import join_dimension
from crowdlens.sources.scratch import ScratchTable, materialize

_MAX_LEXICON_WORD_LENGTH = 64
_SCORING_BLOCK_BYTES = 16 << 20
_SCORE_SCHEMA = "n_tokens bigint, n_known bigint, log_counts double, log_symbols double, rare_words array<binary>"


@dataclass(frozen=True)
class HiddenMarkovModel:
    """A fitted model. ``vocabulary`` has the ``count`` of each ``word``, with the end token as the empty word."""

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    lexicon: Lexicon
    parameters: HmmParameters

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Replace the text column with ``score``, the exact log10 probability of the full text.

        Also adds ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``, a unigram baseline with
        additive smoothing of 0.5. Null text is treated as empty, so it contains only the end token.
        All rows are preserved, including duplicates. Existing columns with the output names are overwritten.
        """
        row_id_col, lexicon_col, rare_col = (
            temp_column_name(label) for label in ("row", "own", "rare")
        )
        broadcasts = [
            broadcast_value(docs.sparkSession, value)
            for value in (self.lexicon, self.parameters)
        ]
        lexicon_scores = apply_kernel(
            markov.score,
            [text_bytes(text_col)],
            _SCORE_SCHEMA,
            broadcasts,
            _SCORING_BLOCK_BYTES,
        )
        scored_df = materialize(
            docs.withColumns(
                {
                    lexicon_col: lexicon_scores,
                    row_id_col: F.monotonically_increasing_id(),
                }
            ).drop(text_col)
        )

        rare_words_df = scored_df.select(
            row_id_col, F.explode(F.col(lexicon_col)["rare_words"]).alias("word")
        )
        agg_exprs = F.count("*").alias("n_known"), F.sum(
            F.log10(F.col("count") / PRIOR_COUNT + 1)
        ).alias("log_counts")
        rare_scores_df = (
            join_dimension(rare_words_df, self.vocabulary, "word")
            .groupBy(row_id_col)
            .agg(F.struct(*agg_exprs).alias(rare_col))
        )
        n_known, log_counts = (
            F.col(lexicon_col)[name] + F.zeroifnull(F.col(rare_col)[name])
            for name in ("n_known", "log_counts")
        )
        n_tokens = F.col(lexicon_col)["n_tokens"]
        log_total = math.log10(
            self.train_tokens + PRIOR_COUNT * (self.distinct_tokens + 1)
        )
        output_columns = {
            "n_tokens": n_tokens,
            "n_known": n_known,
            "base_score": log_counts - n_tokens * log_total,
            "score": log_counts + F.col(lexicon_col)["log_symbols"],
        }
        return (
            scored_df.join(rare_scores_df, row_id_col, "left")
            .withColumns(output_columns)
            .drop(row_id_col, lexicon_col, rare_col)
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder so it persists beyond the Spark application."""
        require_empty_folder(spark, folder)
        self.vocabulary.write.parquet(f"{folder}/vocabulary")
        lexicon = self.lexicon._asdict() | {"words": self.lexicon.words.to_pylist()}
        token_counts = {
            "train_tokens": self.train_tokens,
            "distinct_tokens": self.distinct_tokens,
        }
        save_parameters(
            spark, folder, **token_counts, **lexicon, **self.parameters._asdict()
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> HiddenMarkovModel:
        """Load a saved model, raising an error if it is missing or only partially written."""
        saved = load_parameters(spark, folder)
        words = pa.array(saved["words"], pa.binary())
        lexicon = Lexicon(
            words, np.array(saved["counts"], np.int64), np.array(saved["symbol_counts"])
        )
        parameters = HmmParameters(
            *[np.array(saved[name]) for name in HmmParameters._fields]
        )
        vocabulary_df = spark.read.parquet(f"{folder}/vocabulary")
        return cls(
            vocabulary_df,
            saved["train_tokens"],
            saved["distinct_tokens"],
            lexicon,
            parameters,
        )


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    states: int = 16,
    rounds: int = 5,
    own_symbols: int = 8_000,
    lexicon_words: int = 100_000,
    seed: int = 0,
) -> HiddenMarkovModel:
    """Fit a model on all texts in ``docs``. Rows are not deduplicated, and null text is treated as empty.

    The ``own_symbols`` most frequent words get dedicated emission symbols. ``lexicon_words`` caps the broadcast
    size; raising it above ``own_symbols`` affects only performance. With empty input, every word is unseen.
    """
    if not own_symbols <= lexicon_words or END_SYMBOL + own_symbols >= 1 << 16:
        raise ValueError(
            f"own_symbols must be at most lexicon_words and below {(1 << 16) - END_SYMBOL}"
        )
    texts_df = docs.select(text_bytes(text_col).alias("text"))
    partial_counts_df = texts_df.mapInArrow(
        markov.tally_words, "word binary, shape int, count bigint"
    )
    word_counts_df = partial_counts_df.groupBy("word", "shape").agg(
        F.sum("count").alias("count")
    )
    vocabulary = ScratchTable(
        word_counts_df, tokens=F.zeroifnull(F.sum("count")), distinct=F.count("*")
    )
    lexicon = _build_lexicon(vocabulary.rows, lexicon_words, own_symbols)

    encoded = apply_kernel(
        markov.encode,
        [F.col("text")],
        "symbols binary",
        [broadcast_value(docs.sparkSession, lexicon)],
    )
    # Sort so that sequences of similar length are batched together.
    sorted_df = texts_df.select(
        encoded["symbols"].alias("symbols")
    ).sortWithinPartitions(F.length("symbols"))
    sequences = ScratchTable(sorted_df)
    parameters = _init_parameters(lexicon, states, seed)
    for _ in range(rounds):
        parameters = baum_welch_step(sequences.rows, parameters, lexicon)
    sequences.discard()
    token_counts = vocabulary.measures
    return HiddenMarkovModel(
        vocabulary.rows.drop("shape"),
        token_counts["tokens"],
        token_counts["distinct"],
        lexicon,
        parameters,
    )


def baum_welch_step(
    sequences_df: DataFrame, parameters: HmmParameters, lexicon: Lexicon
) -> HmmParameters:
    """Run one EM iteration, re-estimating the parameters from expected counts over the encoded sequences.

    Each state is smoothed with pseudocounts proportional to corpus frequencies to avoid zero probabilities.
    """
    n_states, n_symbols = parameters.emission.shape
    broadcast_params = broadcast_value(sequences_df.sparkSession, parameters)
    partial_counts_df = sequences_df.mapInArrow(
        lambda batches: markov.compute_expected_counts(batches, broadcast_params.value),
        "line bigint, counts array<double>",
    )
    state_sums = F.array(*[F.sum(F.col("counts")[state]) for state in range(n_states)])
    totals = partial_counts_df.groupBy("line").agg(state_sums.alias("counts")).toArrow()
    broadcast_params.destroy()
    counts = np.zeros((1 + n_states + n_symbols, n_states))
    if len(totals):
        counts[totals["line"]] = to_matrix(totals["counts"])
    emission_prior = PRIOR_COUNT * n_symbols * _shares(lexicon.symbol_counts)
    start, *transition = _shares(counts[: 1 + n_states] + PRIOR_COUNT)
    return HmmParameters(
        start, np.array(transition), _shares(counts[1 + n_states :].T + emission_prior)
    )


def _build_lexicon(
    vocabulary_df: DataFrame, max_words: int, own_symbols: int
) -> Lexicon:
    """Collect the ``max_words`` most frequent words within the length limit, plus a smoothed total per shape."""
    eligible_df = vocabulary_df.filter(
        F.length("word").between(1, _MAX_LEXICON_WORD_LENGTH)
    )
    top_words = materialize(
        eligible_df.orderBy(F.desc("count"), "word").limit(max_words)
    ).toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    smoothed_total = F.sum(
        F.col("count")
        + F.when(F.col("shape") != END_SYMBOL, PRIOR_COUNT).otherwise(0.0)
    )
    shape_counts = np.full(END_SYMBOL + 1, PRIOR_COUNT)
    for shape, total in vocabulary_df.groupBy("shape").agg(smoothed_total).collect():
        shape_counts[shape] += total
    counts = np.asarray(top_words["count"])
    dedicated_counts = counts[:own_symbols] + PRIOR_COUNT
    shape_counts -= np.bincount(
        top_words["shape"][:own_symbols], dedicated_counts, len(shape_counts)
    )
    return Lexicon(
        top_words["word"].combine_chunks(),
        counts,
        np.concatenate([shape_counts, dedicated_counts]),
    )


def _init_parameters(lexicon: Lexicon, states: int, seed: int) -> HmmParameters:
    """Initialise sticky transitions and random emissions so states quickly specialise by language and register."""
    emission_noise = np.random.default_rng(seed).lognormal(
        size=(states, len(lexicon.symbol_counts))
    )
    transition = _shares(np.ones((states, states)) + 20 * states * np.eye(states))
    return HmmParameters(
        _shares(np.ones(states)),
        transition,
        _shares(emission_noise * lexicon.symbol_counts),
    )


def _shares(counts: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(counts / counts.sum(axis=-1, keepdims=True))
