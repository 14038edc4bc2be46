"""Detect licences using the Dice coefficient between sets of word bigrams.

Texts and templates get the same normalisation: lowercase, one spelling of "licence", and only letters and digits.
A licence is usually a small part of a document, so several kinds of passage are compared: the full text, each
paragraph, line and sentence, and each run of consecutive lines made up mostly of template bigrams.
Each template is also compared with every sliding window of the same word count, to find it embedded in other text.

A Dice coefficient of ``t`` requires both the smaller set and the overlap to be at least ``t / (2 - t)`` of the larger
set. This size filter prunes the templates for each passage. It also allows prefix filtering: a match must intersect any
large enough subset of the template's bigrams, which rules out most documents in one pass. Neither filter drops a match.

The scan is a single projection of built-in functions with the templates as literals, so it needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.functions.values import typed_literal
from crowdlens.llm.licence_templates import TEMPLATES
from crowdlens.llm.texts import temp_column_name, sanitize_utf8
from crowdlens.sources import files
from crowdlens.sources.tables import create_small_dataframe

MAX_TEMPLATE_BYTES = 1 << 20

_MATCHES_TYPE = "array<struct<licence:string,dice:double>>"
_SCORES_TYPE = "array<struct<negated:double,licence:string>>"
_WINDOWS_TYPE = (
    "array<struct<start:int,end:int,rating:struct<negated:double,licence:string>>>"
)
_ROUNDING_TOLERANCE = 1e-9


def scan_licences(
    docs: DataFrame,
    text: str = "text",
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Scan each full text and add its ``matches``, plus the ``licence`` and ``dice`` score of the best match.

    ``templates`` holds (licence, template text) pairs. Each passage is assigned its best-scoring licence if the score
    reaches ``threshold``. ``matches`` lists each licence once with its highest ``dice``, ordered by descending score,
    then name. If nothing matches (e.g. null, empty or one-word text), it is empty and the other two columns are null.
    All rows are preserved, including duplicates. Existing columns with the output names are overwritten.

    A window mostly covered by a better-scoring one is suppressed, to avoid also reporting near-identical licences.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie above 0 and be 1 at most")
    matcher = _TemplateMatcher(docs.sparkSession, templates, threshold)
    matches_col = temp_column_name("matches")
    best_match = F.get(matches_col, 0)
    output_columns = {
        "licence": best_match["licence"],
        "dice": best_match["dice"],
        "matches": F.col(matches_col),
    }
    return (
        docs.withColumn(matches_col, matcher.matches(sanitize_utf8(text)))
        .withColumns(output_columns)
        .drop(matches_col)
    )


def read_templates(
    spark: SparkSession, folder: str, most_bytes: int = MAX_TEMPLATE_BYTES
) -> list[tuple[str, str]]:
    """Read licence templates from a folder, using each file name without ``.txt`` as the licence name.

    Templates are embedded in the query plan as literals, so a folder larger than ``most_bytes`` is rejected.
    """
    if not 0 < (total_bytes := files.size(spark, folder)) <= most_bytes:
        raise ValueError(
            f"Templates must have 1 to {most_bytes} bytes together, but {folder} holds {total_bytes}"
        )
    file_names = files.list_names(spark, folder)
    return [
        (name.removesuffix(".txt"), files.read_text(spark, f"{folder}/{name}"))
        for name in file_names
    ]


class _TemplateMatcher:
    """Builds the column expressions that match a text against a list of templates."""

    def __init__(
        self,
        spark: SparkSession,
        templates: Sequence[tuple[str, str]],
        threshold: float,
    ) -> None:
        templates_df = create_small_dataframe(
            spark, templates, "licence string, wording string"
        )
        bigrams = _bigrams(F.col("wording"))
        template_rows = templates_df.select(
            "licence",
            F.array_distinct(bigrams).alias("bigrams"),
            F.size(bigrams).alias("span"),
        ).collect()
        self._threshold = threshold
        self._least_share = threshold / (2 - threshold) - _ROUNDING_TOLERANCE
        valid_templates = [row.asDict() for row in template_rows if row.bigrams]
        self._templates = typed_literal(
            valid_templates,
            "array<struct<licence:string,bigrams:array<string>,span:int>>",
        )
        self._known = sorted(
            {bigram for row in template_rows for bigram in row.bigrams}
        )
        self._telling = sorted(
            {
                bigram
                for row in template_rows
                for bigram in self._unavoidable(row.bigrams)
            }
        )

    def matches(self, text: Column) -> Column:
        """Return each matched licence with its highest Dice coefficient, in descending score order."""
        is_candidate = F.exists(
            _bigrams(text), lambda bigram: bigram.isin(self._telling)
        )
        passage_scores = F.array_compact(
            F.transform(self._passages(text), self._best_template)
        )
        ranked_scores = F.sort_array(
            F.concat(
                passage_scores,
                _non_max_suppression(_let(_bigrams(text), self._windows)),
            )
        )
        empty_matches = typed_literal([], _MATCHES_TYPE)

        def append_if_absent(acc: Column, match: Column) -> Column:
            entry = F.struct(
                match["licence"].alias("licence"), (-match["negated"]).alias("dice")
            )
            is_duplicate = F.array_contains(acc["licence"], match["licence"])
            return F.when(is_duplicate, acc).otherwise(F.array_append(acc, entry))

        return F.when(
            is_candidate, F.aggregate(ranked_scores, empty_matches, append_if_absent)
        ).otherwise(empty_matches)

    def _unavoidable(self, bigrams: list[str]) -> list[str]:
        """Return a bigram subset that every match must intersect, preferring long bigrams as they tend to be rare."""
        max_missing = len(bigrams) - math.ceil(self._least_share * len(bigrams))
        return sorted(bigrams, key=len, reverse=True)[: max_missing + 1]

    def _passages(self, text: Column) -> Column:
        def mask_unrelated_line(line: Column) -> Column:
            votes = F.transform(
                _bigrams(line),
                lambda bigram: F.when(bigram.isin(self._known), 1).otherwise(-1),
            )
            return F.when(
                F.aggregate(votes, F.lit(0), lambda acc, x: acc + x) >= 0, line
            ).otherwise("\n")

        lines = F.split(text, r"\R")
        line_runs = F.split(
            F.array_join(F.transform(lines, mask_unrelated_line), " "), "\n"
        )
        paragraphs = F.split(text, r"\n[^\p{L}\p{N}\n]*\n")
        sentences = F.split(text, r"\R|[.!?]\s")
        return F.array_distinct(
            F.concat(F.array(text), paragraphs, lines, sentences, line_runs)
        )

    def _best_template(self, passage: Column) -> Column:
        """Return the best match's score (``negated`` to sort best first) and ``licence``, or null if none matches."""

        def find_best_match(bigrams: Column) -> Column:
            def is_within_size_bounds(template: Column) -> Column:
                sizes = F.size(bigrams), F.size(template["bigrams"])
                return F.least(*sizes) >= self._least_share * F.greatest(*sizes)

            def score_template(template: Column) -> Column:
                dice = _dice_coefficient(bigrams, template["bigrams"])
                match = F.struct(
                    (-dice).alias("negated"), template["licence"].alias("licence")
                )
                return F.when(dice >= self._threshold, match)

            return F.array_min(
                F.transform(
                    F.filter(self._templates, is_within_size_bounds), score_template
                )
            )

        return _let(F.array_distinct(_bigrams(passage)), find_best_match)

    def _windows(self, bigrams: Column) -> Column:
        """Return the ``start``, ``end`` and ``rating`` of every window that matches a template, sorted by start."""

        def find_matching_windows(positions: Column) -> Column:
            def filter_candidate_templates(text_bigrams: Column) -> Column:
                return F.filter(
                    self._templates,
                    lambda template: F.size(
                        F.array_intersect(template["bigrams"], text_bigrams)
                    )
                    >= self._needed(template),
                )

            candidates = _let(
                F.array_distinct(F.transform(positions, lambda pos: bigrams[pos])),
                filter_candidate_templates,
            )
            return F.flatten(
                F.transform(
                    candidates,
                    lambda template: self._windows_of(template, bigrams, positions),
                )
            )

        known_positions = F.transform(
            bigrams, lambda bigram, pos: F.when(bigram.isin(self._known), pos)
        )
        return F.sort_array(
            _let(F.array_compact(known_positions), find_matching_windows)
        )

    def _windows_of(
        self, template: Column, bigrams: Column, positions: Column
    ) -> Column:
        """Score windows containing enough of a template's bigrams. ``positions`` must cover all their occurrences."""
        window_size = F.least(template["span"], F.size(bigrams))
        min_overlap = self._needed(template)

        def find_window_starts(hits: Column) -> Column:
            def get_starts_for_first_hit(hit: Column, hit_idx: Column) -> Column:
                last_required_hit = F.get(hits, hit_idx + min_overlap - 1)
                min_start = F.greatest(
                    F.get(hits, hit_idx - 1) + 1,
                    last_required_hit - window_size + 1,
                    F.lit(0),
                )
                max_start = F.least(hit, F.size(bigrams) - window_size)
                return F.when(
                    last_required_hit.isNotNull() & (min_start <= max_start),
                    F.sequence(min_start, max_start),
                )

            return F.flatten(
                F.array_compact(F.transform(hits, get_starts_for_first_hit))
            )

        def score_window(start: Column) -> Column:
            def build_match(window_bigrams: Column) -> Column:
                dice = _dice_coefficient(window_bigrams, template["bigrams"])
                score = F.struct(
                    (-dice).alias("negated"), template["licence"].alias("licence")
                )
                window = F.struct(
                    start.alias("start"),
                    (start + window_size).alias("end"),
                    score.alias("rating"),
                )
                return F.when(dice >= self._threshold, window)

            return _let(
                F.array_distinct(F.slice(bigrams, start + 1, window_size)), build_match
            )

        hits = F.filter(
            positions, lambda pos: F.array_contains(template["bigrams"], bigrams[pos])
        )
        return F.array_compact(
            F.transform(_let(hits, find_window_starts), score_window)
        )

    def _needed(self, template: Column) -> Column:
        """Return the minimum number of bigrams a match must share with the template."""
        return F.ceil(self._least_share * F.size(template["bigrams"])).cast("int")


def _non_max_suppression(windows: Column) -> Column:
    """Scan windows in start order and return the scores of those not mostly covered by a better-scoring window."""

    def suppresses(window: Column, other: Column) -> Column:
        overlap = F.least(window["end"], other["end"]) - F.greatest(
            window["start"], other["start"]
        )
        return (window["rating"] <= other["rating"]) & (
            2 * overlap > other["end"] - other["start"]
        )

    def add_window(state: Column, window: Column) -> Column:
        closed_windows = F.filter(
            state["open"], lambda other: other["end"] <= window["start"]
        )
        open_windows = F.filter(
            state["open"],
            lambda other: (other["end"] > window["start"]) & ~suppresses(window, other),
        )
        final_scores = F.array_union(state["done"], closed_windows["rating"])
        next_state = F.struct(
            F.array_append(open_windows, window).alias("open"),
            final_scores.alias("done"),
        )
        return F.when(
            F.exists(state["open"], lambda other: suppresses(other, window)), state
        ).otherwise(next_state)

    initial_state = F.struct(
        typed_literal([], _WINDOWS_TYPE).alias("open"),
        typed_literal([], _SCORES_TYPE).alias("done"),
    )
    return F.aggregate(
        windows,
        initial_state,
        add_window,
        lambda state: F.concat(state["done"], state["open"]["rating"]),
    )


def _dice_coefficient(left: Column, right: Column) -> Column:
    return 2 * F.size(F.array_intersect(left, right)) / (F.size(left) + F.size(right))


def _bigrams(text: Column) -> Column:
    """Normalise a text and return its word bigrams, including duplicates."""
    cleaned_text = F.regexp_replace(F.lower(text), r"[^a-z \p{L}\p{N}]+", " ")
    words = F.array_remove(
        F.split(F.replace(cleaned_text, F.lit("licenc"), F.lit("licens")), " "), ""
    )

    def pair_adjacent_words(words: Column) -> Column:
        next_words = F.slice(words, 2, F.size(words))
        return F.transform(
            next_words, lambda word, pos: F.concat(words[pos], F.lit(" "), word)
        )

    return _let(words, pair_adjacent_words)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, as Spark does not eliminate common subexpressions in lambdas."""
    return F.transform(F.array(value), func)[0]
