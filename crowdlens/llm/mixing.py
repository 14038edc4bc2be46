"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Tokens are summed per cell, i.e. per combination of dimension values. Iterative proportional fitting (raking) then
rescales the cell weights to match each dimension's target marginals in turn until they converge.
Each document is sampled with its cell's weight as the probability. Effective weights are capped at 1 while raking, so
a cell's shortfall is redistributed to other cells and no document is repeated. Likewise, a value with too few tokens
for its share is included in full and other values cover the shortfall, so a rare value does not shrink the sample.

All steps are DataFrame operations. The texts are read twice and are only shuffled if the cell table is too large
to broadcast.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdlens.functions.values import typed_literal
from crowdlens.llm.texts import text_or_empty, temp_column_name
from crowdlens.operators.joins import join_dimension, with_group_aggregates
from crowdlens.sources.scratch import ScratchTable, materialize

MAX_SINGLE_TASK_CELLS = 200_000
BUDGET_FRACTION = 0.55
# Without a cap, the weight of a cell that can never reach its target would grow until it overflows.
_MAX_WEIGHT = 1e100

# Keywords for assigning coarse topics to corpora without topic labels. The first matching topic is used.
TOPIC_KEYWORDS = {
    "legal": ("icense", "icence", "Copyright", "rights reserved"),
    "technical": ("://", "=", "{"),
    "contact": ("@",),
    "tabular": (" | ", "\t"),
}

log = logging.getLogger(__name__)


def count_words(text_col: str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null text."""
    return F.size(F.array_remove(F.split(text_or_empty(text_col), r"\s"), "")).cast(
        "bigint"
    )


def classify_topic(
    text_col: str, topic_keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> Column:
    """Return the first topic with a keyword in the text, or ``general`` if none matches or the text is null."""
    matches = [
        F.when(text_or_empty(text_col).contains(keyword), topic)
        for topic, keywords in topic_keywords.items()
        for keyword in keywords
    ]
    return F.coalesce(*matches, F.lit("general"))


@dataclass(frozen=True)
class TargetDistribution:
    """The target token share for each ``value`` of a dimension.

    If ``weights`` is set, shares are proportional to it: unlisted and null values get a zero share, and weights
    of values with no tokens are ignored. Otherwise, shares are proportional to each value's token count raised to
    ``exponent`` (1 preserves the distribution, 0 makes it uniform), and null is treated as a regular value.
    """

    value: Column
    weights: Mapping[str, float] | None = None
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if any(weight < 0 for weight in (self.weights or {}).values()):
            raise ValueError("A target's weights must not be negative")

    def key(self) -> Column:
        """Return the value encoded as a non-null string join key."""
        return F.coalesce(F.concat(F.lit("="), self.value.cast("string")), F.lit(""))

    def wish(self, key: Column, token_count: Column) -> Column:
        """Return the unnormalised target weight of the value with the given ``key`` and ``token_count``."""
        if self.weights is None:
            return F.pow(token_count, self.exponent)
        weights = typed_literal(
            {f"={value}": float(weight) for value, weight in self.weights.items()},
            "map<string,double>",
        )
        return F.coalesce(F.try_element_at(weights, key), F.lit(0.0))


@dataclass(frozen=True)
class Mixture:
    """Per-cell sampling probabilities calibrated to ``targets``.

    ``cells`` has one ``key_<n>`` column per target, plus ``tokens`` and ``probability``. ``misfit`` is the error
    between expected and target token counts in the worst dimension, as a fraction of ``budget``. A shortfall that
    is redistributed to other values does not count as error.
    """

    targets: Sequence[TargetDistribution]
    cells: DataFrame
    budget: float
    misfit: float

    def sample(
        self,
        docs: DataFrame,
        id_cols: Sequence[str],
        seed: int = 0,
        probability: str | None = None,
    ) -> DataFrame:
        """Sample each row with its cell's probability, optionally adding it as the column named by ``probability``.

        Sampling hashes ``id_cols``, so it is deterministic across retries and repartitioning, and rows with the
        same ID are sampled together. Rows in a cell with no tokens are never sampled.
        """
        join_keys = {temp_column_name("key"): target.key() for target in self.targets}
        probability_col = temp_column_name("probability")
        probabilities_df = self.cells.drop("tokens").toDF(*join_keys, probability_col)
        uniform_hash = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), *id_cols), 11
        ) / float(1 << 53)
        sampled_df = join_dimension(
            docs.withColumns(join_keys), probabilities_df, list(join_keys)
        ).filter(uniform_hash < F.col(probability_col))
        return (
            sampled_df.withColumn(probability, F.col(probability_col))
            if probability
            else sampled_df
        ).drop(probability_col, *join_keys)


def fit_mixture(
    docs: DataFrame,
    targets: Sequence[TargetDistribution],
    token_count: Column,
    budget: float | None = None,
    fill: float | None = None,
    tolerance: float = 1e-4,
    max_iterations: int = 50,
    cells_in_one_task: int = MAX_SINGLE_TASK_CELLS,
    budget_fraction: float = BUDGET_FRACTION,
) -> Mixture:
    """Fit sampling probabilities by raking token counts to ``targets``, for a sample of ``budget`` tokens.

    The budget defaults to ``budget_fraction`` of the tokens not excluded by any target. Values with too few tokens for
    their share are included in full, and the rest is split among the others in proportion to their targets. If exact
    shares matter more than sample size, set ``fill`` to derive a budget that uses that fraction of the limiting value.

    Conflicting or infeasible targets are met on a best-effort basis and a warning is logged.
    Null token counts are treated as 0, and a corpus with no tokens yields a mixture that samples no rows.
    """
    if not 0 < budget_fraction <= 1:
        raise ValueError("The budget's share must lie above 0 and be 1 at most")
    keys = [target.key().alias(f"key_{dim}") for dim, target in enumerate(targets)]
    cell_tokens_df = (
        docs.groupBy(*keys)
        .agg(F.sum(token_count).cast("double").alias("tokens"))
        .filter("tokens > 0")
    )
    cell_table = ScratchTable(cell_tokens_df, cells=F.count("*"))
    raking = _Raking(len(targets), cell_table.measures["cells"] <= cells_in_one_task)
    state = raking.start(cell_table.rows, targets)
    available_tokens, max_feasible_budget = (
        state.measures[name] or 0.0 for name in ("stock", "reach")
    )
    if budget is None:
        budget = (
            budget_fraction * available_tokens
            if fill is None
            else fill * max_feasible_budget
        )
    state = raking.set_goals(state.rows, budget)
    shortfall = max(value or 0.0 for value in state.measures.values()) / (budget or 1.0)
    if shortfall > 10 * tolerance:
        log.warning(
            "Scarce values are taken whole, and still lack %.2f%% of the budget",
            100 * shortfall,
        )
    fit_error = 0.0
    for _ in range(max_iterations):
        prev_state, state = state, raking.sweep(state.rows)
        prev_state.discard()
        relative_metrics = {
            name: (value or 0.0) / (budget or 1.0)
            for name, value in state.measures.items()
        }
        delta = relative_metrics.pop("moved")
        fit_error = max(relative_metrics.values())
        if fit_error <= tolerance or delta <= tolerance / 10:
            break
    fit_error += max(budget - available_tokens, 0.0) / (budget or 1.0)
    if fit_error > 10 * tolerance:
        log.warning(
            "The mixture misses its targets by %.2f%% of the budget", 100 * fit_error
        )
    cells = state.rows.select(
        *cell_tokens_df.columns, _sampling_probability().alias("probability")
    )
    return Mixture(targets, materialize(cells), budget, fit_error)


def _sampling_probability() -> Column:
    return F.least("weight", F.lit(1.0))


def _sum_once_per_value(amount: Column, dim: int) -> Column:
    """Sum an amount that is repeated on every cell of a dimension value, counting each value once."""
    return F.sum(amount * F.col("tokens") / F.col(f"supply_{dim}"))


def _allocate_token_budget(cells: DataFrame, dim: int, budget: float) -> Column:
    """Allocate tokens by water-filling: each value gets its share of a common level, capped at its available tokens.

    The level rises from the budget until the allocations sum to it. Every iteration but the last saturates more values.
    """
    share = F.col(f"share_{dim}")
    available_tokens = F.col(f"stock_{dim}")
    level, prev_n_saturated = budget, 0
    while True:
        is_saturated = available_tokens <= level * share
        amounts = F.when(is_saturated, available_tokens), F.when(~is_saturated, share)
        totals = [_sum_once_per_value(amount, dim) for amount in amounts]
        n_saturated, saturated_tokens, remaining_share = cells.agg(
            F.count_if(is_saturated), *totals
        ).first()
        if n_saturated == prev_n_saturated or not remaining_share:
            return F.least(available_tokens, level * share)
        level = max(level, (budget - saturated_tokens) / remaining_share)
        prev_n_saturated = n_saturated


@dataclass(frozen=True)
class _Raking:
    """Raking steps on the cell table. Small tables use window functions in one task; large ones group and join."""

    dimensions: int
    fits_one_task: bool

    def start(
        self, cells: DataFrame, targets: Sequence[TargetDistribution]
    ) -> ScratchTable:
        """Add each dimension value's target share (``share_<n>``) and available tokens (``stock_<n>``) to its cells.

        Records two metrics: total available tokens (``stock``) and the budget that first exhausts a value (``reach``).
        """
        weight_totals = {}
        for dim, target in enumerate(targets):
            token_total_col = f"supply_{dim}"
            share_col = f"share_{dim}"
            cells = self._with_total(cells, dim, F.col("tokens"), token_total_col)
            cells = cells.withColumn(
                share_col, target.wish(F.col(f"key_{dim}"), F.col(token_total_col))
            )
            weight_totals[share_col] = F.sum(
                F.col(share_col) * F.col("tokens") / F.col(token_total_col)
            )
        weighted_table = ScratchTable(cells, **weight_totals)
        shares = {
            name: F.col(name) / (total or 1.0)
            for name, total in weighted_table.measures.items()
        }
        budget_limits = [
            F.try_divide(f"supply_{dim}", f"share_{dim}")
            for dim in range(self.dimensions)
        ]
        is_eligible = F.array_min(F.array(*shares)) > 0
        cells = weighted_table.rows.withColumns(shares).withColumn(
            "weight", is_eligible.cast("double")
        )
        available_tokens = F.col("tokens") * F.col("weight")
        for dim in range(self.dimensions):
            cells = self._with_total(cells, dim, available_tokens, f"stock_{dim}")
        return ScratchTable(
            cells,
            stock=F.sum(available_tokens),
            reach=F.min(F.array_min(F.array(*budget_limits))),
        )

    def set_goals(self, cells: DataFrame, budget: float) -> ScratchTable:
        """Add each value's target token count (``goal_<n>``) to its cells and record the shortfall per dimension."""
        allocations, shortfalls = {}, {}
        for dim in range(self.dimensions):
            allocations[f"goal_{dim}"] = _allocate_token_budget(cells, dim, budget)
            shortfall = budget * F.col(f"share_{dim}") - F.col(f"stock_{dim}")
            shortfalls[f"lacking_{dim}"] = _sum_once_per_value(
                F.greatest(shortfall, F.lit(0.0)), dim
            )
        return ScratchTable(cells.withColumns(allocations), **shortfalls)

    def sweep(self, cells: DataFrame) -> ScratchTable:
        """Run one raking iteration, recording the change in expected tokens and each dimension's absolute error."""
        expected_tokens = F.col("tokens") * _sampling_probability()
        cells = cells.withColumn("before", expected_tokens)
        metrics = {"moved": F.sum(F.abs(expected_tokens - F.col("before")))}
        for dim in range(self.dimensions):
            marginal_col = f"drawn_{dim}"
            target_tokens = F.col(f"goal_{dim}")
            cells = self._with_total(
                cells.drop(marginal_col), dim, expected_tokens, marginal_col
            )
            scaled_weight = F.col("weight") * F.coalesce(
                F.try_divide(target_tokens, marginal_col), F.lit(0.0)
            )
            is_saturated = (target_tokens >= F.col(f"stock_{dim}")) & (
                F.col("weight") > 0
            )
            weight = F.when(is_saturated, _MAX_WEIGHT).otherwise(
                F.least(scaled_weight, F.lit(_MAX_WEIGHT))
            )
            cells = cells.withColumn("weight", weight)
            metrics[f"miss_{dim}"] = _sum_once_per_value(
                F.abs(F.col(marginal_col) - target_tokens), dim
            )
        return ScratchTable(cells, **metrics)

    def _with_total(
        self, cells: DataFrame, dim: int, amount: Column, output_col: str
    ) -> DataFrame:
        key = f"key_{dim}"
        if self.fits_one_task:
            return cells.coalesce(1).withColumn(
                output_col, F.sum(amount).over(Window.partitionBy(key))
            )
        return with_group_aggregates(cells, key, F.sum(amount).alias(output_col))
