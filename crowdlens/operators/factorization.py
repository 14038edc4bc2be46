"""Matrix factorisation of implicit feedback (Hu, Koren and Volinsky, 2008) for string ids.

Feedback is never gathered per item, since a skewed item, such as a push sent to all users, would not fit in one task.
When the item factors are small enough to broadcast, the feedback is grouped by user once and not shuffled again: in
each iteration a task solves its user factors and computes partial sums of the items' normal equations. With more items
the same sums are computed by joins and aggregations. Both plans use the same initial factors and agree up to rounding.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.vectors import dot
from crowdlens.kernels.arrays import to_list_array, to_matrix
from crowdlens.kernels.factors import (
    item_sums,
    solve_normal_equations,
    solve_symmetric,
    user_factors,
)
from crowdlens.operators.joins import TILE_KEYS, partition_into_tiles, join_dimension
from crowdlens.operators.ordering import with_global_row_number
from crowdlens.operators.sampling import DEFAULT_SEED
from crowdlens.operators.similarity import BLOCK_ROWS, top_products
from crowdlens.session import task_count
from crowdlens.sources.scratch import ScratchTable, checkpoint, materialize

# Above this many rows, the per-task partial sums are aggregated with a shuffle before being collected.
_COLLECTED_SUMS = 20_000


@dataclass(frozen=True)
class ImplicitFactorization:
    """Hyperparameters for alternating least squares; a user-item pair's confidence is ``1 + alpha * |score|``."""

    rank: int = 10
    alpha: float = 0.1
    regularisation: float = 0.01
    iterations: int = 20
    seed: int = DEFAULT_SEED
    broadcast_items: int = 100_000

    def fit(self, feedback: DataFrame) -> Factors:
        """Fit the model on one ``score`` per ``user`` and ``item``. Ids are indexed with joins, never collected."""
        users = _index(feedback, "user")
        items = _index(feedback, "item")
        item_count, pair_count = items.agg(F.count("*"), F.sum("pair_cnt")).first()
        if not item_count:
            empty_factors = users.withColumn(
                "factors", F.lit(None).cast("array<float>")
            )
            return Factors(empty_factors, empty_factors, self.rank)
        pairs = _join_entity_values(
            _join_entity_values(feedback, "user", users, "entity_index"),
            "item",
            items,
            "entity_index",
        )
        pairs = pairs.withColumn("score", F.col("score").cast("double"))
        random_values = [
            F.xxhash64(F.lit(self.seed), F.lit(i), "entity_id") / 2.0**63
            for i in range(self.rank)
        ]
        initial_factors = items.select("entity_index", F.array(*random_values)).toDF(
            "item", "factors"
        )
        if item_count <= self.broadcast_items:
            fitted_factors = self._solve_by_user(pairs, pair_count, initial_factors)
        else:
            fitted_factors = self._solve_by_joins(materialize(pairs), initial_factors)
        factor_dfs = (
            index.join(factors.toDF("entity_index", "factors"), "entity_index")
            for index, factors in zip((users, items), fitted_factors, strict=True)
        )
        float_factors = F.col("factors").cast("array<float>")
        return Factors(
            *[
                materialize(df.withColumn("factors", float_factors))
                for df in factor_dfs
            ],
            self.rank,
        )

    def _solve_by_user(
        self, pairs: DataFrame, pair_count: int, start: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Run ALS with broadcast item factors. A user's row is bounded, as it has at most one entry per item."""
        spark = pairs.sparkSession
        hyperparams = (self.alpha, self.regularisation)
        num_partitions = task_count(
            spark, pair_count, fewest_per_task=4_000, most_per_task=2_000_000
        )
        by_user = pairs.repartition(num_partitions, "user").groupBy("user")
        feedback = F.sort_array(F.collect_list(F.struct("item", "score"))).alias(
            "feedback"
        )
        user_feedback = checkpoint(by_user.agg(feedback).sortWithinPartitions("user"))

        def apply_kernel(
            kernel: Callable, factors: np.ndarray, schema: str
        ) -> DataFrame:
            factors_bc = spark.sparkContext.broadcast(factors)
            return user_feedback.mapInArrow(
                lambda batches: kernel(batches, factors_bc.value, *hyperparams), schema
            )

        item_matrix = to_matrix(start.toArrow().sort_by("item")["factors"])
        width = self.rank * (self.rank + 3) // 2 + 1
        for _ in range(self.iterations):
            partials = apply_kernel(
                item_sums, item_matrix, "item bigint, sums array<double>"
            )
            if num_partitions * len(item_matrix) > _COLLECTED_SUMS:
                partials = partials.groupBy("item").agg(
                    F.array(*[F.sum(F.col("sums")[i]) for i in range(width)])
                )
            item_indices, partial_sums = partials.toArrow().columns
            sums = np.zeros((len(item_matrix) + 1, width))
            np.add.at(
                sums,
                np.asarray(item_indices),
                to_matrix(partial_sums) if len(partial_sums) else 0,
            )
            item_matrix = solve_normal_equations(
                sums[:-1], sums[-1, : -self.rank - 1], self.regularisation
            )
        item_factors = spark.createDataFrame(
            pa.table(
                {
                    "item": np.arange(len(item_matrix)),
                    "factors": to_list_array(item_matrix),
                }
            )
        )
        return (
            apply_kernel(
                user_factors, item_matrix, "`user` bigint, factors array<double>"
            ),
            item_factors,
        )

    def _solve_by_joins(
        self, pairs: DataFrame, start: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        factor_tables = {"item": ScratchTable(start)}
        for side, fixed_side in [
            ("user", "item"),
            *[("item", "user"), ("user", "item")] * self.iterations,
        ]:
            updated = ScratchTable(
                self._least_squares(
                    pairs, side, fixed_side, factor_tables[fixed_side].rows
                )
            )
            if side in factor_tables:
                factor_tables[side].discard()
            factor_tables[side] = updated
        return factor_tables["user"].rows, factor_tables["item"].rows

    def _least_squares(
        self, pairs: DataFrame, side: str, fixed_side: str, fixed_factors: DataFrame
    ) -> DataFrame:
        """Solve for the factors of ``side`` while holding those of ``fixed_side`` constant."""
        fixed_factors = fixed_factors.withColumn(
            "factors", F.col("factors").cast("array<double>")
        )
        gramian = np.array(fixed_factors.agg(self._outer_products("1")).first()[0])

        @F.arrow_udf("array<float>")
        def solve(outer_products: pa.Array, rhs: pa.Array, ridge: pa.Array) -> pa.Array:
            solution = solve_symmetric(
                gramian + to_matrix(outer_products), np.asarray(ridge), to_matrix(rhs)
            )
            return to_list_array(solution.astype(np.float32))

        rhs_sql = ", ".join(
            f"sum(if(score > 0, (1 + trust) * factors[{i}], 0))"
            for i in range(self.rank)
        )
        ridge = F.count_if(F.col("score") > 0) * float(self.regularisation)
        observed = join_dimension(pairs, fixed_factors, fixed_side).withColumn(
            "trust", F.abs("score") * self.alpha
        )
        factors = solve(
            self._outer_products("trust"), F.expr(f"array({rhs_sql})"), ridge
        )
        return observed.groupBy(side).agg(factors.alias("factors"))

    def _outer_products(self, weight: str) -> Column:
        """Aggregate the upper triangle of the weighted sum of the factors' outer products."""
        sums = [
            f"sum({weight} * factors[{i}] * factors[{j}])"
            for i, j in zip(*np.triu_indices(self.rank))
        ]
        return F.expr(f"array({', '.join(sums)})")


@dataclass(frozen=True)
class Factors:
    """The ``entity_id``, ``entity_index``, ``pair_cnt`` and ``factors`` of all users and items."""

    users: DataFrame
    items: DataFrame
    rank: int

    def predict(self, feedback: DataFrame) -> DataFrame:
        """Return the ``score`` and ``prediction`` of each pair whose user and item are both in the model."""
        pairs = _join_entity_values(
            _join_entity_values(feedback, "user", self.users, "factors"),
            "item",
            self.items,
            "factors",
        )
        return pairs.select(
            "score", dot(F.col("user"), F.col("item"), self.rank).alias("prediction")
        )

    def predict_grid(self, feedback: DataFrame) -> DataFrame:
        """Return the ``prediction`` for every ``user`` and ``item`` pair, with its ``score`` if it has one.

        Only the factors are shuffled, in tiles. Each user's scores are attached to its factors beforehand, so the
        cross product is generated in the tasks that write it and is never shuffled.
        """
        scores = F.map_from_entries(F.collect_list(F.struct("item", "score"))).alias(
            "scores"
        )
        users = _vectors(self.users).join(
            feedback.groupBy(F.col("user").alias("id")).agg(scores), "id", "left"
        )
        vector_dfs = (
            df.withColumn("cell", F.size("vector"))
            for df in (users, _vectors(self.items))
        )
        users, items = partition_into_tiles(*vector_dfs, BLOCK_ROWS)
        items = items.withColumnsRenamed({"id": "item", "vector": "item_vector"})
        return users.join(items, TILE_KEYS).select(
            F.col("id").alias("user"),
            "item",
            F.try_element_at("scores", "item").alias("score"),
            dot(F.col("vector"), F.col("item_vector"), self.rank).alias("prediction"),
        )

    def recommend(self, count: int) -> DataFrame:
        """Return the top ``count`` items per ``user``, with their rank (``place``) and ``prediction``."""
        top_items = top_products(_vectors(self.users), _vectors(self.items), count)
        return top_items.selectExpr(
            "left_id AS `user`", "place", "right_id AS item", "product AS prediction"
        )


def _index(feedback: DataFrame, id_col: str) -> DataFrame:
    counts = feedback.groupBy(F.col(id_col).alias("entity_id")).agg(
        F.count("*").alias("pair_cnt")
    )
    return with_global_row_number(counts, ["entity_id"], "entity_index")


def _join_entity_values(
    feedback: DataFrame, id_col: str, entities: DataFrame, value: str
) -> DataFrame:
    """Replace the ids in ``id_col`` with the ``value`` column of the matching ``entities``."""
    lookup = entities.select(F.col("entity_id").alias(id_col), value)
    return (
        join_dimension(feedback, lookup, id_col)
        .drop(id_col)
        .withColumnRenamed(value, id_col)
    )


def _vectors(entities: DataFrame) -> DataFrame:
    return entities.selectExpr("entity_id AS id", "factors AS vector")
