"""A common interface for fitting, saving, loading, scoring and explaining binary classifiers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml import Model, PipelineModel, Transformer
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import PCA, PCAModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from crowdlens.functions.values import typed_literal
from crowdlens.operators.categories import Formula
from crowdlens.operators.encoding import FeatureEncoder, FeatureSpec, UnseenPolicy
from crowdlens.operators.evaluation import DECISION_THRESHOLD
from crowdlens.operators.sampling import DEFAULT_SEED
from crowdlens.sources.scratch import checkpoint, new_scratch_path
from crowdlens.sources.tables import require_columns, create_small_dataframe

# Maximum vector size for which MLlib can compute a covariance matrix.
MAX_PROJECTED_WIDTH = 65_535

_IMPORTANCES_SCHEMA = "feature string, importance double, place int"
_EFFECTS_SCHEMA = (
    "term string, level string, is_baseline boolean, row_cnt bigint, coefficient double"
)


class InsufficientDataError(ValueError):
    """Raised when there is not enough data to train a model."""


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted trees."""

    trees: int = 20
    depth: int = 5
    step_size: float = 0.1

    def estimator(self) -> GBTClassifier:
        """Return the MLlib estimator, with a fixed seed for reproducibility."""
        return GBTClassifier(
            maxIter=self.trees,
            maxDepth=self.depth,
            stepSize=self.step_size,
            seed=DEFAULT_SEED,
        )


@dataclass(frozen=True)
class Logistic:
    """Logistic regression with an intercept and no regularization."""

    def estimator(self) -> LogisticRegression:
        """Return the MLlib estimator."""
        return LogisticRegression(family="binomial")


@dataclass(frozen=True)
class TrainingConfig:
    """The label, features and algorithm used to train a classifier.

    If ``components`` is set, the features are reduced to that many principal components. The numeric
    ``passthrough`` columns bypass PCA, so that the projection does not dilute their effect.
    """

    label: str
    features: FeatureSpec
    learner: BoostedTrees | Logistic = BoostedTrees()
    components: int | None = None
    passthrough: tuple[str, ...] = ()

    @classmethod
    def of(
        cls, formula: Formula, df: DataFrame, learner: BoostedTrees | Logistic
    ) -> TrainingConfig:
        """Build a config from a formula; non-numeric terms in ``df`` are dummy-encoded against their rarest level."""
        require_columns(df, [formula.label, *formula.terms])
        numeric_cols = tuple(
            term
            for term in formula.terms
            if isinstance(df.schema[term].dataType, NumericType)
        )
        categorical_cols = tuple(
            term for term in formula.terms if term not in numeric_cols
        )
        return cls(
            formula.label,
            FeatureSpec(categorical_cols, numeric_cols, drop_rarest=True),
            learner,
        )

    def fit(self, df: DataFrame) -> tuple[Classifier, DataFrame]:
        """Fit on ``df`` and return the classifier and its training scores.

        The scores contain the label, the passthrough columns, the ``probability``, and a ``weight`` giving the
        number of input rows each row represents. All inputs are scanned once, and the label, categorical and list
        columns once more, so materialize ``df`` first if it is expensive to compute.
        """
        required_cols = [self.label, *self.passthrough, *self.features.columns]
        require_columns(df, required_cols)
        if (row_count := len(df.select(self.label).take(2))) < 2:
            raise InsufficientDataError(
                f"Cannot learn {self.label} from {row_count} usable rows"
            )
        encoder = self.features.fit(df.select(required_cols))
        preprocessing_stages, train_df = self._prepare(
            self._vectors(df.select(required_cols), encoder), encoder
        )
        params = {
            "labelCol": self.label,
            "weightCol": "weight",
            "featuresCol": train_df.columns[-1],
        }
        model = _drop_training_summary(
            df.sparkSession, self.learner.estimator().setParams(**params).fit(train_df)
        )
        scores = model.transform(train_df).select(
            self.label, *self.passthrough, "weight", _positive_probability()
        )
        return (
            Classifier(encoder, PipelineModel([*preprocessing_stages, model])),
            scores,
        )

    def _vectors(self, df: DataFrame, encoder: FeatureEncoder) -> DataFrame:
        """Encode ``features``, then rebalance and sort by row hash so the result is independent of input order."""
        encoded = encoder.with_vector(
            self._weighted(df).withColumn("order", F.xxhash64("*")), "features"
        )
        projected = encoded.select(
            self.label, *self.passthrough, "weight", "features", "order"
        )
        return (
            projected.hint("rebalance", "order")
            .sortWithinPartitions("order")
            .drop("order")
        )

    def _weighted(self, df: DataFrame) -> DataFrame:
        """Add ``weight``. Categorical-only rows repeat often, so they are deduplicated and weighted by count."""
        if self.features.numerics or self.features.lists or self.components:
            return df.withColumn("weight", F.lit(1))
        return df.groupBy(df.columns).agg(F.count("*").alias("weight"))

    def _prepare(
        self, vectors: DataFrame, encoder: FeatureEncoder
    ) -> tuple[list[Transformer], DataFrame]:
        """Fit the preprocessing stages and return them with their output, whose last column is the feature vector.

        Each level of each tree runs a Spark job that serializes its input's lineage, so a checkpoint truncates it.
        """
        *other_cols, features_col = vectors.columns
        stages = []
        if self.components:
            if (width := sum(encoder.widths.values())) > MAX_PROJECTED_WIDTH:
                raise ValueError(
                    f"Principal components take {MAX_PROJECTED_WIDTH} inputs at most, not {width}"
                )
            pca = PCA(
                k=min(self.components, width),
                inputCol=features_col,
                outputCol="components",
            )
            vectors = checkpoint(vectors)
            stages = [pca.fit(vectors)]
            features_col = "components"
        if self.passthrough:
            stages.append(
                VectorAssembler(
                    inputCols=[features_col, *self.passthrough], outputCol="inputs"
                )
            )
            features_col = "inputs"
        # Clear the metadata so the trees treat indicators as continuous, which works for any number of examples.
        train_df = checkpoint(
            PipelineModel(stages)
            .transform(vectors)
            .select(*other_cols, features_col)
            .withMetadata(features_col, {})
        )
        return stages, train_df


@dataclass(frozen=True)
class Classifier:
    """A fitted model and its feature encoder."""

    encoding: FeatureEncoder
    model: PipelineModel

    def score(
        self, df: DataFrame, keep: Sequence[str | Column], unseen: UnseenPolicy = "keep"
    ) -> DataFrame:
        """Return the ``keep`` columns with each row's ``prediction`` and positive-class ``probability``."""
        scored = self.model.transform(self.encoding.with_vector(df, "features", unseen))
        return scored.withColumn("probability", _positive_probability()).select(
            *keep, prediction(), "probability"
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Rank the tree model's features by impurity-based importance.

        Importances are summed per categorical or list column; principal components are reported individually.
        """
        importances = self._shares()
        ranked = sorted(importances, key=lambda name: (-importances[name], name))
        records = [
            (name, importances[name], rank) for rank, name in enumerate(ranked, start=1)
        ]
        return create_small_dataframe(spark, records, _IMPORTANCES_SCHEMA)

    def effects(self, spark: SparkSession, row_count: int) -> DataFrame:
        """Return the log-odds coefficient per numeric term and level of a logistic model fit on ``row_count`` rows."""
        (model,), widths = self.model.stages, self.encoding.widths
        weights = model.coefficients.toArray().tolist()
        offsets = _feature_offsets(widths)
        numeric_weights = [
            (name, weights[offsets[name]]) for name in self.encoding.features.numerics
        ]
        numeric_effects = [
            (name, "", False, row_count, weight)
            for name, weight in [("(intercept)", model.intercept), *numeric_weights]
        ]
        offset, width = (
            typed_literal(by_term, "map<string,int>")[F.col("feature")]
            for by_term in (offsets, widths)
        )
        is_baseline = F.col("place") >= width
        level_weight = typed_literal(weights, "array<double>")[offset + F.col("place")]
        coefficient = F.when(is_baseline, 0.0).otherwise(level_weight)
        level_effects = self.encoding.levels(spark).select(
            "feature", "category", is_baseline, "count", coefficient
        )
        return create_small_dataframe(spark, numeric_effects, _EFFECTS_SCHEMA).union(
            level_effects
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier, overwriting any existing one at ``path``."""
        self.model.write().overwrite().save(path)
        self.encoding.save(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        """Load a saved classifier, raising an error if it is missing or incomplete."""
        return cls(FeatureEncoder.load(spark, path), PipelineModel.load(path))

    def _shares(self) -> dict[str, float]:
        *preprocessing_stages, trees = self.model.stages
        widths = self.encoding.widths
        for stage in preprocessing_stages:
            if isinstance(stage, PCAModel):
                widths = {
                    f"component_{number:02}": 1 for number in range(1, stage.getK() + 1)
                }
            else:
                widths |= dict.fromkeys(stage.getInputCols()[1:], 1)
        importances = trees.featureImportances.toArray()
        return {
            name: float(importances[offset : offset + widths[name]].sum())
            for name, offset in _feature_offsets(widths).items()
        }


@dataclass(frozen=True)
class MissingClassifier:
    """Placeholder for an unavailable classifier. Scoring succeeds on days with no rows; otherwise it raises ``reason``."""

    reason: Exception

    def score(
        self, df: DataFrame, keep: Sequence[str | Column], unseen: UnseenPolicy = "keep"
    ) -> DataFrame:
        """Return an empty result if ``df`` is empty; otherwise raise ``reason``."""
        if not df.isEmpty():
            raise self.reason
        return (
            df.limit(0)
            .withColumn("probability", F.lit(0.0))
            .select(*keep, prediction(), "probability")
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the importances schema."""
        return create_small_dataframe(spark, [], _IMPORTANCES_SCHEMA)

    def effects(self, spark: SparkSession, row_count: int) -> DataFrame:
        """Return an empty DataFrame with the effects schema."""
        return create_small_dataframe(spark, [], _EFFECTS_SCHEMA)


def prediction() -> Column:
    """Return the ``prediction`` column: 1.0 if ``probability`` exceeds 0.5, else 0.0."""
    return (
        (F.col("probability") > DECISION_THRESHOLD).cast("double").alias("prediction")
    )


def _positive_probability() -> Column:
    return vector_to_array("probability")[1].alias("probability")


def _feature_offsets(widths: dict[str, int]) -> dict[str, int]:
    return dict(zip(widths, accumulate(widths.values(), initial=0)))


def _drop_training_summary(spark: SparkSession, model: Model) -> Model:
    """Drop a linear model's training summary, which references the session and cannot be serialized for tasks."""
    if not getattr(model, "hasSummary", False):
        return model
    path = new_scratch_path(spark, "model")
    model.save(path)
    return type(model).load(path)
