"""Classifiers that predict which provider an attempt used.

These models reproduce historical routing rather than find the best provider. ``transaction_fee``
depends on the provider, so it leaks the target and models that use it mostly learn to invert the
fee schedule. To route new payments, train on ``FEATURES_WITHOUT_FEE`` or see
``tenderflow.models.success``.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import (
    ClassificationModel,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import IndexToString, SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderflow.models import logistic
from tenderflow.models.scaling import SCALED_PREFIX, fit_scaler, apply_scaler
from tenderflow.operators.features import MODEL_FEATURES
from tenderflow.operators.shaping import evaluated_once
from tenderflow.operators.splits import (
    SEED,
    filter_sample_candidates,
    sample_training_rows,
)
from tenderflow.session import cached, run_concurrently

_HIGH_CARDINALITY_FEATURES = (
    "amount",
    "hour_of_day",
    "day_of_week",
    "retry_count",
    "time_since_first_attempt",
)


@dataclass(frozen=True)
class ForestSettings:
    """Random forest settings (Gini impurity, bootstrap sampling). MLlib limits the depth to 30.

    Training uses about 2 kB of memory per row, so the forest is fitted on a sample of at most
    ``max_training_rows`` in ``tasks`` partitions. Scaling, labels, predictions and fold counts still
    cover all rows. Jobs that train several models fit up to ``parallelism`` concurrently.
    """

    trees: int = 100
    max_depth: int = 10
    seed: int = SEED
    max_training_rows: int = 200_000
    tasks: int = 8
    parallelism: int = 4


@dataclass(frozen=True)
class ProviderModel:
    """A scaler, feature assembler, classifier and provider labels, saved as one MLlib pipeline."""

    fitted: PipelineModel

    @property
    def features(self) -> list[str]:
        scaled_cols = self._stage(VectorAssembler).getInputCols()
        return [name.removeprefix(SCALED_PREFIX) for name in scaled_cols]

    @property
    def classifier(self) -> ClassificationModel:
        return self._stage(ClassificationModel)

    @property
    def providers(self) -> list[str]:
        return self._stage(IndexToString).getLabels()

    def _stage(self, stage_type: type) -> Transformer:
        return next(
            stage for stage in self.fitted.stages if isinstance(stage, stage_type)
        )

    def save(self, path: str) -> None:
        self.fitted.save(path)

    @classmethod
    def load(cls, path: str) -> "ProviderModel":
        return cls(PipelineModel.load(path))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_psp``, ``predicted_probability`` and a ``probabilities`` map by provider.

        ``df`` is a batch or streaming DataFrame with unscaled, non-null features.
        """
        if (
            isinstance(self.classifier, RandomForestClassificationModel)
            and not df.isStreaming
        ):
            # Similar rows traverse the same tree nodes, so sorting improves CPU cache locality
            # and makes inference twice as fast.
            sort_cols = sorted(
                self.features, key=lambda name: name in _HIGH_CARDINALITY_FEATURES
            )
            df = df.sortWithinPartitions(*sort_cols)
        votes = [F.col("votes")[i] for i in range(len(self.providers))]
        max_votes = F.array_max("votes")
        total = F.col("all_votes")
        labels = F.lit(self.providers)
        argmax = F.array_position("votes", max_votes).cast("int")
        vote_sum = F.expr(" + ".join(f"votes[{i}]" for i in range(len(votes))))
        scored_df = self._with_votes(
            apply_scaler(evaluated_once(df), self._stage(SQLTransformer))
        )
        return scored_df.withColumn("all_votes", vote_sum).select(
            *df.columns,
            F.element_at(labels, argmax).alias("predicted_psp"),
            (max_votes / total).alias("predicted_probability"),
            F.map_from_arrays(labels, F.array(*(v / total for v in votes))).alias(
                "probabilities"
            ),
        )

    def _with_votes(self, scaled_df: DataFrame) -> DataFrame:
        """Add ``votes``, an array of scores proportional to the provider probabilities.

        Passing vectors between stages costs more than the arithmetic, so small logistic models are
        evaluated as column expressions. Other models use one dense input and one output vector.
        """
        model = self.classifier
        input_cols = self._stage(VectorAssembler).getInputCols()
        is_small = len(self.providers) * (len(input_cols) + 1) <= logistic.MAX_WEIGHTS
        if isinstance(model, LogisticRegressionModel) and is_small:
            return logistic.with_odds(scaled_df, model, input_cols, "votes")
        assembled_df = scaled_df.withColumn(
            "features", array_to_vector(F.array(*input_cols))
        )
        score_col = (
            "probability"
            if isinstance(model, LogisticRegressionModel)
            else "rawPrediction"
        )
        return model.transform(assembled_df).withColumn(
            "votes", vector_to_array(F.col(score_col))
        )

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return a logistic model's standardised coefficients, with intercepts centred on 0."""
        weights = self.classifier.coefficientMatrix.toArray()
        intercepts = self.classifier.interceptVector.toArray()
        records = [
            {"psp": psp, "term": term, "coefficient": coefficient}
            for psp, row, intercept in zip(
                self.providers, weights, intercepts - intercepts.mean()
            )
            for term, coefficient in (
                *zip(self.features, row),
                ("intercept", intercept),
            )
        ]
        return spark.createDataFrame(pa.Table.from_pylist(records))

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return a forest's features ranked by importance (normalised mean impurity decrease)."""
        importances = dict(
            zip(self.features, self.classifier.featureImportances.toArray())
        )
        ranked_features = sorted(
            importances, key=lambda name: (-importances[name], name)
        )
        table = {
            "feature_name": ranked_features,
            "importance": [importances[name] for name in ranked_features],
            "importance_rank": pa.array(range(1, len(ranked_features) + 1), pa.int32()),
        }
        return spark.createDataFrame(pa.table(table))


@dataclass(frozen=True)
class TrainingSet:
    """Training examples with their fitted scaler and labels, reusable across models."""

    examples: DataFrame
    features: Sequence[str]
    providers: list[str]
    provider_sizes: list[int]
    scaler: SQLTransformer
    assembler: VectorAssembler

    @property
    def row_count(self) -> int:
        return sum(self.provider_sizes)

    @property
    def rows(self) -> DataFrame:
        """All examples in MLlib format: a scaled ``features`` vector and a ``label``."""
        return self._as_vectors(self.examples)

    def fit_logistic(self) -> ProviderModel:
        """Fit the baseline, minimising summed multinomial log loss plus half the squared weights."""
        if len(self.providers) < 2:
            raise ValueError(
                "A logistic model needs training rows of at least two providers"
            )
        if len(self.providers) * (len(self.features) + 1) <= logistic.MAX_WEIGHTS:
            labelled_df = self._labelled(self.examples)
            input_cols = self.assembler.getInputCols()
            return self._model(
                logistic.fit_logistic_newton(
                    labelled_df, input_cols, self.provider_sizes
                )
            )
        # MLlib minimises the mean loss, so the penalty is divided by the number of rows as well.
        regression = LogisticRegression(
            family="multinomial",
            regParam=1 / self.row_count,
            standardization=False,
            maxIter=logistic.MAX_ITERATIONS,
        )
        return self._model(regression.fit(self.rows))

    def fit_forest(
        self, settings: ForestSettings = ForestSettings(), only: Column | None = None
    ) -> ProviderModel:
        """Fit the random forest used for serving, with floor(sqrt(n)) of n features per split.

        ``only`` filters the training rows; the scaler and labels are still based on all rows.
        """
        forest = RandomForestClassifier(
            numTrees=settings.trees,
            maxDepth=settings.max_depth,
            seed=settings.seed,
            featureSubsetStrategy=str(math.isqrt(len(self.features))),
            cacheNodeIds=True,
            checkpointInterval=20,
        )
        examples = self.examples if only is None else self.examples.filter(only)
        sizes = (self.row_count, settings.max_training_rows)
        # Spark does not push filters down past the assembler, so filter before assembling.
        candidates_df = self._as_vectors(
            filter_sample_candidates(examples, *sizes, settings.seed)
        )
        # Cache the sample: MLlib plans its input more than once, and each plan would otherwise
        # rescan all examples.
        with cached(
            sample_training_rows(candidates_df, *sizes, settings.tasks, settings.seed)
        ) as sample:
            return self._model(forest.fit(sample))

    def _labelled(self, examples: DataFrame) -> DataFrame:
        label = (F.array_position(F.lit(self.providers), F.col("psp")) - 1).cast(
            "double"
        )
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": max(len(self.providers), 2)}
        }
        return apply_scaler(examples, self.scaler).select(
            "row_id",
            *self.assembler.getInputCols(),
            label.alias("label", metadata=label_metadata),
        )

    def _as_vectors(self, examples: DataFrame) -> DataFrame:
        assembled_df = self.assembler.transform(self._labelled(examples))
        return assembled_df.select("row_id", "features", "label")

    def _model(self, classifier: ClassificationModel) -> ProviderModel:
        label_decoder = IndexToString(
            inputCol="prediction", outputCol="predicted_psp", labels=self.providers
        )
        return ProviderModel(
            PipelineModel([self.scaler, self.assembler, classifier, label_decoder])
        )


def build_training_set(
    df: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> TrainingSet:
    """Fit the scaler and collect the class labels from a materialised ``df``.

    Collecting the labels to the driver is safe: only attempts with a fee become examples, so the
    fee schedule bounds the number of providers.
    """
    provider_counts, scaler = run_concurrently(
        df.sparkSession,
        lambda: sorted(df.groupBy("psp").count().collect()),
        lambda: fit_scaler(df, features),
    )
    if not provider_counts:
        raise ValueError("There are no attempts with all features to train on")
    providers, counts = map(list, zip(*provider_counts))
    scaled_cols = [SCALED_PREFIX + name for name in features]
    assembler = VectorAssembler(inputCols=scaled_cols, outputCol="features")
    return TrainingSet(df, features, providers, counts, scaler, assembler)
