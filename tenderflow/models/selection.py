"""Holdout evaluation, cross-validation and model selection for provider models."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderflow.functions.costs import FEE_WEIGHT, fee_adjusted_score
from tenderflow.models.provider import ForestSettings, ProviderModel, TrainingSet
from tenderflow.operators import evaluation
from tenderflow.operators.splits import (
    fold_number,
    filter_holdout_rows,
    filter_training_rows,
)
from tenderflow.session import run_concurrently

NUM_FOLDS = 5
CANDIDATE_DEPTHS = (5, 10, 15)


def predict_held_out(
    examples: DataFrame, models: Mapping[str, ProviderModel]
) -> DataFrame:
    """Return ``<name>_psp`` and ``<name>_probability`` per example, null for training rows."""
    id_cols = ["row_id", "psp", "split_name"]
    holdout_df = filter_holdout_rows(examples)
    prediction_cols = []
    for name, model in models.items():
        renames = {
            "predicted_psp": f"{name}_psp",
            "predicted_probability": f"{name}_probability",
        }
        holdout_df = (
            model.predict(holdout_df).drop("probabilities").withColumnsRenamed(renames)
        )
        prediction_cols += renames.values()
    train_df = filter_training_rows(examples).select(*id_cols)
    return holdout_df.select(*id_cols, *prediction_cols).unionByName(
        train_df, allowMissingColumns=True
    )


def aggregate_held_out_predictions(
    predictions: DataFrame, model_names: Sequence[str]
) -> DataFrame:
    """Aggregate ``predict_held_out`` output into the per-split counts that the metrics expect."""
    prediction_cols = [F.col(f"{name}_psp").alias(name) for name in model_names]
    return (
        filter_holdout_rows(predictions)
        .select("split_name", F.col("psp").alias("true_psp"), *prediction_cols)
        .unpivot(
            ["split_name", "true_psp"], list(model_names), "model_name", "suggested_psp"
        )
        .groupBy("model_name", "split_name", "true_psp", "suggested_psp")
        .agg(F.count("*").alias("suggestions"))
    )


def build_held_out_report(prediction_counts: DataFrame) -> DataFrame:
    """Build the confusion matrix and classification report for each model and split.

    ``prediction_counts`` is the output of ``aggregate_held_out_predictions``.
    """
    keyed_df = prediction_counts.withColumn(
        "model_name", F.struct("model_name", "split_name")
    )
    confusion_df = evaluation.confusion_matrix(keyed_df).selectExpr(
        "model_name",
        "'cell' AS row_kind",
        "true_psp AS psp",
        "suggested_psp AS predicted_psp",
        "suggestions AS attempts",
    )
    report_df = evaluation.build_classification_report(keyed_df).withColumnRenamed(
        "support", "attempts"
    )
    combined_df = confusion_df.unionByName(report_df, allowMissingColumns=True)
    return combined_df.select("model_name.*", *combined_df.columns[1:])


def build_fold_tasks(
    training_set: TrainingSet,
    settings: ForestSettings = ForestSettings(),
    num_folds: int = NUM_FOLDS,
) -> list[Callable[[], dict]]:
    """Return one task per fold that fits a forest on the others and counts correct predictions."""

    def evaluate_fold(fold_no: int) -> dict:
        in_fold = fold_number(num_folds) == fold_no
        forest = training_set.fit_forest(settings, only=~in_fold)
        counts = forest.predict(training_set.examples.filter(in_fold)).agg(
            F.count("*").alias("fold_rows"),
            F.count_if(F.col("predicted_psp") == F.col("psp")).alias("correct_rows"),
        )
        return {"fold_no": fold_no, **counts.first().asDict()}

    return [partial(evaluate_fold, fold_no) for fold_no in range(1, num_folds + 1)]


def score_folds(
    fold_results: Sequence[dict], examples: DataFrame, fee_weight: float = FEE_WEIGHT
) -> DataFrame:
    """Return one row with a fee-adjusted score for each ``build_fold_tasks`` task result.

    The fee penalty uses the mean fee of all training rows, so it is the same for every fold.
    """
    mean_fee = filter_training_rows(examples).agg(F.avg("transaction_fee")).scalar()
    return (
        examples.sparkSession.createDataFrame(pa.Table.from_pylist(fold_results))
        .withColumn("fold_no", F.col("fold_no").cast("int"))
        .withColumn("accuracy", F.try_divide("correct_rows", "fold_rows"))
        .withColumn("mean_fee", mean_fee)
        .withColumn(
            "fold_score",
            fee_adjusted_score(F.col("accuracy"), F.col("mean_fee"), fee_weight),
        )
        .withColumn("mean_score", F.avg("fold_score").over(Window.partitionBy()))
    )


def choose_forest_depth(
    training_set: TrainingSet,
    examples: DataFrame,
    settings: ForestSettings = ForestSettings(),
    depths: Sequence[int] = CANDIDATE_DEPTHS,
) -> tuple[ProviderModel, DataFrame]:
    """Return the forest with the best validation accuracy, and one result row per depth.

    Ties go to the smaller depth. Only the selected forest is evaluated on the test split.
    """

    def compute_accuracy(model: ProviderModel, split_name: str) -> float | None:
        predictions = model.predict(examples.filter(F.col("split_name") == split_name))
        is_correct = F.col("predicted_psp") == F.col("psp")
        return predictions.agg(F.avg(is_correct.cast("int"))).first()[0]

    def evaluate_depth(depth: int) -> tuple[ProviderModel, float | None]:
        forest = training_set.fit_forest(replace(settings, max_depth=depth))
        return forest, compute_accuracy(forest, "validation")

    tasks = (partial(evaluate_depth, depth) for depth in depths)
    trials = run_concurrently(examples.sparkSession, *tasks, limit=settings.parallelism)
    forests, accuracies = zip(*trials)
    best_index = min(
        range(len(depths)), key=lambda i: (-(accuracies[i] or 0), depths[i])
    )
    results = {
        "max_depth": pa.array(depths, pa.int32()),
        "usable_attempts": [examples.count()] * len(depths),
        "validation_accuracy": pa.array(accuracies, pa.float64()),
        "chosen": [i == best_index for i in range(len(depths))],
    }
    test_accuracy = F.when(
        F.col("chosen"), compute_accuracy(forests[best_index], "test")
    ).cast("double")
    results_df = examples.sparkSession.createDataFrame(pa.table(results))
    return forests[best_index], results_df.withColumn("test_accuracy", test_accuracy)
