"""Classification metrics for models that predict which provider an attempt used.

The metrics take labeled predictions with the columns ``model_name``, ``true_psp``,
``suggested_psp`` and ``suggestions``, the number of suggestions the row represents. They work for
both built-in and external models.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderflow.functions.costs import FEE_WEIGHT, fee_adjusted_score
from tenderflow.functions.outcomes import sum_columns
from tenderflow.operators.shaping import unpivot_dimensions, where_filled

DIMENSIONS = ("country", "card", "secured_3d")

_CONFUSION_CELL_KEYS = ("model_name", "true_psp", "suggested_psp")
_METRICS = ("precision_value", "recall_value", "f1")


def match_suggestions_to_attempts(
    log_df: DataFrame, attempts: DataFrame, *extra_keys: str
) -> DataFrame:
    """Join logged suggestions to their attempts on ``row_id``.

    Duplicate deliveries count once. Suggestions are aggregated before the join, so an attempt with
    many suggestions contributes only one row per model and provider.
    """
    counts_df = (
        where_filled(log_df, "suggested_psp")
        .groupBy("row_id", "model_name", "suggested_psp", *extra_keys)
        .agg(F.count_distinct("suggestion_id").alias("suggestions"))
    )
    ground_truth_df = where_filled(attempts, "psp").withColumnRenamed("psp", "true_psp")
    return counts_df.join(ground_truth_df, "row_id")


def hits() -> Column:
    """Return an aggregate expression that counts suggestions matching the true provider."""
    is_correct = F.col("suggested_psp") == F.col("true_psp")
    return F.sum(F.when(is_correct, F.col("suggestions")).otherwise(0))


def accuracy(predictions: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute the fraction of correct suggestions per model and any ``extra_keys``."""
    return predictions.groupBy("model_name", *extra_keys).agg(
        *sum_columns("suggestions"), (hits() / F.sum("suggestions")).alias("accuracy")
    )


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Build each model's confusion matrix of true versus suggested providers, including zeros.

    The matrix is expanded from aggregated counts, so its size depends only on the provider count.
    """
    cells_df = predictions.groupBy(*_CONFUSION_CELL_KEYS).agg(
        *sum_columns("suggestions")
    )
    classes = F.array_union(F.collect_set("true_psp"), F.collect_set("suggested_psp"))
    pair = F.struct("true_psp", "suggested_psp")
    counts = F.map_from_entries(F.collect_list(F.struct(pair, "suggestions")))
    return (
        cells_df.groupBy("model_name")
        .agg(classes.alias("classes"), counts.alias("counts"))
        .withColumn("true_psp", F.explode("classes"))
        .withColumn("suggested_psp", F.explode("classes"))
        .select(
            *_CONFUSION_CELL_KEYS,
            F.zeroifnull(F.try_element_at("counts", pair)).alias("suggestions"),
        )
    )


def build_classification_report(predictions: DataFrame) -> DataFrame:
    """Compute precision, recall, F1 and support for each model.

    ``row_kind`` is ``class`` for per-class rows and ``macro``, ``weighted`` or ``accuracy`` for
    summary rows. Undefined metrics (0/0) are reported as 0.
    """

    def count_matches(column: str) -> Column:
        return F.sum(
            F.when(F.col(column) == F.col("psp"), F.col("suggestions")).otherwise(0)
        )

    support = count_matches("true_psp")
    predicted_count = count_matches("suggested_psp")
    per_class_df = (
        predictions.groupBy(*_CONFUSION_CELL_KEYS)
        .agg(*sum_columns("suggestions"))
        .withColumn(
            "psp", F.explode(F.array_distinct(F.array("true_psp", "suggested_psp")))
        )
        .groupBy("model_name", "psp")
        .agg(
            F.zeroifnull(F.try_divide(hits(), predicted_count)).alias(
                "precision_value"
            ),
            F.zeroifnull(F.try_divide(hits(), support)).alias("recall_value"),
            (2 * hits() / (predicted_count + support)).alias("f1"),
            support.alias("support"),
            hits().alias("hits"),
        )
    )

    # Every row kind is an average over classes: single-class, unweighted or support-weighted.
    kind = F.col("row_kind")
    weight = F.when(kind.isin("class", "macro"), 1).otherwise(F.col("support"))

    def average_metric(metric: str) -> Column:
        weighted_value = F.when(kind == "accuracy", F.col("hits")).otherwise(
            weight * F.col(metric)
        )
        return (F.sum(weighted_value) / F.sum(weight)).alias(metric)

    return (
        per_class_df.withColumn(
            "row_kind", F.explode(F.lit(["class", "macro", "weighted", "accuracy"]))
        )
        .groupBy(
            "model_name", "row_kind", F.when(kind == "class", F.col("psp")).alias("psp")
        )
        .agg(*map(average_metric, _METRICS), *sum_columns("support"))
    )


def rank_by_fee_adjusted_score(
    predictions: DataFrame, mean_fee: Column, fee_weight: float = FEE_WEIGHT
) -> DataFrame:
    """Rank models by accuracy minus a ``mean_fee`` penalty, which is the same for every model."""
    rank_window = Window.orderBy(F.desc("accuracy"), "model_name")
    return (
        accuracy(predictions)
        .withColumn("mean_fee", mean_fee)
        .withColumn(
            "score",
            fee_adjusted_score(F.col("accuracy"), F.col("mean_fee"), fee_weight),
        )
        .withColumn("model_rank", F.row_number().over(rank_window))
    )


def accuracy_by_dimension(
    predictions: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Compute accuracy and the majority-class baseline for each value of each dimension."""
    counts_df = predictions.groupBy("model_name", "true_psp", *dimensions).agg(
        hits().alias("hits"), *sum_columns("suggestions")
    )
    return (
        unpivot_dimensions(counts_df, dimensions)
        .groupBy("model_name", "dimension", "item", "true_psp")
        .agg(*sum_columns("hits", "suggestions"))
        .groupBy("model_name", "dimension", "item")
        .agg(
            *sum_columns("suggestions"),
            (F.sum("hits") / F.sum("suggestions")).alias("accuracy"),
            (F.max("suggestions") / F.sum("suggestions")).alias("majority_share"),
        )
    )
