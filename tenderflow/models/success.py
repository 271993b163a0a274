"""Predict payment success probability per provider and use it to route requests.

The model is a logistic regression on features available before a payment is sent. Provider
performance varies by card, country and amount, so the model includes interaction terms for those.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderflow.functions.clock import time_features
from tenderflow.functions.costs import FEE_WEIGHT, expected_fee, fee_adjusted_score
from tenderflow.operators.shaping import where_filled
from tenderflow.operators.splits import assign_split
from tenderflow.session import broadcast_if_small, materialize

# Categorical model terms. Amounts are bucketed by powers of two.
_AMOUNT_BAND = "floor(log2(greatest(amount, 1)))"
_TIME_OF_DAY = "hour_of_day div 3"
_TERMS = {
    "provider": "psp",
    "secured": "secured_3d",
    "amount_band": _AMOUNT_BAND,
    "time_of_day": _TIME_OF_DAY,
    "weekday": "day_of_week",
    "provider_card": "array(psp, card)",
    "provider_country": "array(psp, country)",
    "provider_secured": "struct(psp, secured_3d)",
    "provider_amount_band": f"struct(psp, {_AMOUNT_BAND})",
}

# Feature hashing bounds the model size at any cardinality and handles unseen values.
_HASH_BUCKETS = 2**15

# L2 strength relative to the summed log loss. Shrinks coefficients of rare values toward zero.
_L2_PENALTY = 10.0

# A tighter tolerance doubles the iterations and changes held-out log loss only in the fifth digit.
_TOLERANCE = 1e-4


def build_success_examples(attempts: DataFrame, fees: DataFrame) -> DataFrame:
    """Assign a split to attempts that have an outcome, a listed provider and all numeric inputs."""
    complete_df = where_filled(attempts, "success", "tmsp", "amount", "secured_3d")
    eligible_df = complete_df.join(broadcast_if_small(fees), "psp", "semi")
    return assign_split(eligible_df.withColumns(time_features(F.col("tmsp"))))


def fit_success_model(train_df: DataFrame) -> PipelineModel:
    """Fit a pipeline that encodes the features and predicts ``success``.

    Examples with the same label and terms are aggregated into one weighted row. The objective is
    unchanged, but the attempts are scanned once instead of once per iteration.
    """
    keys = [
        "psp",
        "secured_3d",
        "card",
        "country",
        "day_of_week",
        _AMOUNT_BAND,
        _TIME_OF_DAY,
    ]
    weighted_df = train_df.groupBy("success", *map(F.expr, keys)).agg(
        F.min("amount").alias("amount"),
        F.min("hour_of_day").alias("hour_of_day"),
        F.count("*").alias("examples"),
    )
    weighted_df = materialize(weighted_df, "success-cases")
    example_count = weighted_df.agg(F.sum("examples")).first()[0]
    if not example_count:
        raise ValueError("There are no attempts with an outcome to train on")

    terms_sql = ", ".join(
        f"string({value}) AS term_{name}" for name, value in _TERMS.items()
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {terms_sql} FROM __THIS__"),
        FeatureHasher(
            inputCols=[f"term_{name}" for name in _TERMS],
            outputCol="features",
            numFeatures=_HASH_BUCKETS,
        ),
        LogisticRegression(
            labelCol="success",
            weightCol="examples",
            family="binomial",
            regParam=_L2_PENALTY / example_count,
            standardization=False,
            tol=_TOLERANCE,
        ),
    ]
    return Pipeline(stages=stages).fit(weighted_df)


def with_success_probability(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``success_probability`` for the provider in ``psp``."""
    success_prob = vector_to_array(F.col("probability"))[1]
    return model.transform(df).select(
        *df.columns, success_prob.alias("success_probability")
    )


def compute_calibration(scored_df: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compare predicted and observed success rates per provider and ``success_probability`` bin."""
    success_prob = F.col("success_probability")
    bin_start = (
        F.least(F.floor(success_prob * num_bins), F.lit(num_bins - 1)) / num_bins
    )
    likelihood = F.when(F.col("success") == 1, success_prob).otherwise(1 - success_prob)
    return scored_df.groupBy("psp", bin_start.alias("band_start")).agg(
        F.count("*").alias("attempts"),
        F.avg(success_prob).alias("predicted_rate"),
        F.avg("success").alias("success_rate"),
        F.avg(-F.log(likelihood)).alias("log_loss"),
    )


def score_providers(
    requests: DataFrame,
    fees: DataFrame,
    model: PipelineModel,
    fee_weight: float = FEE_WEIGHT,
) -> DataFrame:
    """Score each listed provider per request as success probability minus weighted expected fee.

    ``chosen`` marks each request's best provider, with ties broken by name ascending. Requests
    already partitioned by id, as they are after deduplication, are not shuffled again.
    """
    if fees.isEmpty():
        raise ValueError("Routing needs a fee schedule with at least one provider")
    features_df = requests.withColumns(time_features(F.col("received_at")))
    candidates_df = features_df.crossJoin(broadcast_if_small(fees))

    success_prob = F.col("success_probability")
    rank_window = Window.partitionBy("request_id").orderBy(F.desc("score"), "psp")
    return (
        with_success_probability(candidates_df, model)
        .select(
            "request_id",
            "psp",
            success_prob,
            expected_fee(success_prob).alias("expected_fee"),
        )
        .withColumn(
            "score", fee_adjusted_score(success_prob, F.col("expected_fee"), fee_weight)
        )
        .withColumn("chosen", F.row_number().over(rank_window) == 1)
    )
