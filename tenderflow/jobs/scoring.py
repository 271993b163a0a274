"""Batch scoring jobs that apply published models and routing tables.

Every job that scores requests publishes ``answers`` as JSON Lines, the underlying scoring details
as ``recommendations``, and the requests that failed validation as ``rejected_requests``.
"""

from collections.abc import Callable
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderflow.functions.costs import FEE_WEIGHT
from tenderflow.models.provider import ProviderModel
from tenderflow.models.serving import Recommender, RequestRules
from tenderflow.models.success import score_providers
from tenderflow.operators import routing
from tenderflow.operators.encoding import one_hot_encode
from tenderflow.operators.features import add_attempt_features
from tenderflow.session import cached
from tenderflow.sources.requests import (
    filter_accepted_requests,
    validate_requests,
    deduplicate_requests,
    rejected_requests,
    write_answers,
)
from tenderflow.sources.versions import (
    Version,
    get_current_version,
    new_version,
    publish,
)


def recommend(
    requests: DataFrame,
    model_dir: str,
    output_dir: str,
    rules: RequestRules = RequestRules(),
) -> Version:
    """Recommend the most probable provider for each request using the published random forest.

    If the model has learned vocabularies, ``recommendations`` also includes the one-hot encoding.
    """
    recommender = Recommender.load(
        get_current_version(requests.sparkSession, model_dir), rules
    )

    def score_requests(accepted: DataFrame) -> DataFrame:
        recommendations = recommender.recommend(accepted)
        response_cols = ["transaction_fee", "recommended_psp"]
        if recommender.vocabularies is None:
            return recommendations.select("request_id", *response_cols)
        feature_count = F.lit(len(recommender.forest.features)).alias("feature_count")
        encoding_cols = [feature_count, "country_flags", "card_flags"]
        return recommendations.select(
            "request_id", *encoding_cols, *response_cols, "recommended_probability"
        )

    return _score_and_publish(requests, score_requests, output_dir)


def build_routing_table(
    attempts: DataFrame, fees: DataFrame, table_dir: str, fee_weight: float = FEE_WEIGHT
) -> Version:
    """Publish provider rankings per segment (``routing_table``) and the ``overall_ranking``."""
    return publish(
        table_dir,
        routing_table=routing.routing_table(attempts, fees, fee_weight),
        overall_ranking=routing.overall_ranking(attempts, fees, fee_weight),
    )


def route_by_segment(requests: DataFrame, table_dir: str, output_dir: str) -> Version:
    """Route requests using the published routing table."""
    version = get_current_version(requests.sparkSession, table_dir)
    routing_table = version.read("routing_table")
    overall_ranking = version.read("overall_ranking")
    score_fn = partial(
        routing.route_by_segment, table=routing_table, overall=overall_ranking
    )
    return _score_and_publish(requests, score_fn, output_dir)


def route_by_model(
    requests: DataFrame,
    fees: DataFrame,
    model_dir: str,
    output_dir: str,
    fee_weight: float = FEE_WEIGHT,
) -> Version:
    """Route requests with the published success model; ``recommendations`` scores all providers."""
    model = load_success_model(requests.sparkSession, model_dir)
    return _score_and_publish(
        requests,
        lambda accepted: score_providers(accepted, fees, model, fee_weight),
        output_dir,
        pick=lambda scores: scores.filter("chosen").withColumnRenamed(
            "psp", "recommended_psp"
        ),
    )


def load_success_model(spark: SparkSession, model_dir: str) -> PipelineModel:
    """Load the latest success model published in ``model_dir``."""
    return PipelineModel.load(
        get_current_version(spark, model_dir).location("success_model")
    )


def score_attempts(
    attempts: DataFrame, model_dir: str, model_name: str = "logistic"
) -> DataFrame:
    """Score attempts with a published provider model. Missing features yield null predictions."""
    version = get_current_version(attempts.sparkSession, model_dir)
    model = ProviderModel.load(version.location(model_name))
    feature_cols = {name: F.col(name).cast("double") for name in model.features}
    has_all_features = sum(feature_cols.values()).isNotNull()

    # Zero-fill incomplete rows and mask their predictions, so features are computed only once.
    features_df = add_attempt_features(attempts, version.read("fees"))
    if version.has("vocabularies"):
        features_df, _ = one_hot_encode(features_df, version.read("vocabularies"))
    flagged_df = features_df.withColumn("scored", has_all_features)
    imputed_df = flagged_df.withColumns(
        {name: F.zeroifnull(col) for name, col in feature_cols.items()}
    )
    prediction_cols = {
        "predicted_psp": F.col("predicted_psp"),
        "predicted_probability": F.col("predicted_probability"),
        "actual_probability": F.zeroifnull(F.try_element_at("probabilities", "psp")),
    }
    masked_cols = (
        F.when(F.col("scored"), col).alias(name)
        for name, col in prediction_cols.items()
    )
    return model.predict(imputed_df).select("row_id", "psp", "scored", *masked_cols)


def _score_and_publish(
    requests: DataFrame,
    score_fn: Callable[[DataFrame], DataFrame],
    output_dir: str,
    pick: Callable[[DataFrame], DataFrame] = lambda recommendations: recommendations,
) -> Version:
    with (
        new_version(requests.sparkSession, output_dir) as version,
        cached(validate_requests(deduplicate_requests(requests))) as validated,
    ):
        version.write("rejected_requests", rejected_requests(validated))
        recommendations = version.write(
            "recommendations", score_fn(filter_accepted_requests(validated))
        )
        write_answers(pick(recommendations), version.location("answers"))
    return version
