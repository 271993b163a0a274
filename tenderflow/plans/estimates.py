"""Approximate queries that use sketches with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from tenderflow.models.preprocessor import SCALED_FEATURES
from tenderflow.operators import sketches
from tenderflow.operators.features import add_attempt_features
from tenderflow.sources.tables import ATTEMPTS, FEES


def approx_amount_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quartiles per provider and outcome."""
    return sketches.estimate_amount_quartiles(ATTEMPTS.read(spark, data_dir))


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the medians that the preprocessor uses for imputation."""
    features = add_attempt_features(
        ATTEMPTS.read(spark, data_dir), FEES.read(spark, data_dir)
    )
    return sketches.estimate_feature_medians(features, SCALED_FEATURES)


def approx_distinct_retry_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of (country, amount) pairs per day, per month and overall."""
    return sketches.estimate_distinct_prices(ATTEMPTS.read(spark, data_dir))


def approx_frequent_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (country, amount) pairs that are too frequent for retry counts to be meaningful."""
    return sketches.find_frequent_prices(ATTEMPTS.read(spark, data_dir))


FREQUENT_PRICES_SQL = """
SELECT country, amount, count(*) AS attempts_estimate
FROM payment_attempts WHERE country IS NOT NULL AND amount IS NOT NULL
GROUP BY country, amount QUALIFY count(*) > 0.0025 * sum(count(*)) OVER ()
"""
