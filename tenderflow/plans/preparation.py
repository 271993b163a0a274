"""Queries that encode, split, impute and scale attempts for modelling."""

from pyspark.sql import DataFrame, SparkSession

from tenderflow.jobs import preparation
from tenderflow.jobs.ingest import load_for_job
from tenderflow.models.preprocessor import (
    SCALED_FEATURES,
    compute_imputation_statistics,
)
from tenderflow.operators.features import add_attempt_features
from tenderflow.operators.updates import new_attempts, winning_updates
from tenderflow.plans.features import FEATURE_VALUES_SQL
from tenderflow.plans.ingest import LOADED_ATTEMPTS_SQL
from tenderflow.plans.updates import LATEST_UPDATES_SQL
from tenderflow.schemas import ATTEMPT_COLUMNS
from tenderflow.session import materialize, new_scratch_dir
from tenderflow.sources.tables import ATTEMPTS, EXPORT_LINES, FEES, UPDATES


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the category vocabularies, then reload them to encode every attempt."""
    attempts = ATTEMPTS.read(spark, data_dir)
    model_dir = new_scratch_dir(spark, "vocabularies")
    preparation.fit_vocabularies(attempts, model_dir)
    return preparation.encode_attempts(attempts, model_dir).select(
        "row_id", "country_flags", "card_flags", "psp_label", "decoded_psp"
    )


ENCODED_CATEGORIES_SQL = """
WITH levels AS (
    SELECT list_sort(list_distinct(list(country))) AS countries,
           list_sort(list_distinct(list(card))) AS cards,
           list_sort(list_distinct(list(psp))) AS providers
    FROM payment_attempts
)
SELECT row_id,
       [(level IS NOT DISTINCT FROM country)::INT FOR level IN known.countries[2:]]
       AS country_flags,
       [(level IS NOT DISTINCT FROM card)::INT FOR level IN known.cards[2:]] AS card_flags,
       list_position(known.providers, psp) - 1 AS psp_label, psp AS decoded_psp
FROM (SELECT *, (SELECT levels FROM levels) AS known FROM payment_attempts)
"""


def split_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training, validation and test splits, and return each attempt's split."""
    attempts = ATTEMPTS.read(spark, data_dir)
    published = preparation.split_attempts(attempts, new_scratch_dir(spark, "splits"))
    return published.read("attempts").select("row_id", "split_name")


def scale_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the model features using statistics from the training split only."""
    attempts = ATTEMPTS.read(spark, data_dir)
    fees = FEES.read(spark, data_dir)
    return preparation.scale_features(attempts, fees, new_scratch_dir(spark, "scaler"))


def preprocessor_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact medians, means and standard deviations used for imputation and scaling."""
    attempts = ATTEMPTS.read(spark, data_dir)
    fees = FEES.read(spark, data_dir)
    features = add_attempt_features(attempts, fees).select(*SCALED_FEATURES)
    return compute_imputation_statistics(materialize(features, "features"))


IMPUTATION_STATISTICS_SQL = f"""
SELECT feature_name, count(*) - count(value) AS null_count, median_value,
       avg(coalesce(value, median_value)) AS mean_value,
       stddev_pop(coalesce(value, median_value)) AS std_value
FROM (SELECT *, coalesce(median(value) OVER (PARTITION BY feature_name), 0) AS median_value
      FROM ({FEATURE_VALUES_SQL})
      WHERE feature_name IN {SCALED_FEATURES})
GROUP BY feature_name, median_value
"""

# Imputes and scales the rows of ``feature_values`` using the ``statistics`` table.
IMPUTED_AND_SCALED_SQL = """
FROM (SELECT row_id, feature_name,
             (coalesce(value, median_value, 0) - coalesce(mean_value, 0))
             / coalesce(nullif(std_value, 0), 1) AS prepared
      FROM feature_values LEFT JOIN statistics USING (feature_name))
PIVOT (any_value(prepared) FOR feature_name IN (
    'amount', 'transaction_fee', 'retry_count', 'time_since_first_attempt',
    'is_retry', 'is_first_attempt', 'hour_of_day', 'day_of_week'))
"""


def fit_preprocessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the preprocessor on the CSV exports, and return the transformed rows."""
    model_dir = new_scratch_dir(spark, "preprocessor")
    attempts = load_for_job(EXPORT_LINES.read(spark, data_dir), model_dir)
    fees = FEES.read(spark, data_dir)
    published = preparation.fit_preprocessor(
        attempts, fees, model_dir, publish_rows=True
    )
    return published.read("prepared")


PREPARED_EXPORTS_SQL = f"""
WITH payment_attempts AS MATERIALIZED ({LOADED_ATTEMPTS_SQL}),
     statistics AS ({IMPUTATION_STATISTICS_SQL}),
     feature_values AS ({FEATURE_VALUES_SQL})
{IMPUTED_AND_SCALED_SQL}
"""


def apply_saved_preprocessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the preprocessor on historical attempts, reload it, and transform the new attempts."""
    history = ATTEMPTS.read(spark, data_dir)
    model_dir = new_scratch_dir(spark, "preprocessor")
    preparation.fit_preprocessor(history, FEES.read(spark, data_dir), model_dir)
    new_rows = new_attempts(history, winning_updates(UPDATES.read(spark, data_dir)))
    batch = materialize(new_rows.select(*ATTEMPT_COLUMNS), "new-attempts")
    return preparation.apply_preprocessor(batch, model_dir)


PREPARED_NEW_ATTEMPTS_SQL = f"""
WITH statistics AS ({IMPUTATION_STATISTICS_SQL}),
     batch AS (FROM ({LATEST_UPDATES_SQL}) ANTI JOIN payment_attempts USING (row_id)),
     feature_values AS (WITH payment_attempts AS (FROM batch) {FEATURE_VALUES_SQL})
{IMPUTED_AND_SCALED_SQL}
"""
