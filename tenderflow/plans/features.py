"""Queries that derive fee, time and retry features for attempts and requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderflow.jobs.preparation import quarantine_unpriced, sort_history
from tenderflow.operators import features, retries
from tenderflow.operators.features import MODEL_FEATURES
from tenderflow.operators.fees import add_transaction_fee
from tenderflow.operators.profiling import rank_by_correlation
from tenderflow.plans.ingest import ACCEPTED_REQUESTS_SQL
from tenderflow.schemas import PRICE_KEY
from tenderflow.session import materialize, new_scratch_dir
from tenderflow.sources.requests import prepare_requests
from tenderflow.sources.tables import ATTEMPTS, FEES, REQUESTS


def transaction_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each attempt's fee by provider and outcome, and quarantine attempts without one."""
    attempts = ATTEMPTS.read(spark, data_dir)
    fees = FEES.read(spark, data_dir)
    quarantine_unpriced(attempts, fees, new_scratch_dir(spark, "unpriced"))
    has_fee = F.col("transaction_fee").isNotNull().alias("priced")
    return add_transaction_fee(attempts, fees).select(
        "row_id", "psp", "success", "transaction_fee", has_fee
    )


PRICED_ATTEMPTS_SQL = """
SELECT a.*, CASE WHEN success = 1 THEN success_fee ELSE fail_fee END AS transaction_fee
FROM payment_attempts a LEFT JOIN provider_fees USING (psp)
"""

TRANSACTION_FEE_SQL = f"""
SELECT row_id, psp, success, transaction_fee, transaction_fee IS NOT NULL AS priced
FROM ({PRICED_ATTEMPTS_SQL})
"""


def sort_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the attempts sorted by country and timestamp, and return each one's sort position."""
    published = sort_history(
        ATTEMPTS.read(spark, data_dir), new_scratch_dir(spark, "sorted")
    )
    return published.read("attempts").select(
        "row_id", "country", "tmsp", "sort_position"
    )


SORT_POSITIONS_SQL = """
SELECT row_id, country, tmsp, row_number() OVER (ORDER BY country, tmsp, row_id) AS sort_position
FROM payment_attempts
"""


def retry_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag attempts that repeat the previous attempt's amount within one minute."""
    return retries.add_retry_flags(ATTEMPTS.read(spark, data_dir)).select(
        "row_id", "previous_row_id", "gap_seconds", "is_retry", "is_retry_in_country"
    )


RETRY_FLAGS_SQL = """
SELECT row_id, lag(row_id) OVER history AS previous_row_id,
       (epoch_us(tmsp) - epoch_us(lag(tmsp) OVER history)) / 1e6 AS gap_seconds,
       coalesce(amount = lag(amount) OVER history AND gap_seconds <= 60, false) AS is_retry,
       coalesce(is_retry AND country = lag(country) OVER history, false) AS is_retry_in_country
FROM payment_attempts WINDOW history AS (ORDER BY country, tmsp, row_id)
"""


def retry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retry count and time since the first attempt within each (country, amount) group."""
    return retries.add_retry_features(ATTEMPTS.read(spark, data_dir)).select(
        "row_id",
        "retry_count",
        retries.cap_retry_count(F.col("retry_count")).alias("retry_count_capped"),
        "is_first_attempt",
        "time_since_first_attempt",
    )


RETRY_HISTORY_SQL = """
SELECT row_id, retry_count,
       CASE WHEN retry_count > 10 THEN 10 ELSE retry_count END AS retry_count_capped,
       (retry_count IS NOT DISTINCT FROM 0)::INT AS is_first_attempt, time_since_first_attempt
FROM payment_attempts LEFT JOIN (
    SELECT row_id, row_number() OVER price - 1 AS retry_count,
           (epoch_us(tmsp) - epoch_us(min(tmsp) OVER price)) / 1e6 AS time_since_first_attempt
    FROM payment_attempts WHERE amount IS NOT NULL AND country IS NOT NULL
    WINDOW price AS (PARTITION BY amount, country ORDER BY tmsp, row_id)
) USING (row_id)
"""


def attempt_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and the 13 unscaled model features for each attempt."""
    attempts = ATTEMPTS.read(spark, data_dir)
    fees = FEES.read(spark, data_dir)
    quarantine_unpriced(attempts, fees, new_scratch_dir(spark, "unpriced"))
    return features.add_attempt_features(attempts, fees).select(
        "row_id", "psp", *MODEL_FEATURES
    )


ATTEMPT_FEATURES_SQL = f"""
SELECT row_id, psp, amount, secured_3d, transaction_fee,
       hour(tmsp)::INT AS hour_of_day, (isodow(tmsp) - 1)::INT AS day_of_week,
       retry_count, is_retry, is_first_attempt, time_since_first_attempt,
       (country IS NOT DISTINCT FROM 'Germany')::INT AS country_germany,
       (country IS NOT DISTINCT FROM 'Switzerland')::INT AS country_switzerland,
       (card IS NOT DISTINCT FROM 'Master')::INT AS card_master,
       (card IS NOT DISTINCT FROM 'Visa')::INT AS card_visa
FROM ({PRICED_ATTEMPTS_SQL})
JOIN ({RETRY_FLAGS_SQL}) USING (row_id) JOIN ({RETRY_HISTORY_SQL}) USING (row_id)
"""

FEATURE_VALUES_SQL = f"""
FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id, psp))::DOUBLE FROM ({ATTEMPT_FEATURES_SQL}))
UNPIVOT INCLUDE NULLS (value FOR feature_name IN (COLUMNS(* EXCLUDE (row_id))))
"""


def feature_success_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the model features by their correlation with success."""
    attempts = ATTEMPTS.read(spark, data_dir)
    fees = FEES.read(spark, data_dir)
    featurized = features.add_attempt_features(attempts, fees)
    return rank_by_correlation(featurized, MODEL_FEATURES, "success")


FEATURE_CORRELATIONS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY correlation DESC, feature_name)::INT AS feature_rank
FROM (SELECT feature_name, count(value + success) AS pair_count,
             nullif(corr(value, success), 'NaN') AS correlation
      FROM ({FEATURE_VALUES_SQL}) JOIN payment_attempts USING (row_id) GROUP BY feature_name)
"""


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 13 unscaled serving features for each accepted request."""
    requests = prepare_requests(REQUESTS.read(spark, data_dir))
    featurized = features.build_request_features(requests, FEES.read(spark, data_dir))
    return featurized.select("request_id", *MODEL_FEATURES)


REQUEST_FEATURES_SQL = f"""
SELECT request_id, COLUMNS(* EXCLUDE (request_id))::DOUBLE FROM (
    SELECT request_id, amount, secured_3d, coalesce(success_fee, 0) AS transaction_fee,
           hour(received_at) AS hour_of_day, isodow(received_at) - 1 AS day_of_week,
           0 AS retry_count, 0 AS is_retry, 1 AS is_first_attempt, 0 AS time_since_first_attempt,
           country = 'Germany' AS country_germany, country = 'Switzerland' AS country_switzerland,
           card = 'Master' AS card_master, card = 'Visa' AS card_visa
    FROM ({ACCEPTED_REQUESTS_SQL}) LEFT JOIN provider_fees ON psp = card)
"""


def request_retry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time retry features for each accepted request, as of its arrival."""
    requests = prepare_requests(REQUESTS.read(spark, data_dir))
    request_keys = materialize(
        requests.select("request_id", "received_at", *PRICE_KEY), "requests"
    )
    history = retries.to_price_history(ATTEMPTS.read(spark, data_dir))
    return retries.add_retry_features_as_of(request_keys, history).drop(
        "received_at", *PRICE_KEY
    )


REQUEST_RETRY_HISTORY_SQL = f"""
SELECT request_id, count(row_id) AS retry_count, (count(row_id) = 0)::INT AS is_first_attempt,
       coalesce(epoch_us(received_at) - epoch_us(min(tmsp)), 0) / 1e6 AS time_since_first_attempt,
       max((tmsp, row_id))[2] AS previous_row_id,
       coalesce(received_at <= max(tmsp) + INTERVAL 60 SECONDS, false) AS is_retry
FROM ({ACCEPTED_REQUESTS_SQL}) r LEFT JOIN payment_attempts a
  ON a.country = r.country AND a.amount = r.amount AND tmsp < received_at
GROUP BY request_id, received_at
"""


def request_feature_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between live requests and the historical training data."""
    attempts = ATTEMPTS.read(spark, data_dir)
    fees = FEES.read(spark, data_dir)
    history = features.filter_complete_features(
        features.add_attempt_features(attempts, fees)
    )
    requests = prepare_requests(REQUESTS.read(spark, data_dir))
    return features.compute_feature_drift(
        history, features.build_request_features(requests, fees)
    )


FEATURE_SHIFT_SQL = f"""
WITH history AS (
    SELECT feature_name, avg(value) AS history_mean, stddev_pop(value) AS history_std,
           min(value) AS low, max(value) AS high
    FROM (FROM ({FEATURE_VALUES_SQL}) QUALIFY count(value) OVER (PARTITION BY row_id) = 13)
    GROUP BY feature_name
), live AS (
    FROM ({REQUEST_FEATURES_SQL})
    UNPIVOT (value FOR feature_name IN (COLUMNS(* EXCLUDE (request_id))))
)
SELECT feature_name, history_mean, history_std, avg(value) AS request_mean,
       (avg(value) - history_mean) / if(history_std = 0, 1, history_std) AS scaled_shift,
       count(*) FILTER (value NOT BETWEEN low AND high) AS out_of_range
FROM unnest({list(MODEL_FEATURES)}) names(feature_name)
LEFT JOIN history USING (feature_name) LEFT JOIN live USING (feature_name)
GROUP BY feature_name, history_mean, history_std
"""
