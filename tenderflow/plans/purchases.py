"""Purchase-level queries that sessionize payment attempts and their retries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderflow.operators import purchases
from tenderflow.plans.ingest import ACCEPTED_REQUESTS_SQL
from tenderflow.session import materialize
from tenderflow.sources.requests import prepare_requests
from tenderflow.sources.tables import ATTEMPTS, FEES, REQUESTS

SESSIONIZED_ATTEMPTS_SQL = """
SELECT *, last(CASE WHEN opens THEN row_id END IGNORE NULLS) OVER price AS first_row_id
FROM (SELECT *, coalesce(tmsp > lag(tmsp) OVER price + INTERVAL 60 SECONDS, true) AS opens
      FROM payment_attempts WHERE tmsp IS NOT NULL AND country IS NOT NULL AND amount IS NOT NULL
      WINDOW price AS (PARTITION BY country, amount ORDER BY tmsp, row_id))
WINDOW price AS (PARTITION BY country, amount ORDER BY tmsp, row_id)
"""


def purchase_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize attempts into purchases, each with its outcome and total fee."""
    attempts = ATTEMPTS.read(spark, data_dir)
    fees = FEES.read(spark, data_dir)
    return purchases.sessionize_purchases(attempts, fees).select(
        "first_row_id",
        "country",
        "amount",
        "started_at",
        "ended_at",
        "attempts",
        F.col("paid_on_attempt").isNotNull().alias("succeeded"),
        "first_psp",
        "last_psp",
        "total_fee",
    )


PURCHASES_SQL = f"""
SELECT first_row_id, country, amount, min(tmsp) AS started_at, max(tmsp) AS ended_at,
       count(*) AS attempts, coalesce(bool_or(success = 1), false) AS succeeded,
       first(psp ORDER BY tmsp, row_id) AS first_psp, last(psp ORDER BY tmsp, row_id) AS last_psp,
       coalesce(sum(if(success = 1, success_fee, fail_fee)), 0) AS total_fee
FROM ({SESSIONIZED_ATTEMPTS_SQL}) LEFT JOIN provider_fees USING (psp) GROUP BY ALL
"""


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the purchases that are paid, retried or abandoned at each attempt."""
    return purchases.build_retry_funnel(
        purchases.sessionize_purchases(ATTEMPTS.read(spark, data_dir))
    )


PURCHASE_FUNNEL_SQL = f"""
WITH steps AS (
    SELECT least(row_number() OVER purchase - 1, 10)::INT AS retry_no,
           success IS NOT DISTINCT FROM 1 AS is_paid, lead(row_id) OVER purchase AS next_row_id
    FROM ({SESSIONIZED_ATTEMPTS_SQL})
    WINDOW purchase AS (PARTITION BY first_row_id ORDER BY tmsp, row_id)
    QUALIFY sum(is_paid::INT) OVER purchase = is_paid::INT
)
SELECT *, sum(paid) OVER (ORDER BY retry_no) / first(attempts) OVER (ORDER BY retry_no)
          AS cumulative_paid_share
FROM (SELECT retry_no, count(*) AS attempts, count(*) FILTER (is_paid) AS paid,
             count(next_row_id) FILTER (NOT is_paid) AS retried,
             count(*) FILTER (NOT is_paid AND next_row_id IS NULL) AS given_up
      FROM steps GROUP BY retry_no)
"""


def provider_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retry success rate for each pair of failed provider and retry provider."""
    return purchases.summarize_provider_switches(ATTEMPTS.read(spark, data_dir))


PROVIDER_SWITCHES_SQL = f"""
SELECT from_psp, to_psp, count(*) AS retries, avg(success) AS success_rate,
       avg(gap_seconds) AS mean_gap_seconds
FROM (SELECT lag(psp) OVER purchase AS from_psp, psp AS to_psp, success,
             (epoch_us(tmsp) - epoch_us(lag(tmsp) OVER purchase)) / 1e6 AS gap_seconds
      FROM ({SESSIONIZED_ATTEMPTS_SQL})
      WINDOW purchase AS (PARTITION BY first_row_id ORDER BY tmsp, row_id)
      QUALIFY lag(success) OVER purchase = 0)
WHERE from_psp IS NOT NULL AND to_psp IS NOT NULL GROUP BY ALL
"""


def suspected_double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that appear to have been charged twice within 60 seconds."""
    return purchases.find_double_charges(ATTEMPTS.read(spark, data_dir))


DOUBLE_CHARGES_SQL = """
SELECT row_id, lag(row_id) OVER charges AS earlier_row_id, amount,
       (epoch_us(tmsp) - epoch_us(lag(tmsp) OVER charges)) / 1e6 AS gap_seconds,
       coalesce(psp = lag(psp) OVER charges, false) AS same_provider
FROM payment_attempts
WHERE success = 1 AND tmsp IS NOT NULL AND country IS NOT NULL AND amount IS NOT NULL
  AND card IS NOT NULL
WINDOW charges AS (PARTITION BY country, amount, card ORDER BY tmsp, row_id)
QUALIFY gap_seconds <= 60
"""


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each accepted request to the first matching attempt in the next 60 seconds, if any."""
    requests = materialize(prepare_requests(REQUESTS.read(spark, data_dir)), "requests")
    return purchases.match_requests_to_attempts(
        requests, ATTEMPTS.read(spark, data_dir)
    )


MATCHED_ATTEMPTS_SQL = f"""
SELECT request_id, row_id, (epoch_us(tmsp) - epoch_us(received_at)) / 1e6 AS wait_seconds,
       psp, success
FROM ({ACCEPTED_REQUESTS_SQL}) r LEFT JOIN payment_attempts a
  ON a.country = r.country AND a.amount = r.amount
 AND tmsp BETWEEN received_at AND received_at + INTERVAL 60 SECONDS
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY tmsp, row_id) = 1
"""
