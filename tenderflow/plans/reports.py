"""Reporting queries for volumes, success rates and fees."""

from pyspark.sql import DataFrame, SparkSession

from tenderflow.jobs.ingest import load_for_job
from tenderflow.jobs.report import write_report
from tenderflow.operators import success_rates
from tenderflow.operators.fees import compute_overall_metrics, build_monthly_statement
from tenderflow.operators.retries import compute_success_by_retry_count
from tenderflow.plans.features import PRICED_ATTEMPTS_SQL, RETRY_HISTORY_SQL
from tenderflow.plans.ingest import LOADED_ATTEMPTS_SQL
from tenderflow.plans.profiles import CORRELATION_MATRIX_SQL
from tenderflow.session import new_scratch_dir
from tenderflow.sources.tables import ATTEMPTS, EXPORT_LINES, FEES


def overall_success_and_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall success percentage and mean fee per attempt."""
    return compute_overall_metrics(
        ATTEMPTS.read(spark, data_dir), FEES.read(spark, data_dir)
    )


OVERALL_METRICS_SQL = f"""
SELECT count(*) AS attempts, count(success) AS outcomes, 100 * avg(success) AS success_percent,
       count(transaction_fee) AS priced_attempts, coalesce(sum(transaction_fee), 0) AS total_fee,
       avg(transaction_fee) AS mean_fee
FROM ({PRICED_ATTEMPTS_SQL})
"""


def success_rate_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries, providers, cards and 3-D Secure settings by success rate and by volume."""
    return success_rates.rank_dimension_values(ATTEMPTS.read(spark, data_dir))


RANKED_DIMENSIONS_SQL = """
SELECT *,
       row_number() OVER (PARTITION BY dimension ORDER BY success_rate DESC, item)::INT
       AS rate_rank,
       row_number() OVER (PARTITION BY dimension ORDER BY attempts DESC, item)::INT AS volume_rank
FROM (SELECT dimension, item, count(*) AS attempts, count(success) AS outcomes,
             avg(success) AS success_rate
      FROM (SELECT success, unnest(['country', 'psp', 'card', 'secured_3d']) AS dimension,
                   unnest([country, psp, card, secured_3d::VARCHAR]) AS item
            FROM payment_attempts)
      WHERE item IS NOT NULL GROUP BY ALL)
"""


def retry_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate success rate and volume by retry count, overall and per provider."""
    return compute_success_by_retry_count(ATTEMPTS.read(spark, data_dir))


RETRY_SUCCESS_RATES_SQL = f"""
SELECT if(grouping(psp) = 1, 'overall', 'provider') AS breakdown, psp,
       retry_count_capped AS retry_count, count(success) AS retry_frequency,
       avg(success) AS success_rate
FROM payment_attempts JOIN ({RETRY_HISTORY_SQL}) USING (row_id)
WHERE retry_count_capped IS NOT NULL
GROUP BY retry_count_capped, ROLLUP (psp) HAVING grouping(psp) = 1 OR psp IS NOT NULL
"""


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full report from the CSV exports and return its key metrics."""
    output_dir = new_scratch_dir(spark, "report")
    attempts = load_for_job(EXPORT_LINES.read(spark, data_dir), output_dir)
    return write_report(attempts, output_dir).read("figures")


REPORT_FIGURES_SQL = f"""
WITH payment_attempts AS MATERIALIZED ({LOADED_ATTEMPTS_SQL}),
     ranked AS ({RANKED_DIMENSIONS_SQL}),
     retries AS ({RETRY_SUCCESS_RATES_SQL})
SELECT 'overall' AS section, 'all' AS item, NULL::BIGINT AS retry_count,
       100 * avg(success) AS figure FROM payment_attempts
UNION ALL SELECT 'count_' || dimension, item, NULL, attempts FROM ranked
          WHERE dimension IN ('country', 'psp')
UNION ALL SELECT 'rate_' || dimension, item, NULL, success_rate FROM ranked
UNION ALL SELECT 'success_correlation', column_b, NULL, correlation FROM ({CORRELATION_MATRIX_SQL})
          WHERE column_a = 'success'
UNION ALL SELECT 'retry_rate', 'all', retry_count, success_rate FROM retries WHERE psp IS NULL
UNION ALL SELECT 'psp_retry_rate', psp, retry_count, success_rate FROM retries WHERE psp IS NOT NULL
UNION ALL SELECT 'psp_retry_frequency', psp, retry_count, retry_frequency FROM retries
          WHERE psp IS NOT NULL
"""


def monthly_provider_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate attempts, paid amounts and fees by month and provider."""
    return build_monthly_statement(
        ATTEMPTS.read(spark, data_dir), FEES.read(spark, data_dir)
    )


MONTHLY_STATEMENT_SQL = f"""
SELECT date_trunc('month', tmsp)::DATE AS month_start, psp, count(*) AS attempts,
       count(*) FILTER (success = 1) AS successes,
       coalesce(sum(amount) FILTER (success = 1), 0) AS paid_amount, avg(success) AS success_rate,
       sum(if(success = 1, transaction_fee, 0)) AS success_fees,
       sum(if(success = 1, 0, transaction_fee)) AS fail_fees,
       sum(transaction_fee) / nullif(sum(success), 0) AS fee_per_success
FROM ({PRICED_ATTEMPTS_SQL}) WHERE tmsp IS NOT NULL AND transaction_fee IS NOT NULL GROUP BY ALL
"""


def success_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of volume and success rate over country, provider, card and 3-D Secure."""
    return success_rates.cube(ATTEMPTS.read(spark, data_dir))


SUCCESS_RATE_CUBE_SQL = """
SELECT coalesce(nullif(concat_ws(',',
           if(grouping(country) = 0, 'country', NULL), if(grouping(psp) = 0, 'psp', NULL),
           if(grouping(card) = 0, 'card', NULL), if(grouping(secured_3d) = 0, 'secured_3d', NULL)
       ), ''), 'all') AS grouped_by,
       country, psp, card, secured_3d,
       count(*) AS attempts, count(success) AS outcomes, avg(success) AS success_rate
FROM payment_attempts GROUP BY CUBE (country, psp, card, secured_3d)
HAVING (grouping(country) = 1 OR country IS NOT NULL) AND (grouping(psp) = 1 OR psp IS NOT NULL)
   AND (grouping(card) = 1 OR card IS NOT NULL)
   AND (grouping(secured_3d) = 1 OR secured_3d IS NOT NULL) AND count(*) > 0
"""


def success_by_weekday_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume and success rate by provider, day of week and hour."""
    return success_rates.aggregate_by_hour_of_week(
        ATTEMPTS.read(spark, data_dir), FEES.read(spark, data_dir)
    )


HOURS_OF_WEEK_SQL = """
SELECT cells.psp, (cell // 24)::INT AS day_of_week, (cell % 24)::INT AS hour_of_day,
       count(row_id) AS attempts, count(success) AS outcomes, avg(success) AS success_rate
FROM (SELECT psp, unnest(range(168)) AS cell FROM provider_fees) cells
LEFT JOIN payment_attempts a ON a.psp = cells.psp AND cell = (isodow(tmsp) - 1) * 24 + hour(tmsp)
GROUP BY ALL
"""


def success_by_amount_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each provider's success rate by payment amount decile."""
    return success_rates.aggregate_by_amount_band(ATTEMPTS.read(spark, data_dir))


AMOUNT_BANDS_SQL = """
WITH cuts AS (
    SELECT unnest([sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)]) AS cut
    FROM (SELECT list_sort(list(amount)) AS sorted FROM payment_attempts WHERE amount IS NOT NULL)
)
SELECT amount_band, psp, count(*) AS attempts, min(amount) AS min_amount, max(amount) AS max_amount,
       avg(success) AS success_rate
FROM (SELECT *, (SELECT 1 + count(*) FROM cuts WHERE cut < amount)::INT AS amount_band
      FROM payment_attempts WHERE amount IS NOT NULL AND psp IS NOT NULL)
GROUP BY ALL
"""


def daily_provider_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each provider's daily success rate with the prior 7 days and flag sharp drops."""
    return success_rates.compute_daily_trend(ATTEMPTS.read(spark, data_dir))


DAILY_TREND_SQL = """
WITH days AS (
    SELECT psp, tmsp::DATE AS attempt_date, count(*) AS outcomes, sum(success) AS successes
    FROM payment_attempts WHERE tmsp IS NOT NULL AND psp IS NOT NULL AND success IS NOT NULL
    GROUP BY ALL
)
SELECT *, outcomes >= 10 AND prior_outcomes >= 10 AND success_rate < prior_success_rate / 2
          AS collapsed
FROM (SELECT d.psp, d.attempt_date, d.outcomes, d.successes / d.outcomes AS success_rate,
             coalesce(sum(p.outcomes), 0)::BIGINT AS prior_outcomes,
             sum(p.successes) / sum(p.outcomes) AS prior_success_rate
      FROM days d LEFT JOIN days p
        ON p.psp = d.psp AND d.attempt_date - p.attempt_date BETWEEN 1 AND 7
      GROUP BY ALL)
"""
