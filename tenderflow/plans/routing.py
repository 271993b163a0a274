"""Routing queries that select providers by success rate and fees."""

from pyspark.sql import DataFrame, SparkSession

from tenderflow.jobs import scoring, training
from tenderflow.models.success import (
    compute_calibration,
    build_success_examples,
    with_success_probability,
)
from tenderflow.operators import routing
from tenderflow.operators.splits import filter_holdout_rows
from tenderflow.plans.features import PRICED_ATTEMPTS_SQL
from tenderflow.plans.ingest import ACCEPTED_REQUESTS_SQL
from tenderflow.session import new_scratch_dir
from tenderflow.sources.tables import ATTEMPTS, FEES, REQUESTS

SEGMENTED_ATTEMPTS_SQL = f"""
FROM ({PRICED_ATTEMPTS_SQL})
WHERE transaction_fee IS NOT NULL AND success IS NOT NULL
  AND country IS NOT NULL AND card IS NOT NULL AND secured_3d IS NOT NULL
"""


def best_provider_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the routing table, which ranks providers within each segment."""
    attempts = ATTEMPTS.read(spark, data_dir)
    fees = FEES.read(spark, data_dir)
    output = scoring.build_routing_table(
        attempts, fees, new_scratch_dir(spark, "routing")
    )
    return output.read("routing_table")


ROUTING_TABLE_SQL = f"""
SELECT *, round(success_rate - 0.1 * mean_fee, 9) AS score,
       row_number() OVER (PARTITION BY country, card, secured_3d ORDER BY score DESC, psp)::INT
       AS provider_rank
FROM (SELECT country, card, secured_3d, psp, count(*) AS outcomes, avg(success) AS success_rate,
             avg(transaction_fee) AS mean_fee
      FROM ({SEGMENTED_ATTEMPTS_SQL}) GROUP BY ALL HAVING outcomes >= 30)
"""


def providers_like_for_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each provider's success rate with the rate expected for its segment mix."""
    return routing.compute_mix_adjusted_rates(
        ATTEMPTS.read(spark, data_dir), FEES.read(spark, data_dir)
    )


MIX_ADJUSTED_RATES_SQL = f"""
SELECT psp, count(*) AS outcomes, avg(success) AS success_rate, avg(usual) AS expected_rate,
       sqrt(sum(usual * (1 - usual))) / count(*) AS standard_error,
       avg(success - usual) AS advantage
FROM (SELECT *, avg(success) OVER (PARTITION BY country, card, secured_3d) AS usual
      FROM ({SEGMENTED_ATTEMPTS_SQL}))
GROUP BY psp
"""


def fee_weight_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the expected success rate and mean fee at each fee weight with the actual routing."""
    attempts = ATTEMPTS.read(spark, data_dir)
    fees = FEES.read(spark, data_dir)
    return routing.compute_fee_weight_tradeoff(routing.routing_table(attempts, fees))


FEE_WEIGHT_TRADEOFF_SQL = f"""
WITH routes AS ({ROUTING_TABLE_SQL}), chosen AS (
    SELECT *, sum(outcomes) OVER (PARTITION BY fee_weight, country, card, secured_3d) AS volume
    FROM (SELECT *, unnest([0, 0.025, 0.05, 0.1, 0.2, 0.5]::DOUBLE[]) AS fee_weight FROM routes)
    QUALIFY row_number() OVER (
        PARTITION BY fee_weight, country, card, secured_3d
        ORDER BY round(success_rate - fee_weight * mean_fee, 9) DESC, psp) = 1
)
SELECT fee_weight, sum(volume)::BIGINT AS attempts,
       weighted_avg(success_rate, volume) AS expected_success_rate,
       weighted_avg(mean_fee, volume) AS expected_mean_fee,
       (SELECT weighted_avg(success_rate, outcomes) FROM routes) AS actual_success_rate,
       (SELECT weighted_avg(mean_fee, outcomes) FROM routes) AS actual_mean_fee
FROM chosen GROUP BY fee_weight
"""


def route_requests_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a provider for each request from the routing table, without a trained model."""
    attempts = ATTEMPTS.read(spark, data_dir)
    fees = FEES.read(spark, data_dir)
    table_dir = new_scratch_dir(spark, "routing")
    output_dir = new_scratch_dir(spark, "answers")
    scoring.build_routing_table(attempts, fees, table_dir)
    output = scoring.route_by_segment(
        REQUESTS.read(spark, data_dir), table_dir, output_dir
    )
    return output.read("recommendations")


SEGMENT_ROUTES_SQL = f"""
WITH overall AS (
    SELECT psp, round(avg(success) - 0.1 * avg(transaction_fee), 9) AS score
    FROM ({PRICED_ATTEMPTS_SQL}) WHERE transaction_fee IS NOT NULL AND success IS NOT NULL
    GROUP BY psp ORDER BY score DESC, psp LIMIT 1
)
SELECT request_id, coalesce(best.psp, (SELECT psp FROM overall)) AS recommended_psp,
       coalesce(best.score, (SELECT score FROM overall)) AS score,
       if(best.psp IS NULL, 'overall', 'segment') AS basis
FROM ({ACCEPTED_REQUESTS_SQL})
LEFT JOIN (FROM ({ROUTING_TABLE_SQL}) WHERE provider_rank = 1) best
USING (country, card, secured_3d)
"""


def backtest_segment_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest segment routing by month, building each routing table from earlier attempts only."""
    return routing.backtest_routing(
        ATTEMPTS.read(spark, data_dir), FEES.read(spark, data_dir)
    )


ROUTING_BACKTEST_SQL = f"""
WITH dated AS (
    SELECT *, date_trunc('month', tmsp)::DATE AS month_start
    FROM ({SEGMENTED_ATTEMPTS_SQL}) WHERE tmsp IS NOT NULL
), best AS (
    SELECT m.month_start, country, card, secured_3d, psp, true AS is_best
    FROM (SELECT DISTINCT month_start FROM dated) m JOIN dated ON dated.tmsp < m.month_start
    GROUP BY m.month_start, country, card, secured_3d, psp HAVING count(*) >= 30
    QUALIFY row_number() OVER (
        PARTITION BY m.month_start, country, card, secured_3d
        ORDER BY round(avg(success) - 0.1 * avg(transaction_fee), 9) DESC, psp) = 1
)
SELECT month_start, count(*) AS attempts, avg(success) AS success_rate,
       avg(transaction_fee) AS mean_fee, count(is_best) AS matched_attempts,
       avg(success) FILTER (is_best) AS matched_success_rate,
       avg(transaction_fee) FILTER (is_best) AS matched_mean_fee
FROM dated LEFT JOIN best USING (month_start, country, card, secured_3d, psp) GROUP BY month_start
"""


def _score_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    attempts = ATTEMPTS.read(spark, data_dir)
    fees = FEES.read(spark, data_dir)
    model_dir = new_scratch_dir(spark, "success-model")
    training.train_success_model(attempts, fees, model_dir)
    model = scoring.load_success_model(spark, model_dir)
    return with_success_probability(build_success_examples(attempts, fees), model)


def train_success_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the model of success probability per provider, then score every example."""
    scored = _score_examples(spark, data_dir)
    return scored.select(
        "row_id", "psp", "success", "split_name", "success_probability"
    )


def success_model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the calibration of the success probabilities used for routing on the holdout set."""
    return compute_calibration(filter_holdout_rows(_score_examples(spark, data_dir)))


def route_requests_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a provider for each request by predicted success probability and expected fee."""
    attempts = ATTEMPTS.read(spark, data_dir)
    fees = FEES.read(spark, data_dir)
    model_dir = new_scratch_dir(spark, "success-model")
    output_dir = new_scratch_dir(spark, "answers")
    training.train_success_model(attempts, fees, model_dir)
    output = scoring.route_by_model(
        REQUESTS.read(spark, data_dir), fees, model_dir, output_dir
    )
    return output.read("recommendations")
