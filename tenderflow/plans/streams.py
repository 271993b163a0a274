"""Queries that run streaming jobs to completion on a data directory and return their output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderflow.jobs.training import train_forest
from tenderflow.plans.evaluation import LABELED_SUGGESTIONS_SQL
from tenderflow.plans.features import PRICED_ATTEMPTS_SQL
from tenderflow.plans.ingest import VALIDATED_LINES_SQL, PARSED_REQUESTS_SQL
from tenderflow.plans.purchases import SESSIONIZED_ATTEMPTS_SQL
from tenderflow.plans.updates import MERGED_ATTEMPTS_SQL
from tenderflow.session import new_scratch_dir
from tenderflow.sources.tables import (
    ATTEMPTS,
    EXPORT_LINES,
    FEES,
    REQUESTS,
    SUGGESTIONS,
    UPDATES,
)
from tenderflow.streaming import monitors
from tenderflow.streaming.ingest import ExportLoader, LiveAttempts
from tenderflow.streaming.scoring import HistoryScorer, RequestScorer


def stream_load_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV exports as a stream and return load statistics per file."""
    loader = ExportLoader(spark, new_scratch_dir(spark, "export-loader"))
    loader.start(EXPORT_LINES.watch(spark, data_dir)).awaitTermination()
    return loader.load_record.read()


LOAD_RECORD_SQL = f"""
SELECT file_name, count(*) FILTER (NOT is_data) AS skipped_lines, count(good) AS good_lines,
       count(reason) AS bad_lines, count(*) FILTER (good[5] LIKE '1%') AS successes,
       min(good[2]::TIMESTAMP) AS first_tmsp, max(good[2]::TIMESTAMP) AS last_tmsp
FROM (SELECT *, CASE WHEN reason IS NULL THEN f END AS good FROM ({VALIDATED_LINES_SQL}))
GROUP BY file_name
"""


def stream_merge_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the update stream into the attempts table and return the upserted rows."""
    table = LiveAttempts(
        ATTEMPTS.read(spark, data_dir), new_scratch_dir(spark, "live-attempts")
    )
    table.start(UPDATES.watch(spark, data_dir)).awaitTermination()
    upserted = table.read().filter(F.col("update_id").isNotNull()).drop("received_at")
    return upserted.withColumn("is_new", F.col("merge_action") == "inserted").drop(
        "merge_action"
    )


UPDATED_ATTEMPTS_SQL = f"""
SELECT * EXCLUDE (merge_action), merge_action = 'inserted' AS is_new
FROM ({MERGED_ATTEMPTS_SQL}) WHERE update_id IS NOT NULL
"""


def stream_hourly_provider_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate each provider's hourly volume, success rate and fees."""
    monitor = monitors.HourlyProviderStats(
        spark, new_scratch_dir(spark, "hourly-stats")
    )
    monitor.start(
        ATTEMPTS.watch(spark, data_dir), FEES.read(spark, data_dir)
    ).awaitTermination()
    return monitor.read()


HOURLY_PROVIDER_STATS_SQL = f"""
SELECT date_trunc('hour', tmsp) AS hour_start, psp, count(*) AS attempts,
       count(success) AS outcomes, avg(success) AS success_rate, sum(transaction_fee) AS total_fee
FROM ({PRICED_ATTEMPTS_SQL}) WHERE tmsp IS NOT NULL AND psp IS NOT NULL GROUP BY ALL
"""


def stream_retry_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the state per country and amount needed for the next attempt's retry features."""
    monitor = monitors.RetryState(spark, new_scratch_dir(spark, "retry-state"))
    monitor.start(ATTEMPTS.watch(spark, data_dir)).awaitTermination()
    return monitor.read()


RETRY_STATE_SQL = """
SELECT country, amount, count(*) AS next_retry_count, min(tmsp) AS first_tmsp,
       last(row_id ORDER BY tmsp, row_id) FILTER (tmsp IS NOT NULL) AS last_row_id,
       max(tmsp) AS last_tmsp,
       last(success ORDER BY tmsp, row_id) FILTER (tmsp IS NOT NULL) AS last_success
FROM payment_attempts WHERE country IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
"""


def stream_failed_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track purchases that were retried and have no successful attempt yet."""
    monitor = monitors.FailedPurchases(
        spark, new_scratch_dir(spark, "failed-purchases")
    )
    monitor.start(ATTEMPTS.watch(spark, data_dir)).awaitTermination()
    return monitor.read()


FAILED_PURCHASES_SQL = f"""
SELECT country, amount, min(tmsp) AS started_at, max(tmsp) AS ended_at, count(*) AS attempts
FROM ({SESSIONIZED_ATTEMPTS_SQL}) GROUP BY first_row_id, country, amount
HAVING attempts > 1 AND count(*) FILTER (success = 1) = 0
"""


def stream_request_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted, rejected and redelivered requests per day."""
    monitor = monitors.RequestQuality(spark, new_scratch_dir(spark, "request-quality"))
    monitor.start(REQUESTS.watch(spark, data_dir)).awaitTermination()
    return monitor.read()


REQUEST_QUALITY_SQL = f"""
SELECT *, requests / sum(requests) OVER (PARTITION BY request_date) AS day_share
FROM (SELECT d.received_at::DATE AS request_date, status,
             count(DISTINCT request_id) AS requests, count(*) AS deliveries
      FROM scoring_requests d JOIN ({PARSED_REQUESTS_SQL}) USING (request_id) GROUP BY ALL)
"""


def stream_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each external model's daily accuracy from the suggestion and attempt streams."""
    monitor = monitors.ModelAccuracy(spark, new_scratch_dir(spark, "model-accuracy"))
    suggestions = SUGGESTIONS.watch(spark, data_dir)
    attempts = ATTEMPTS.watch(spark, data_dir)
    monitor.start(suggestions, attempts).awaitTermination()
    return monitor.read()


DAILY_MODEL_ACCURACY_SQL = f"""
SELECT model_name, logged_at::DATE AS log_date, count(*) AS suggestions, sum(hit)::BIGINT AS hits,
       avg(hit) AS accuracy, avg(success) FILTER (hit = 1) AS hit_success_rate
FROM ({LABELED_SUGGESTIONS_SQL}) GROUP BY ALL
"""


def recommend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the random forest, then score the request stream with the saved model."""
    model_dir = new_scratch_dir(spark, "models")
    train_forest(ATTEMPTS.read(spark, data_dir), FEES.read(spark, data_dir), model_dir)
    scorer = RequestScorer(spark, new_scratch_dir(spark, "scorer"))
    scorer.start(REQUESTS.watch(spark, data_dir), model_dir).awaitTermination()
    return scorer.answers()


def stream_recommend_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request stream with live retry features from the attempt stream."""
    model_dir = new_scratch_dir(spark, "models")
    train_forest(ATTEMPTS.read(spark, data_dir), FEES.read(spark, data_dir), model_dir)
    scorer = HistoryScorer(spark, new_scratch_dir(spark, "scorer"))
    requests = REQUESTS.watch(spark, data_dir)
    attempts = ATTEMPTS.watch(spark, data_dir)
    scorer.start(requests, attempts, model_dir).awaitTermination()
    return scorer.answers.read()
