"""Commands that start a streaming query or resume it from the checkpoint in its output."""

from tenderflow.streaming import monitors, scoring
from tenderflow.streaming.ingest import ExportLoader, LiveAttempts


def stream_exports(spark, exports_inbox, interval, output):
    """Load CSV exports as they arrive."""
    return ExportLoader(spark, output).start(exports_inbox, interval)


def stream_updates(stored, updates_inbox, interval, output):
    """Upsert late and corrected attempts as they arrive."""
    return LiveAttempts(stored, output).start(updates_inbox, interval)


def stream_hourly_stats(spark, attempts_inbox, fees, interval, output):
    """Maintain hourly volume, success rate and fees per provider."""
    return monitors.HourlyProviderStats(spark, output).start(
        attempts_inbox, fees, interval
    )


def stream_retry_state(spark, attempts_inbox, interval, output):
    """Maintain the lookup table used to compute retry features for the next payment."""
    return monitors.RetryState(spark, output).start(attempts_inbox, interval)


def stream_failed_purchases(spark, attempts_inbox, interval, output):
    """Track purchases that were retried and are still unpaid."""
    return monitors.FailedPurchases(spark, output).start(attempts_inbox, interval)


def stream_request_quality(spark, requests_inbox, interval, output):
    """Maintain daily counts of accepted, rejected and duplicate requests."""
    return monitors.RequestQuality(spark, output).start(requests_inbox, interval)


def stream_model_accuracy(spark, suggestions_inbox, attempts_inbox, interval, output):
    """Track the daily accuracy of external routing models."""
    return monitors.ModelAccuracy(spark, output).start(
        suggestions_inbox, attempts_inbox, interval
    )


def stream_recommend(spark, requests_inbox, models, rules, interval, output):
    """Score requests as they arrive, using the random forest version that is current at startup."""
    return scoring.RequestScorer(spark, output).start(
        requests_inbox, models, interval, rules
    )


def stream_recommend_with_history(
    spark, requests_inbox, attempts_inbox, models, rules, interval, output
):
    """Score requests using their actual retry features, computed from a stream of attempts."""
    scorer = scoring.HistoryScorer(spark, output)
    return scorer.start(requests_inbox, attempts_inbox, models, interval, rules)


def stream_recommend_with_latest(
    spark, requests_inbox, models, rules, interval, output
):
    """Score requests, reloading the random forest whenever a new version is published."""
    return scoring.LatestModelScorer(spark, output).start(
        requests_inbox, models, interval, rules
    )


def stream_retrain(
    stored, updates_inbox, fees, forest, retrain_every, models, interval, output
):
    """Upsert incoming corrections and publish a retrained random forest once enough accumulate."""
    live_table = LiveAttempts(stored, output)
    return scoring.retrain_on_corrections(
        updates_inbox, live_table, fees, models, interval, forest, retrain_every
    )
