"""Commands that run a batch job and publish a new version of its output."""

import json

from pyspark.sql import functions as F

from tenderflow.jobs import (
    end_to_end,
    ingest,
    maintenance,
    preparation,
    scoring,
    training,
)
from tenderflow.jobs.report import write_model_report, write_report
from tenderflow.models.serving import Recommender
from tenderflow.operators import history
from tenderflow.sources.requests import RESPONSE_FIELD, validate_requests
from tenderflow.sources.versions import get_current_version, publish
from tenderflow.streaming.ingest import LiveAttempts


def convert_workbooks(workbooks, output):
    """Convert a directory of workbook exports to CSV and list the unreadable files."""
    return ingest.convert_workbooks(workbooks, output)


def load_exports(spark, exports, time_formats, output):
    """Load overlapping CSV exports into one validated table and quarantine invalid lines."""
    return ingest.load_export_files(spark, exports, output, time_formats)


def load_requests(requests, output):
    """Parse raw requests into a typed table and quarantine the rejected ones."""
    return ingest.load_requests(requests, output)


def merge_updates(stored, updates, output):
    """Upsert late and corrected attempts. The output may be the input attempts directory."""
    return maintenance.merge_updates(stored, updates, output)


def snapshot_attempts(stored, source, output):
    """Write the attempts as they stand after all that stream-updates has received."""
    return publish(output, attempts=LiveAttempts(stored, source).read())


def refresh_retry_features(spark, stored, updates, output):
    """Incrementally refresh the stored retry features and count the affected attempts."""
    changes = maintenance.RetryFeatureTable(spark, output).refresh(stored, updates)
    changes.groupBy("change_kind").count().show()


def keep_versions(attempts, updates, output):
    """Write every version of each attempt with its validity period (SCD Type 2)."""
    return maintenance.keep_versions(attempts, updates, output)


def attempts_as_of(spark, source, as_of, output):
    """Write the attempts as they stood at a given time, from the output of keep-versions."""
    versions = get_current_version(spark, source).read("attempt_versions")
    return publish(output, attempts=history.attempts_as_of(versions, as_of))


def sort_history(attempts, output):
    """Write the attempts sorted by country and time, each with its position in that order."""
    return preparation.sort_history(attempts, output)


def split_attempts(attempts, output):
    """Write reproducible training, validation and test splits."""
    return preparation.split_attempts(attempts, output)


def report(attempts, output):
    """Write report tables on volumes, success rates, correlations, amounts and retries."""
    return write_report(attempts, output)


def fit_preprocessor(attempts, fees, output):
    """Fit and save the imputation and scaling preprocessor, and write the preprocessed attempts."""
    return preparation.fit_preprocessor(attempts, fees, output, publish_rows=True)


def apply_preprocessor(attempts, models, output):
    """Transform new attempts with a saved preprocessor."""
    return publish(output, prepared=preparation.apply_preprocessor(attempts, models))


def encode_categories(attempts, models, output):
    """Save the country, card and provider vocabularies, and write the encoded attempts."""
    preparation.fit_vocabularies(attempts, models)
    return publish(output, encoded=preparation.encode_attempts(attempts, models))


def scale_features(attempts, fees, models, output):
    """Save a scaler fitted on the training split, and write the standardised model features."""
    return publish(output, scaled=preparation.scale_features(attempts, fees, models))


def train(attempts, fees, features, forest, output):
    """Train, evaluate and save the logistic regression baseline and the serving random forest."""
    return training.train_provider_models(attempts, fees, output, features, forest)


def train_forest(attempts, fees, features, forest, learn_categories, output):
    """Train and save only the random forest used for serving."""
    return training.train_forest(
        attempts,
        fees,
        output,
        features,
        forest,
        predict_held_out=True,
        learn_categories=learn_categories,
    )


def evaluate_models(attempts, fees, features, forest, output):
    """Evaluate the baseline and the random forest on held-out attempts without saving either."""
    return training.evaluate_provider_models(attempts, fees, output, features, forest)


def train_baseline(attempts, fees, output):
    """Train and save only the logistic regression baseline, using the full history."""
    return training.train_baseline(attempts, fees, output)


def cross_validate(attempts, fees, features, forest, output):
    """Run stratified 5-fold cross-validation of the random forest without saving a model."""
    return training.cross_validate_forest(attempts, fees, output, features, forest)


def tune_forest(attempts, fees, features, forest, depths, output):
    """Tune the random forest's maximum depth on the validation split and save the best model."""
    return training.tune_forest(attempts, fees, output, features, forest, depths)


def train_success_model(attempts, fees, output):
    """Train and save a model that predicts payment success probability for each provider."""
    return training.train_success_model(attempts, fees, output)


def build_routing_table(attempts, fees, fee_weight, output):
    """Rank the providers in each segment by success rate minus weighted fee."""
    return scoring.build_routing_table(attempts, fees, output, fee_weight)


def score_attempts(attempts, models, output):
    """Predict the provider and class probabilities for stored attempts with the saved baseline."""
    return publish(output, scores=scoring.score_attempts(attempts, models))


def recommend(requests, models, rules, output):
    """Recommend a provider for each request using the saved random forest."""
    return scoring.recommend(requests, models, output, rules)


def recommend_one(spark, body, models, rules):
    """Score one request at the current time and print the result, to test a saved random forest."""
    request = spark.range(1, numPartitions=1).select(
        F.col("id").alias("request_id"),
        F.localtimestamp().alias("received_at"),
        F.lit(body).alias("request_body"),
    )
    validated = validate_requests(request)
    if (status := validated.first().status) != "accepted":
        raise SystemExit(f"The request is rejected: {status}")
    recommender = Recommender.load(get_current_version(spark, models), rules)
    print(
        json.dumps(
            {RESPONSE_FIELD: recommender.recommend(validated).first().recommended_psp}
        )
    )


def route_by_segment(requests, models, output):
    """Route requests using the saved routing table."""
    return scoring.route_by_segment(requests, models, output)


def route_by_model(requests, fees, models, fee_weight, output):
    """Route requests by the saved model's success probability minus the weighted expected fee."""
    return scoring.route_by_model(requests, fees, models, output, fee_weight)


def evaluate_suggestions(suggestions, attempts, fees, output):
    """Evaluate the logged suggestions of external routing models."""
    return write_model_report(suggestions, attempts, fees, output)


def run_all(workbooks, fees, requests, forest, output):
    """Convert, preprocess, train and score. A rerun executes only missing or stale stages."""
    end_to_end.run_all(workbooks, fees, requests, output, forest).groupBy(
        "status"
    ).count().show()
