"""Queries that train, inspect and apply the provider classifiers."""

from pyspark.sql import DataFrame, SparkSession

from tenderflow.jobs import scoring, training
from tenderflow.jobs.end_to_end import run_all
from tenderflow.jobs.ingest import load_for_job
from tenderflow.operators.features import FEATURES_WITHOUT_FEE
from tenderflow.session import new_scratch_dir
from tenderflow.sources.tables import ATTEMPTS, EXPORT_LINES, FEES, REQUESTS, WORKBOOKS


def train_provider_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save both classifiers on the CSV exports; return their predictions."""
    model_dir = new_scratch_dir(spark, "models")
    attempts = load_for_job(EXPORT_LINES.read(spark, data_dir), model_dir)
    published = training.train_provider_models(
        attempts, FEES.read(spark, data_dir), model_dir
    )
    return published.read("predictions").drop(
        "logistic_probability", "forest_probability"
    )


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the logistic regression baseline on all attempts; return its coefficients."""
    attempts = ATTEMPTS.read(spark, data_dir)
    fees = FEES.read(spark, data_dir)
    published = training.train_baseline(
        attempts, fees, new_scratch_dir(spark, "models")
    )
    return published.read("coefficients")


def score_with_saved_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the provider and class probabilities of every attempt with the reloaded baseline."""
    attempts = ATTEMPTS.read(spark, data_dir)
    model_dir = new_scratch_dir(spark, "models")
    training.train_baseline(attempts, FEES.read(spark, data_dir), model_dir)
    return scoring.score_attempts(attempts, model_dir)


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the random forest used for serving, and return its holdout predictions."""
    attempts = ATTEMPTS.read(spark, data_dir)
    fees = FEES.read(spark, data_dir)
    model_dir = new_scratch_dir(spark, "models")
    published = training.train_forest(attempts, fees, model_dir, predict_held_out=True)
    return published.read("predictions").withColumnsRenamed(
        {"forest_psp": "predicted_psp", "forest_probability": "predicted_probability"}
    )


def train_forest_without_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``train_forest`` without the fee, which leaks the label and is unknown when routing."""
    attempts = ATTEMPTS.read(spark, data_dir)
    fees = FEES.read(spark, data_dir)
    published = training.train_forest(
        attempts,
        fees,
        new_scratch_dir(spark, "models"),
        FEATURES_WITHOUT_FEE,
        predict_held_out=True,
    )
    predictions = published.read("predictions").drop("forest_probability")
    return predictions.withColumnRenamed("forest_psp", "predicted_psp")


def cross_validate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the forest's accuracy and fee-adjusted score over five stratified folds."""
    attempts = ATTEMPTS.read(spark, data_dir)
    fees = FEES.read(spark, data_dir)
    published = training.cross_validate_forest(
        attempts, fees, new_scratch_dir(spark, "folds")
    )
    return published.read("cross_validation")


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature importances of the forest used for serving, in descending order."""
    attempts = ATTEMPTS.read(spark, data_dir)
    fees = FEES.read(spark, data_dir)
    published = training.train_forest(attempts, fees, new_scratch_dir(spark, "models"))
    return published.read("feature_importance")


def tune_forest_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the maximum tree depth and save the forest with the best validation accuracy."""
    attempts = ATTEMPTS.read(spark, data_dir)
    fees = FEES.read(spark, data_dir)
    published = training.tune_forest(attempts, fees, new_scratch_dir(spark, "models"))
    return published.read("depth_trials")


def recommend_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the forest, then score every request with the saved model."""
    model_dir = new_scratch_dir(spark, "models")
    output_dir = new_scratch_dir(spark, "answers")
    training.train_forest(
        ATTEMPTS.read(spark, data_dir), FEES.read(spark, data_dir), model_dir
    )
    published = scoring.recommend(REQUESTS.read(spark, data_dir), model_dir, output_dir)
    return published.read("recommendations")


def recommend_with_learned_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``recommend_batch`` with one-hot features for every country and card in the history."""
    attempts = ATTEMPTS.read(spark, data_dir)
    fees = FEES.read(spark, data_dir)
    model_dir = new_scratch_dir(spark, "models")
    output_dir = new_scratch_dir(spark, "answers")
    training.train_forest(attempts, fees, model_dir, learn_categories=True)
    published = scoring.recommend(REQUESTS.read(spark, data_dir), model_dir, output_dir)
    return published.read("recommendations")


def evaluate_provider_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both models' confusion matrices and classification reports for each holdout split."""
    attempts = ATTEMPTS.read(spark, data_dir)
    fees = FEES.read(spark, data_dir)
    output_dir = new_scratch_dir(spark, "evaluation")
    return training.evaluate_provider_models(attempts, fees, output_dir).read(
        "evaluation"
    )


def workbooks_to_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the workbook exports, and return each request's result."""
    workbooks = WORKBOOKS.read(spark, data_dir)
    requests = REQUESTS.read(spark, data_dir)
    return run_all(
        workbooks, FEES.read(spark, data_dir), requests, new_scratch_dir(spark, "run")
    )
