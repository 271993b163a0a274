"""Model training jobs. Each publishes its models together with their evaluation metrics."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderflow.jobs.preparation import prepare_examples
from tenderflow.models import selection
from tenderflow.models.provider import ForestSettings, ProviderModel, build_training_set
from tenderflow.models.success import fit_success_model, build_success_examples
from tenderflow.operators import evaluation
from tenderflow.operators.encoding import (
    CATEGORICAL_COLUMNS,
    build_vocabularies,
    one_hot_encode,
)
from tenderflow.operators.features import CATEGORY_FLAGS, MODEL_FEATURES
from tenderflow.operators.splits import filter_training_rows
from tenderflow.session import cached, run_concurrently
from tenderflow.sources.versions import Version, new_version


def train_provider_models(
    attempts: DataFrame,
    fees: DataFrame,
    model_dir: str,
    features: Sequence[str] = MODEL_FEATURES,
    settings: ForestSettings = ForestSettings(),
) -> Version:
    """Train, evaluate and publish the ``logistic`` baseline and the ``forest`` used for serving.

    The evaluation covers held-out ``predictions``, ``accuracy`` per split, the ``confusion_matrix``
    and ``classification_report`` of the test split, and the forest's ``cross_validation``.
    """
    with new_version(attempts.sparkSession, model_dir) as version:
        examples = prepare_examples(attempts, fees, version)
        training_set = build_training_set(filter_training_rows(examples), features)
        logistic, forest, *fold_results = run_concurrently(
            version.spark,
            training_set.fit_logistic,
            partial(training_set.fit_forest, settings),
            *selection.build_fold_tasks(training_set, settings),
            limit=settings.parallelism,
        )
        fold_scores = selection.score_folds(fold_results, examples)
        models = {"logistic": logistic, "forest": forest}
        predictions = selection.predict_held_out(examples, models)
        written_tables = _publish_artifacts(
            version, models, predictions=predictions, cross_validation=fold_scores
        )

        with cached(
            selection.aggregate_held_out_predictions(
                written_tables["predictions"], list(models)
            )
        ) as prediction_counts:
            test_counts = prediction_counts.filter(F.col("split_name") == "test")
            version.write_all(
                accuracy=evaluation.accuracy(prediction_counts, "split_name"),
                confusion_matrix=evaluation.confusion_matrix(test_counts),
                classification_report=evaluation.build_classification_report(
                    test_counts
                ),
            )
    return version


def train_forest(
    attempts: DataFrame,
    fees: DataFrame,
    model_dir: str,
    features: Sequence[str] = MODEL_FEATURES,
    settings: ForestSettings = ForestSettings(),
    predict_held_out: bool = False,
    learn_categories: bool = False,
    origin: str | None = None,
) -> Version:
    """Train and publish the ``forest``, its ``feature_importance`` and optional ``predictions``.

    With ``learn_categories``, one-hot columns for all countries and cards in ``attempts`` replace
    the fixed category flags, and their ``vocabularies`` are published too. If given, ``origin`` is
    recorded as a marker on the published version.
    """
    with new_version(attempts.sparkSession, model_dir) as version:
        if origin:
            version.mark(origin)
        examples = prepare_examples(
            attempts, fees, version, CATEGORICAL_COLUMNS if learn_categories else ()
        )
        if learn_categories:
            vocabularies = version.write(
                "vocabularies", build_vocabularies(attempts, CATEGORICAL_COLUMNS)
            )
            examples, one_hot_cols = one_hot_encode(examples, vocabularies)
            features = [
                *(name for name in features if name not in CATEGORY_FLAGS),
                *one_hot_cols,
            ]
        forest = build_training_set(
            filter_training_rows(examples), features
        ).fit_forest(settings)
        models = {"forest": forest}
        tables = {"feature_importance": forest.importances(attempts.sparkSession)}
        if predict_held_out:
            tables["predictions"] = selection.predict_held_out(examples, models)
        _publish_artifacts(version, models, **tables)
    return version


def evaluate_provider_models(
    attempts: DataFrame,
    fees: DataFrame,
    output_dir: str,
    features: Sequence[str] = MODEL_FEATURES,
    settings: ForestSettings = ForestSettings(),
) -> Version:
    """Publish the ``evaluation`` of both classifiers per held-out split, without saving models."""
    with new_version(attempts.sparkSession, output_dir) as version:
        examples = prepare_examples(attempts, fees, version)
        training_set = build_training_set(filter_training_rows(examples), features)
        fit_tasks = {
            "logistic": training_set.fit_logistic,
            "forest": partial(training_set.fit_forest, settings),
        }
        models = run_concurrently(
            version.spark, *fit_tasks.values(), limit=settings.parallelism
        )
        predictions = selection.predict_held_out(examples, dict(zip(fit_tasks, models)))
        prediction_counts = version.write(
            "judged",
            selection.aggregate_held_out_predictions(predictions, list(fit_tasks)),
        )
        version.write("evaluation", selection.build_held_out_report(prediction_counts))
    return version


def cross_validate_forest(
    attempts: DataFrame,
    fees: DataFrame,
    output_dir: str,
    features: Sequence[str] = MODEL_FEATURES,
    settings: ForestSettings = ForestSettings(),
) -> Version:
    """Publish ``cross_validation`` scores for the given forest settings, without saving a model."""
    with new_version(attempts.sparkSession, output_dir) as version:
        examples = prepare_examples(attempts, fees, version)
        fold_tasks = selection.build_fold_tasks(
            build_training_set(filter_training_rows(examples), features), settings
        )
        fold_results = run_concurrently(
            version.spark, *fold_tasks, limit=settings.parallelism
        )
        version.write("cross_validation", selection.score_folds(fold_results, examples))
    return version


def tune_forest(
    attempts: DataFrame,
    fees: DataFrame,
    model_dir: str,
    features: Sequence[str] = MODEL_FEATURES,
    settings: ForestSettings = ForestSettings(),
    depths: Sequence[int] = selection.CANDIDATE_DEPTHS,
) -> Version:
    """Tune tree depth on the validation split; publish the best ``forest`` and ``depth_trials``."""
    with new_version(attempts.sparkSession, model_dir) as version:
        examples = prepare_examples(attempts, fees, version)
        training_set = build_training_set(filter_training_rows(examples), features)
        forest, trials = selection.choose_forest_depth(
            training_set, examples, settings, depths
        )
        _publish_artifacts(version, {"forest": forest}, depth_trials=trials)
    return version


def train_baseline(attempts: DataFrame, fees: DataFrame, model_dir: str) -> Version:
    """Train a ``logistic`` model on the full history and publish it with its ``coefficients``."""
    spark = attempts.sparkSession
    with new_version(spark, model_dir) as version:
        logistic = build_training_set(
            prepare_examples(attempts, fees, version)
        ).fit_logistic()
        _publish_artifacts(
            version, {"logistic": logistic}, coefficients=logistic.coefficients(spark)
        )
    return version


def train_success_model(
    attempts: DataFrame, fees: DataFrame, model_dir: str
) -> Version:
    """Fit a ``success_model`` on the training split and publish it."""
    with new_version(attempts.sparkSession, model_dir) as version:
        model = fit_success_model(
            filter_training_rows(build_success_examples(attempts, fees))
        )
        model.save(version.location("success_model"))
    return version


def _publish_artifacts(
    version: Version, models: Mapping[str, ProviderModel], **tables: DataFrame
) -> dict[str, DataFrame]:
    """Save the models and write the tables concurrently, then return the written tables."""
    save_tasks = (
        partial(model.save, version.location(name)) for name, model in models.items()
    )
    return run_concurrently(
        version.spark, partial(version.write_all, **tables), *save_tasks
    )[0]
