"""Test the provider classifiers against a reference solver, on holdout data and after reloading."""

from dataclasses import replace
from datetime import datetime

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import functions as F

from tenderflow import schemas
from tenderflow.jobs import scoring, training
from tenderflow.models import logistic, selection
from tenderflow.models.provider import ForestSettings, ProviderModel, build_training_set
from tenderflow.models.stages import AttemptFeatures, FeeAdjustedEvaluator
from tenderflow.operators.features import FEATURES_WITHOUT_FEE, MODEL_FEATURES
from tenderflow.operators.fees import create_fee_schedule
from tenderflow.plans.features import ATTEMPT_FEATURES_SQL
from tenderflow.plans.ingest import PARSED_REQUESTS_SQL
from tenderflow.session import materialize
from tenderflow.sources.tables import ATTEMPTS, REQUESTS
from tests.support import (
    SMALL_FOREST,
    assert_same_rows,
    make_df,
    read_json_lines,
    run_sql,
    to_pandas,
)


@pytest.fixture(scope="module")
def attempts(spark, small_dir):
    return ATTEMPTS.read(spark, small_dir)


@pytest.fixture(scope="module")
def usable(small_dir):
    """Return the attempts with no null features, computed by the reference SQL."""
    return run_sql(ATTEMPT_FEATURES_SQL, small_dir).drop_null().sort_by("row_id")


@pytest.fixture(scope="module")
def served_dir(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("served"))


@pytest.fixture(scope="module")
def served(attempts, fees, served_dir):
    """Train and publish a full-size random forest."""
    return training.train_forest(attempts, fees, served_dir, predict_held_out=True)


def get_accuracy_and_majority_baseline(predictions, column: str) -> tuple[float, float]:
    is_training = predictions.split_name == "train"
    assert predictions[column].isna().equals(is_training)
    holdout = predictions[~is_training]
    majority_class = predictions[is_training].psp.mode()[0]
    return (holdout[column] == holdout.psp).mean(), (
        holdout.psp == majority_class
    ).mean()


class ReferenceLogisticRegression:
    """NumPy reference that minimises the baseline model's objective with Newton's method."""

    def __init__(self, rows):
        raw = rows[list(MODEL_FEATURES)].to_numpy(float)
        self.inputs = np.c_[(raw - raw.mean(0)) / raw.std(0), np.ones(len(raw))]
        self.providers, self.labels = np.unique(rows.psp, return_inverse=True)

    def probabilities(self, weights):
        logits = self.inputs @ weights.T
        exp_logits = np.exp(logits - logits.max(1, keepdims=True))
        return exp_logits / exp_logits.sum(1, keepdims=True)

    def of_truth(self, weights):
        return self.probabilities(weights)[np.arange(len(self.labels)), self.labels]

    def objective(self, weights) -> float:
        return -np.log(self.of_truth(weights)).sum() + (weights[:, :-1] ** 2).sum() / 2

    def minimiser(self):
        identity = np.eye(len(self.providers))
        weights = np.zeros((len(identity), self.inputs.shape[1]))
        l2_mask = np.ones_like(weights)
        l2_mask[:, -1] = 0
        for _ in range(30):
            p = self.probabilities(weights)
            gradient = (p - identity[self.labels]).T @ self.inputs + weights * l2_mask
            jacobian = p[:, :, None] * (identity - p[:, None, :])
            hessian = np.einsum(
                "nab,ni,nj->aibj", jacobian, self.inputs, self.inputs, optimize=True
            )
            hessian = hessian.reshape(weights.size, -1) + np.diag(l2_mask.ravel())
            weights -= np.linalg.lstsq(hessian, gradient.ravel())[0].reshape(
                weights.shape
            )
        assert abs(gradient).max() < 1e-6
        return weights


def test_baseline_converges_to_reference_optimum(attempts, usable, fees, tmp_path):
    reference = ReferenceLogisticRegression(usable.to_pandas())
    optimum = reference.minimiser()

    terms = to_pandas(
        training.train_baseline(attempts, fees, str(tmp_path)).read("coefficients")
    )
    weights = terms.pivot(index="psp", columns="term", values="coefficient")
    assert weights.intercept.sum() == pytest.approx(0, abs=1e-9)
    loss = reference.objective(weights[[*MODEL_FEATURES, "intercept"]].to_numpy())
    assert loss == pytest.approx(reference.objective(optimum), rel=1e-5)

    scores = to_pandas(scoring.score_attempts(attempts, str(tmp_path))).sort_values(
        "row_id"
    )
    scored = scores[scores.scored]
    assert len(scores) == attempts.count()
    assert scores.predicted_psp.notna().equals(scores.scored)
    np.testing.assert_allclose(
        scored.actual_probability, reference.of_truth(optimum), atol=0.01
    )
    max_probabilities = reference.probabilities(optimum).max(1)
    np.testing.assert_allclose(
        scored.predicted_probability, max_probabilities, atol=0.01
    )


def test_forest_beats_majority_class_baseline(served, attempts, usable):
    predictions = to_pandas(served.read("predictions"))
    accuracy, majority_share = get_accuracy_and_majority_baseline(
        predictions, "forest_psp"
    )
    assert accuracy >= majority_share + 0.3
    assert sorted(predictions.row_id) == usable["row_id"].to_pylist()
    assert served.read("set_aside").count() == attempts.count() - usable.num_rows


def test_fee_has_highest_feature_importance(served):
    ranked = to_pandas(served.read("feature_importance")).sort_values("importance_rank")
    assert sorted(ranked.feature_name) == sorted(MODEL_FEATURES)
    assert ranked.importance.is_monotonic_decreasing
    assert ranked.importance.sum() == pytest.approx(1)
    assert ranked.feature_name.iloc[0] == "transaction_fee"


def test_reloaded_forest_reproduces_predictions(spark, served, usable):
    reloaded = ProviderModel.load(served.location("forest"))
    assert reloaded.classifier.getNumTrees == 100
    saved_df = served.read("predictions").where("split_name != 'train'")
    actual_df = reloaded.predict(
        spark.createDataFrame(usable).join(saved_df, "row_id", "semi")
    )
    columns = ["row_id", "forest_psp", "forest_probability"]
    actual_df = actual_df.select(
        "row_id", "predicted_psp", "predicted_probability"
    ).toDF(*columns)
    assert_same_rows(actual_df, saved_df.select(*columns))


def test_requests_are_scored_or_quarantined(
    spark, served, served_dir, small_dir, tmp_path
):
    published = scoring.recommend(
        REQUESTS.read(spark, small_dir), served_dir, str(tmp_path)
    )
    accepted = to_pandas(published.read("recommendations")).set_index("request_id")
    rejected = to_pandas(published.read("rejected_requests"))
    statuses = [(request_id, "accepted") for request_id in accepted.index]
    statuses += zip(rejected.request_id, rejected.reason)
    expected = run_sql(PARSED_REQUESTS_SQL, small_dir).to_pandas()
    assert sorted(statuses) == sorted(zip(expected.request_id, expected.status))

    top_psp = accepted.groupby("transaction_fee").recommended_psp.agg(
        lambda psps: psps.mode()[0]
    )
    assert (top_psp[0.0], top_psp[3.0], top_psp[10.0]) == (
        "Simplecard",
        "UK_Card",
        "Goldcard",
    )
    responses = read_json_lines(published.location("answers"))
    assert sorted(responses, key=lambda line: line["request_id"]) == [
        {"request_id": request_id, "recommended_PSP": psp}
        for request_id, psp in accepted.recommended_psp.sort_index().items()
    ]


def test_excluding_fee_prevents_label_leakage(attempts, fees, tmp_path):
    published = training.train_forest(
        attempts, fees, str(tmp_path), FEATURES_WITHOUT_FEE, predict_held_out=True
    )
    predictions = to_pandas(published.read("predictions"))
    accuracy, majority_share = get_accuracy_and_majority_baseline(
        predictions, "forest_psp"
    )
    assert majority_share + 0.05 <= accuracy < 0.75
    assert ProviderModel.load(published.location("forest")).features == list(
        FEATURES_WITHOUT_FEE
    )


def test_training_is_independent_of_input_partitioning(attempts, fees, tmp_path):
    first, second = (
        training.train_forest(df, fees, str(tmp_path), settings=SMALL_FOREST)
        for df in (attempts, attempts.repartition(7))
    )
    assert_same_rows(
        first.read("feature_importance"), second.read("feature_importance")
    )


def test_tuning_saves_depth_with_best_validation_accuracy(attempts, fees, tmp_path):
    published = training.tune_forest(
        attempts, fees, str(tmp_path), settings=ForestSettings(trees=10), depths=(8, 1)
    )
    shallow, deep = published.read("depth_trials").orderBy("max_depth").collect()
    assert deep.validation_accuracy > shallow.validation_accuracy
    assert (deep.chosen, shallow.chosen, shallow.test_accuracy) == (True, False, None)
    assert deep.test_accuracy == pytest.approx(deep.validation_accuracy, abs=0.1)
    assert (
        ProviderModel.load(published.location("forest")).classifier.getMaxDepth() == 8
    )


def test_forest_trained_on_sample_predicts_all_holdout_rows(
    attempts, usable, fees, tmp_path
):
    settings = replace(SMALL_FOREST, max_training_rows=60, max_depth=20)
    published = training.train_forest(
        attempts, fees, str(tmp_path), settings=settings, predict_held_out=True
    )
    predictions = to_pandas(published.read("predictions"))
    assert sorted(predictions.row_id) == usable["row_id"].to_pylist()
    assert predictions.forest_psp.isna().equals(predictions.split_name == "train")
    trees = ProviderModel.load(published.location("forest")).classifier.trees
    assert all(tree.numNodes < 2 * 60 for tree in trees)


def test_training_and_routing_support_over_100_providers(
    spark, attempts, small_dir, tmp_path
):
    fees = create_fee_schedule(spark, [(f"p{i}", i + 1.0, 0.5) for i in range(101)])
    attempts = attempts.withColumn("psp", F.expr("'p' || pmod(row_id, 101)"))
    published = training.train_forest(
        attempts, fees, str(tmp_path), settings=SMALL_FOREST
    )
    assert len(ProviderModel.load(published.location("forest")).providers) == 101

    training.train_success_model(attempts, fees, str(tmp_path))
    requests = REQUESTS.read(spark, small_dir)
    routed = scoring.route_by_model(
        requests, fees, str(tmp_path), str(tmp_path / "answers")
    )
    per_request = to_pandas(routed.read("recommendations")).groupby("request_id").chosen
    assert (set(per_request.size()), set(per_request.sum())) == ({101}, {1})


def test_new_country_category_is_learned_and_served(spark, fees, tmp_path):
    # Synthetic attempts and requests in which country is the only predictor of the provider.
    noon = datetime(2024, 1, 1, 12)
    countries = ["Austria", "Germany", "Switzerland", "Tuvalu"]
    history = [
        (
            i,
            noon,
            country,
            float(i),
            1,
            "Goldcard" if country == "Tuvalu" else "UK_Card",
            0,
            "V",
        )
        for i, country in enumerate(countries * 100)
    ]
    attempts = make_df(spark, history, schemas.ATTEMPTS)
    settings = ForestSettings(trees=40)
    training.train_forest(
        attempts,
        fees,
        str(tmp_path),
        FEATURES_WITHOUT_FEE,
        settings,
        learn_categories=True,
    )
    body = '{"country": "%s", "amount": 200, "3D_secured": 0, "card": "V"}'
    request_rows = [
        (i, noon, body % name)
        for i, name in enumerate(["Austria", "Tuvalu", "Atlantis"])
    ]
    requests = make_df(spark, request_rows, schemas.REQUESTS)
    published = scoring.recommend(requests, str(tmp_path), str(tmp_path / "answers"))
    austria, tuvalu, unseen = (
        published.read("recommendations").orderBy("request_id").collect()
    )
    assert (tuvalu.feature_count, tuvalu.country_flags, tuvalu.card_flags) == (
        11,
        [0, 0, 1],
        [],
    )
    assert (austria.recommended_psp, tuvalu.recommended_psp) == ("UK_Card", "Goldcard")
    assert unseen[1:] == austria[1:]


def test_training_raises_without_usable_attempts(spark, fees, tmp_path):
    attempts = make_df(spark, [(1, *[None] * 7)], schemas.ATTEMPTS)
    with pytest.raises(ValueError, match="no attempts"):
        training.train_forest(attempts, fees, str(tmp_path))


def test_feature_transformer_persists_fee_schedule(attempts, tmp_path):
    AttemptFeatures([("Goldcard", 7, 0.25)]).save(str(tmp_path / "stage"))
    features_df = AttemptFeatures.load(str(tmp_path / "stage")).transform(attempts)
    assert set(MODEL_FEATURES) <= set(features_df.columns)
    assert {row[0] for row in features_df.select("transaction_fee").collect()} == {
        7,
        0.25,
        None,
    }


def test_evaluator_works_with_mllib_cross_validator(spark, usable):
    validator = CrossValidator(
        estimator=DecisionTreeClassifier(maxDepth=0),
        estimatorParamMaps=[{}],
        evaluator=FeeAdjustedEvaluator(mean_fee=2.75),
        numFolds=2,
    )
    (score,) = validator.fit(
        build_training_set(spark.createDataFrame(usable)).rows
    ).avgMetrics
    majority_share = usable.to_pandas().psp.value_counts(normalize=True).max()
    assert score == pytest.approx(majority_share - 0.275, abs=0.005)


@pytest.mark.parametrize("start_rows, most_passes", [(40, 40), (2000, 10)])
def test_baseline_converges_on_full_data_within_pass_limit(
    spark, usable, monkeypatch, start_rows, most_passes
):
    passes = []

    def sums_spy(rows, weights, original=logistic._sums_of_table):
        passes.append(weights)
        return original(rows, weights)

    monkeypatch.setattr(logistic, "_sums_of_table", sums_spy)
    monkeypatch.setattr(logistic, "_START_ROWS", start_rows)
    fitted = build_training_set(
        materialize(spark.createDataFrame(usable), "usable")
    ).fit_logistic()
    model = fitted.classifier
    reference = ReferenceLogisticRegression(usable.to_pandas())
    loss = reference.objective(
        np.c_[model.coefficientMatrix.toArray(), model.interceptVector.values]
    )
    assert loss == pytest.approx(reference.objective(reference.minimiser()), rel=1e-6)
    assert len(passes) <= most_passes


def test_baseline_scans_input_once_across_iterations(spark, examples):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    training_set = build_training_set(examples)
    replace(
        training_set, examples=examples.mapInArrow(count_rows, examples.schema)
    ).fit_logistic()
    assert rows_read.value == training_set.row_count


def assert_predictions_match_pipeline_stages(model: ProviderModel, rows) -> None:
    actual = model.predict(rows).selectExpr(
        "row_id", "predicted_psp", "map_values(probabilities)"
    )
    expected = model.fitted.transform(rows).select(
        "row_id", "predicted_psp", "probability"
    )
    actual, expected = sorted(actual.collect()), sorted(expected.collect())
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    np.testing.assert_allclose(
        [row[2] for row in actual], [row[2].values for row in expected]
    )


@pytest.fixture(scope="module")
def examples(spark, usable):
    return materialize(spark.createDataFrame(usable), "usable")


def test_baseline_scores_without_udfs(examples, capsys):
    model = build_training_set(examples).fit_logistic()
    model.predict(examples).explain()
    assert "UDF" not in capsys.readouterr().out
    assert_predictions_match_pipeline_stages(model, examples)


def test_forest_scores_with_only_three_udf_calls(served, examples, capsys):
    model = ProviderModel.load(served.location("forest"))
    model.predict(examples).select("predicted_psp", "predicted_probability").explain()
    assert capsys.readouterr().out.count("UDF(") == 3
    assert_predictions_match_pipeline_stages(model, examples)


@pytest.fixture
def assembled_rows(monkeypatch) -> list[int]:
    """Record the row count of each DataFrame passed to VectorAssembler.transform."""
    row_counts = []

    def transform_spy(assembler, rows, original=VectorAssembler.transform):
        row_counts.append(rows.count())
        return original(assembler, rows)

    monkeypatch.setattr(VectorAssembler, "transform", transform_spy)
    return row_counts


def test_forest_samples_before_vector_assembly(examples, assembled_rows):
    build_training_set(examples).fit_forest(
        replace(SMALL_FOREST, max_training_rows=200)
    )
    assert 200 <= sum(assembled_rows) < 500


def test_folds_evaluate_all_rows_without_full_vector_assembly(
    examples, usable, assembled_rows
):
    settings = replace(SMALL_FOREST, max_training_rows=200)
    results = [
        task()
        for task in selection.build_fold_tasks(
            build_training_set(examples), settings, 2
        )
    ]
    assert sum(result["fold_rows"] for result in results) == usable.num_rows
    assert sum(assembled_rows) < 500
