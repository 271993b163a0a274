"""Physical plan regression tests for shuffles, join strategies, pushdown and column pruning."""

import re

import pytest
from tenderflow.operators.features import (
    MODEL_FEATURES,
    feature_moments,
    filter_incomplete_features,
    add_attempt_features,
)
from tenderflow.operators.fees import add_transaction_fee
from tenderflow.operators.history import attempt_versions
from tenderflow.operators.updates import apply_updates, winning_updates
from tenderflow.plans import evaluation, features, profiles, purchases, reports, routing
from tenderflow.session import materialize
from tenderflow.sources.tables import ATTEMPTS, EXPORT_LINES, REQUESTS, UPDATES
from tenderflow.streaming.ingest import LiveAttempts
from tests.support import assert_same_rows, session_settings, to_sorted_tuples


@pytest.fixture
def explain(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def get_scanned_columns(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))))


@pytest.mark.parametrize(
    "query",
    [
        features.attempt_features,
        features.request_retry_history,
        purchases.purchase_chains,
        purchases.suspected_double_charges,
        profiles.amount_outliers,
        reports.success_rate_cube,
        routing.backtest_segment_routing,
        evaluation.confusion_matrix,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    spark, small_dir, explain, query
):
    plan = explain(query(spark, small_dir))
    assert not re.search("Python|MapInArrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_all_retry_features_share_one_shuffle_of_four_columns(
    spark, small_dir, explain
):
    features_df = features.attempt_features(spark, small_dir).drop(
        "psp", "transaction_fee"
    )
    assert explain(features_df).count("shufflepartitionidpassthrough") == 1
    plan = explain(features.retry_history(spark, small_dir))
    assert get_scanned_columns(plan) == {"row_id", "tmsp", "country", "amount"}


def test_only_partial_chains_at_slice_boundaries_are_reshuffled(
    spark, small_dir, explain
):
    plan = explain(purchases.purchase_chains(spark, small_dir))
    inner, boundary = plan.split(", EqualTo(at_edge,true)")
    assert (inner.count("hashpartitioning"), boundary.count("hashpartitioning")) == (
        0,
        1,
    )


def test_retry_rates_apply_window_group_limit_before_shuffle(spark, small_dir, explain):
    assert "row_number(), 10, Partial" in explain(
        reports.retry_success_rates(spark, small_dir)
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, explain):
    plan = explain(reports.daily_provider_trend(spark, small_dir))
    assert get_scanned_columns(plan) == {"tmsp", "psp", "success"}
    assert (
        "PushedFilters: [IsNotNull(tmsp), IsNotNull(psp), IsNotNull(success)]" in plan
    )


def test_small_merge_avoids_sort_merge_join(spark, small_dir, explain):
    updates_df = winning_updates(UPDATES.read(spark, small_dir))
    assert "SortMergeJoin" not in explain(
        apply_updates(ATTEMPTS.read(spark, small_dir), updates_df)
    )


def test_fee_schedule_is_broadcast_only_below_size_threshold(
    spark, small_dir, fees, explain, monkeypatch
):
    attempts = ATTEMPTS.read(spark, small_dir)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        broadcast_df = add_transaction_fee(attempts, fees)
        monkeypatch.setattr("tenderflow.session.MAX_BROADCAST_BYTES", 100)
        shuffled_df = add_transaction_fee(attempts, fees)
        assert "BroadcastHashJoin" in explain(broadcast_df)
        assert "Broadcast" not in explain(shuffled_df)
        assert_same_rows(shuffled_df, broadcast_df)


def test_feature_moments_are_computed_without_explode(spark, explain):
    names = [f"f{i:02d}" for i in range(20)]
    df = spark.range(2).selectExpr(
        *(f"id * {i} AS {name}" for i, name in enumerate(names))
    )
    moments = feature_moments(df, names)
    assert "explode" not in explain(moments)
    assert to_sorted_tuples(moments) == [
        (name, i / 2, i / 2, 0, i) for i, name in enumerate(names)
    ]
    assert to_sorted_tuples(feature_moments(df.limit(0), names[:1])) == [
        ("f00", None, None, None, None)
    ]


def test_missing_features_are_listed_only_for_incomplete_rows(spark, explain):
    exprs = (f"nullif(id, {i}) AS {name}" for i, name in enumerate(MODEL_FEATURES))
    incomplete_df = filter_incomplete_features(
        materialize(spark.range(50).selectExpr(*exprs), "features")
    )
    assert "PushedFilters: [Or(" in explain(incomplete_df)
    assert to_sorted_tuples(incomplete_df.select("missing_features")) == [
        ([n],) for n in sorted(MODEL_FEATURES)
    ]


@pytest.fixture
def too_many_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr("tenderflow.session.MAX_BROADCAST_BYTES", 0)
    full_path_conf = {"spark.sql.maxMetadataStringLength": "1000"}
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", **full_path_conf}
    ):
        yield


def assert_attempts_broadcast_joined_before_shuffle(df, capsys) -> None:
    """Assert that each scan of the attempts table feeds a broadcast join before any shuffle."""
    df.explain()
    plan_lines = capsys.readouterr().out.splitlines()
    scan_indices = [
        i for i, line in enumerate(plan_lines) if "payment_attempts" in line
    ]
    assert scan_indices
    for index in scan_indices:
        assert (
            re.findall(r"\w+Join|Exchange", " ".join(plan_lines[:index]))[-1]
            == "BroadcastHashJoin"
        )


def test_attempt_versions_does_not_shuffle_unchanged_attempts(
    spark, small_dir, too_many_to_broadcast, capsys
):
    versions_df = attempt_versions(
        ATTEMPTS.read(spark, small_dir), UPDATES.read(spark, small_dir)
    )
    assert_attempts_broadcast_joined_before_shuffle(versions_df, capsys)


def test_large_merge_does_not_shuffle_unchanged_attempts(
    spark, small_dir, too_many_to_broadcast, capsys
):
    updates_df = winning_updates(UPDATES.read(spark, small_dir))
    merged_df = apply_updates(ATTEMPTS.read(spark, small_dir), updates_df)
    assert_attempts_broadcast_joined_before_shuffle(merged_df, capsys)


def test_streaming_merge_does_not_shuffle_unchanged_attempts(
    spark, small_dir, too_many_to_broadcast, capsys, tmp_path
):
    table = LiveAttempts(ATTEMPTS.read(spark, small_dir), str(tmp_path))
    table.start(UPDATES.watch(spark, small_dir)).awaitTermination()
    assert_attempts_broadcast_joined_before_shuffle(table.read(), capsys)
