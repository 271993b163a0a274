"""Tests that compare features and metrics on a small dataset with hand-calculated values."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tenderflow import schemas
from tenderflow.jobs.report import write_report
from tenderflow.operators import evaluation
from tenderflow.operators.features import (
    MODEL_FEATURES,
    build_request_features,
    add_attempt_features,
)
from tenderflow.operators.fees import compute_overall_metrics
from tenderflow.sources.requests import prepare_requests
from tests.support import make_df, to_sorted_tuples

# Synthetic payment attempts.
COMPLETE_ROWS = [
    (0, "2019-01-06 23:59:30", "Austria", 100, 0, "UK_Card", 0, "Visa"),
    (1, "2019-01-07 00:00:30", "Austria", 100, 0, "Simplecard", 0, "Visa"),
    (2, "2019-01-07 00:01:31", "Austria", 100, 1, "Goldcard", 0, "Visa"),
    (3, "2019-01-07 10:00:00", "Austria", 50, 0, "Moneycard", 1, "Master"),
    (4, "2019-01-07 10:00:10", "Austria", 70, 1, "UK_Card", 0, "Diners"),
    (5, "2019-01-07 10:00:20", "Austria", 50, 1, "Moneycard", 1, "Master"),
    (6, "2019-01-01 08:00:00", "Germany", 50, 0, "Goldcard", 0, "Visa"),
    (7, "2019-01-01 09:00:00", "Germany", 200, 0, "UK_Card", 1, "Master"),
    (8, "2019-01-01 09:00:00", "Germany", 200, 1, "Simplecard", 1, "Master"),
    (9, "2019-02-01 09:00:00", "Germany", 200, 0, "UK_Card", 0, "Diners"),
    (10, "2019-01-05 12:00:00", "Switzerland", 630, 0, "Simplecard", 0, "Visa"),
    (11, "2019-01-05 12:00:05", "Switzerland", 30, 1, "UK_Card", 1, "Master"),
]
INCOMPLETE_ROWS = [
    (12, "2019-01-05 13:00:00", "Switzerland", None, 0, "UK_Card", 0, "Visa"),
    (13, "2019-01-05 13:00:10", "Switzerland", None, None, "Goldcard", 0, "Visa"),
    (14, None, "Switzerland", 30, 1, "Moneycard", 0, None),
    (15, "2019-01-05 14:00:00", None, 30, 1, "simplecard", 1, "Master"),
]


def attempts(spark, rows):
    parsed_rows = [
        (row_id, ts and datetime.fromisoformat(ts), *rest) for row_id, ts, *rest in rows
    ]
    return make_df(spark, parsed_rows, schemas.ATTEMPTS)


def approx(*values):
    return pytest.approx(values, abs=1e-6)


def test_attempt_features(spark, fees):
    features_df = add_attempt_features(
        attempts(spark, COMPLETE_ROWS + INCOMPLETE_ROWS), fees
    )
    assert to_sorted_tuples(features_df.select("row_id", *MODEL_FEATURES[2:9])) == [
        (0, 1, 23, 6, 0, False, 1, 0),
        (
            1,
            0.5,
            0,
            0,
            1,
            True,
            0,
            60,
        ),  # Retry after exactly 60 seconds, across midnight.
        (2, 10, 0, 0, 2, False, 0, 121),
        (3, 2, 10, 0, 0, False, 1, 0),
        (4, 3, 10, 0, 0, False, 1, 0),
        (
            5,
            5,
            10,
            0,
            1,
            False,
            0,
            20,
        ),  # Not flagged as a retry: attempt 4 is in between.
        (
            6,
            5,
            8,
            1,
            0,
            True,
            1,
            0,
        ),  # Flagged: same amount as the previous country's last row.
        (7, 1, 9, 1, 0, False, 1, 0),
        (8, 1, 9, 1, 1, True, 0, 0),
        (
            9,
            1,
            9,
            4,
            2,
            False,
            0,
            2678400,
        ),  # The retry count still increments a month later.
        (10, 0.5, 12, 5, 0, False, 1, 0),
        (11, 3, 12, 5, 0, False, 1, 0),
        (12, 1, 13, 5, None, False, 0, None),
        (
            13,
            5,
            13,
            5,
            None,
            False,
            0,
            None,
        ),  # A null outcome is charged the failure fee.
        (14, 5, None, None, 1, False, 0, None),
        (
            15,
            None,
            14,
            5,
            None,
            False,
            0,
            None,
        ),  # A PSP not in the fee table gets a null fee.
    ]


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        ({}, (100, 1, 0, 10, 0, 0, 0, 1, 0, 1, 0, 0, 1)),
        ({"fee_key": "named_psp"}, (100, 1, 5, 10, 0, 0, 0, 1, 0, 1, 0, 0, 1)),
        ({"category_flags": False}, (100, 1, 0, 10, 0, 0, 0, 1, 0, 0, 0, 0, 0)),
    ],
)
def test_request_features(spark, fees, rules, expected):
    body = '{"card":"Visa","country":"Germany","amount":100,"3D_secured":1,"PSP":"Moneycard"}'
    requests_df = make_df(
        spark, [(1, datetime(2019, 1, 7, 10), body)], schemas.REQUESTS
    )
    features_df = build_request_features(prepare_requests(requests_df), fees, **rules)
    assert to_sorted_tuples(features_df.select(*MODEL_FEATURES)) == [expected]


def test_overall_metrics(spark, fees):
    metrics = compute_overall_metrics(attempts(spark, COMPLETE_ROWS), fees).first()
    assert (metrics.success_percent, metrics.mean_fee) == approx(41.666667, 2.75)


def test_report_tables(spark, tmp_path):
    report = write_report(attempts(spark, COMPLETE_ROWS), str(tmp_path))

    def read_rows(table: str, condition: str = "true") -> list[tuple]:
        return to_sorted_tuples(report.read(table).filter(condition))

    (amount_stats,) = read_rows("numeric_summary", "column_name = 'amount'")
    assert amount_stats[1:] == approx(12, 148.333333, 164.086082, 30, 50, 100, 200, 630)
    bin_counts = {
        bin_index: count
        for bin_index, _, _, count in read_rows("amount_histogram", "attempts > 0")
    }
    assert bin_counts == {0: 1, 1: 3, 2: 1, 3: 3, 8: 3, 29: 1}
    assert read_rows("amount_density")[0][:3] == approx(0, 30, 0.002635318)
    assert read_rows("amount_box_stats") == [
        (0, 7, 75, 100, 200, 50, 200, 0, 1),
        (1, 5, 50, 70, 100, 30, 100, 0, 1),
    ]
    (correlation_row,) = read_rows(
        "correlation_matrix", "column_a = 'success' AND column_b = 'amount'"
    )
    assert correlation_row[2:] == approx(12, -0.313816, 4)
    assert read_rows("retry_success_rate") == [(0, 2 / 7), (1, 2 / 3), (2, 1 / 2)]
    assert read_rows("psp_retry_frequency", "psp = 'UK_Card'") == [
        ("UK_Card", 0, 4),
        ("UK_Card", 2, 1),
    ]
    assert read_rows("psp_retry_success_rate", "psp = 'UK_Card'")[0] == (
        "UK_Card",
        0,
        0.5,
    )
    assert [row[-2] for row in read_rows("ranked_dimensions", "dimension = 'psp'")] == [
        1,
        2,
        4,
        3,
    ]
    assert len(read_rows("column_profile")) == 8


def test_classification_metrics(spark):
    label_pairs = ["GG", "GU", "MU", "SS", "SS", "SU", "UU", "UU", "UU", "US"]
    predictions_df = make_df(
        spark,
        [("model", label, prediction, 1) for label, prediction in label_pairs],
        "model_name string, true_psp string, suggested_psp string, suggestions long",
    )
    matrix = [
        cell[-1]
        for cell in to_sorted_tuples(evaluation.confusion_matrix(predictions_df))
    ]
    assert matrix == [1, 0, 0, 1] + [0, 0, 0, 1] + [0, 0, 2, 1] + [0, 0, 1, 3]

    report = {
        row[2] or row[1]: row[3:]
        for row in to_sorted_tuples(
            evaluation.build_classification_report(predictions_df)
        )
    }
    assert report == {
        "G": approx(1, 0.5, 2 / 3, 2),
        "M": approx(0, 0, 0, 1),
        "S": approx(2 / 3, 2 / 3, 2 / 3, 3),
        "U": approx(0.5, 0.75, 0.6, 4),
        "macro": approx(0.541667, 0.479167, 0.483333, 10),
        "weighted": approx(0.6, 0.6, 0.573333, 10),
        "accuracy": approx(0.6, 0.6, 0.6, 10),
    }
    ranking_df = evaluation.rank_by_fee_adjusted_score(predictions_df, F.lit(2.75))
    assert ranking_df.first().score == pytest.approx(0.325)
