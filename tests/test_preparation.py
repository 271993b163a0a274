"""Tests for the data preparation jobs (splitting, encoding, scaling) and their saved outputs."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tenderflow import schemas
from tenderflow.jobs import preparation
from tenderflow.plans.features import ATTEMPT_FEATURES_SQL
from tenderflow.plans.preparation import split_attempts
from tenderflow.sources.tables import ATTEMPTS
from tests.support import make_df, read_table, to_sorted_tuples

SPLIT_FRACTIONS = {"train": 0.8, "validation": 0.1, "test": 0.1}


def test_split_fractions_hold_per_provider_country_and_month(spark, medium_dir):
    attempts = read_table(ATTEMPTS, medium_dir).to_pandas().assign(everything=1)
    splits = split_attempts(spark, medium_dir).toArrow().to_pandas()
    joined = attempts.merge(splits, on="row_id", validate="one_to_one")
    assert len(joined) == len(attempts)
    for key in ("everything", "psp", "country", joined.tmsp.dt.month):
        for _, group in joined.groupby(key):
            for name, fraction in SPLIT_FRACTIONS.items():
                error = abs((group.split_name == name).sum() - fraction * len(group))
                assert error <= 2.5 * math.sqrt(len(group)) + 1


def test_saved_vocabularies_encode_known_and_unseen_categories(spark, tmp_path):
    schema = "country string, card string, psp string"
    train_rows = [
        ("Germany", "Visa", "b"),
        ("Austria", "Visa", "b"),
        ("Switzerland", None, "a"),
    ]
    preparation.fit_vocabularies(make_df(spark, train_rows, schema), str(tmp_path))
    batch_df = make_df(
        spark, [("Switzerland", "Visa", "b"), ("Tuvalu", "Shells", "c")], schema
    )
    encoded_df = preparation.encode_attempts(batch_df, str(tmp_path))
    assert to_sorted_tuples(
        encoded_df.select("country_flags", "card_flags", "psp_label", "decoded_psp")
    ) == [
        ([0, 0], [], None, None),
        ([0, 1], [], 1, "b"),
    ]


def test_constant_feature_is_scaled_to_exactly_zero(spark, fees, tmp_path):
    rows = [(i, None, None, 0.1, 1, "UK_Card", 0, None) for i in range(147)]
    attempts = make_df(spark, rows, schemas.ATTEMPTS)
    published = preparation.fit_preprocessor(
        attempts, fees, str(tmp_path), publish_rows=True
    )
    assert set(to_sorted_tuples(published.read("prepared").drop("row_id"))) == {
        (0.0,) * 8
    }
