"""Tests for toxicity scoring. The insults are invented words."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tenderflow.llm.segments import ExtremeValues, find_maximal_segments
from tenderflow.llm.toxicity import (
    Link,
    ToxicitySettings,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, row
from tests.support import make_df

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = "grobnik grobnika snarfle snarfled zugwump".split()


def reference_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    """Select the highest-scoring segment (the shortest on ties), then recurse on both sides."""
    spans = [(i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
    total, _, i, j = max(
        ((sum(scores[i:j]), i - j, i, j) for i, j in spans), default=(0,) * 4
    )
    if total <= 0:
        return []
    best = (offset + i, offset + j - 1, total)
    return [
        *reference_segments(scores[:i], offset),
        best,
        *reference_segments(scores[j:], offset + j),
    ]


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_reference_implementation(scores):
    assert find_maximal_segments(np.array(scores, float)) == reference_segments(scores)


def test_fit_recovers_extreme_value_distribution_parameters():
    rng = np.random.default_rng(0)
    lengths = rng.integers(50, 2000, 20_000)
    maxima = np.maximum(rng.gumbel(np.log(lengths) - 7) / 0.6, 0)
    fitted = ExtremeValues.fit(maxima, lengths)
    assert (fitted.log_rate, fitted.decay) == pytest.approx((-7, 0.6), rel=0.03)


def test_fit_recovers_link_function():
    rng = np.random.default_rng(0)
    link = Link(-9.0, 4.0, -3.0)
    surprisals = rng.exponential(8, 20_000) * rng.integers(0, 2, 20_000)
    fitted = Link.fit(surprisals, rng.random(20_000) < link.probability(surprisals))
    assert fitted.probability(surprisals) == pytest.approx(
        link.probability(surprisals), abs=0.02
    )


def make_labelled_text(doc_id: int) -> str:
    rng = random.Random(doc_id)
    words = generate_text(doc_id, 150).split()
    for _ in range(3 if doc_id % 8 == 0 else 0):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    near_duplicates = [
        row(2000 + i, f"{make_labelled_text(8)} quillon quarzet {i}") for i in range(40)
    ]
    docs = documents(
        spark,
        [
            *(row(i, make_labelled_text(i)) for i in range(600)),
            *near_duplicates,
            *make_edge_case_rows(),
        ],
    )
    labels = [(i, int(i % 8 == 0)) for i in range(600)] + [
        (doc[0], 1) for doc in near_duplicates
    ]
    labels += [
        (None, 1),
        (1, None),
        (8, 0),
        (9001, 1),
        (9002, 0),
        (9007, 0),
        (777_777, 1),
    ]
    return fit_toxicity_model(
        docs, make_df(spark, labels, LABELS_SCHEMA), ToxicitySettings(500)
    )


def test_classifies_held_out_documents(spark, model):
    docs = documents(spark, [row(i, make_labelled_text(i)) for i in range(1000, 1200)])
    scored = score_toxicity(docs, model).collect()
    assert [row.doc_id for row in scored if row.score >= 0.3] == list(
        range(1000, 1200, 8)
    )


def test_finds_all_toxic_passages_in_long_text(spark, model):
    passages = ["Grobnik, you snarfle zugwump", "SNARFLING grobniks and a zugwump"]
    text = f"😀 {generate_text(1, 60_000)} {passages[0]}! {generate_text(2, 60_000)} {passages[1]}"
    (scored,) = score_toxicity(documents(spark, [row(1, text)]), model).collect()
    assert [text[span.start : span.end] for span in scored.passages] == passages
    assert scored.score > 0.9


def test_toxic_near_duplicates_do_not_inflate_benign_word_scores(spark, model):
    docs = documents(spark, [row(1, "quillon quarzet " * 5), *make_edge_case_rows()])
    scored = score_toxicity(docs, model).collect()
    assert len(scored) == 1 + len(make_edge_case_rows())
    assert all(0 < row.score < 0.05 and row.passages == [] for row in scored)


def test_handles_empty_tables(spark):
    model = fit_toxicity_model(documents(spark, []), make_df(spark, [], LABELS_SCHEMA))
    assert score_toxicity(documents(spark, []), model).collect() == []
    assert (
        score_toxicity(documents(spark, [row(1, "grobnik")]), model).first().score
        < 0.05
    )
