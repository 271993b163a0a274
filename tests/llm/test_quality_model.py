import numpy as np
import pytest

from tenderflow.llm.quality_model import (
    fit_quality_model,
    grade_documents,
    ordinal_loss,
    select_documents,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    row,
)
from tests.support import make_df

RATINGS_SCHEMA = "doc_id long, grade int"
GRADES = (1, 2, 3, 5)


def make_rated_text(doc_id: int) -> str:
    """Generate noisy text: the lower the grade, the more words have symbols appended."""
    noise_level = 3 - doc_id % 4
    words = generate_text(doc_id, 120).split()
    return " ".join(
        f"{word}###" if i % 4 < noise_level else word for i, word in enumerate(words)
    )


@pytest.fixture(scope="module")
def docs(spark):
    return documents(
        spark,
        [*(row(i, make_rated_text(i)) for i in range(400)), *make_edge_case_rows()],
    )


@pytest.fixture(scope="module")
def model(spark, docs):
    edge_cases = [(None, 1), (3, None), (3, 1), (9001, 5), (9007, 5), (777_777, 2)]
    ratings = make_df(
        spark, [*((i, GRADES[i % 4]) for i in range(300)), *edge_cases], RATINGS_SCHEMA
    )
    return fit_quality_model(docs, ratings, max_training_rows=200)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    point = rng.normal(size=13)
    levels = rng.integers(0, 4, 10)

    def loss(params):
        return ordinal_loss(params[:10], levels, params[10:])

    numeric_gradient = [
        (loss(point + step)[0] - loss(point - step)[0]) / 2e-6
        for step in np.eye(13) * 1e-6
    ]
    assert np.concatenate(loss(point)[1:]) == pytest.approx(numeric_gradient, abs=1e-5)


def test_predicts_grades_of_held_out_documents(docs, model):
    assert model.grades == GRADES
    assert list(model.thresholds) == sorted(model.thresholds)
    graded = grade_documents(
        docs.filter("doc_id BETWEEN 300 AND 399"), model, min_grade=3
    ).collect()
    assert len(graded) == 100
    for doc_id, expected_grade, _, is_kept in graded:
        assert expected_grade == pytest.approx(GRADES[doc_id % 4], abs=0.5)
        assert is_kept == (GRADES[doc_id % 4] >= 3)


def test_edge_case_rows_are_graded_independently_without_shuffle(spark, model):
    docs = documents(spark, make_edge_case_rows())
    graded = grade_documents(docs, model, min_grade=3).collect()
    assert [row[1:] for row in graded[:3]] == [(1.0, 0.0, False)] * 3
    selected_df = select_documents(docs, model, min_grade=3)
    assert selected_df.collect() == docs.collect()[3:]
    assert "Exchange" not in get_executed_plan(selected_df)
    assert grade_documents(docs.limit(0), model, min_grade=3).collect() == []


@pytest.mark.parametrize("ratings, grade", [([], None), ([(1, 4), (2, 4)], 4.0)])
def test_keeps_all_documents_with_fewer_than_two_distinct_grades(
    spark, docs, ratings, grade
):
    model = fit_quality_model(docs, make_df(spark, ratings, RATINGS_SCHEMA))
    graded = grade_documents(docs, model, min_grade=3).collect()
    assert {row[1:] for row in graded} == {(grade, 1.0, True)}
