"""Document quality grading using ordinal regression on hashed text features.

Uses a cumulative-link model: P(grade >= g) = sigmoid(weights . features - threshold of g).
All grades share the same weights, and the thresholds increase with the grade.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderflow.llm.documents import sample_labelled_documents, make_text_udf
from tenderflow.llm.fitting import minimize, sigmoid
from tenderflow.llm.words import TokenizedTexts, combine_hashes

MAX_TRAINING_ROWS = 8_000
FEATURE_BUCKETS = 2**16

# Added to the word count when normalizing features, so very short texts give weak evidence.
_SMOOTHING_WORDS = 5


@dataclass(frozen=True)
class QualityModel:
    """Hashed feature weights, sorted grades, and the thresholds between adjacent grades."""

    weights: np.ndarray
    grades: tuple[float, ...]
    thresholds: tuple[float, ...]

    def merit(self, text: Column | str) -> Column:
        """Return the latent score compared with the thresholds, or -inf for text with no words."""
        weights = self.weights

        def score_batch(texts: list[str]) -> np.ndarray:
            words = TokenizedTexts(texts)
            word_scores = sum(
                weights[buckets] for buckets in _features(words, len(weights))
            )
            sums = np.bincount(words.rows, word_scores, len(texts))
            return np.where(
                words.counts > 0, sums / (words.counts + _SMOOTHING_WORDS), -np.inf
            )

        return make_text_udf(score_batch, "double")(text)

    def tail_probability(self, score: Column, min_grade: float) -> Column:
        """Return P(grade >= ``min_grade``), which is 1 if the model was fit without ratings."""
        num_lower_grades = sum(grade < min_grade for grade in self.grades)
        if num_lower_grades in (0, len(self.grades)):
            return F.lit(float(num_lower_grades == 0))
        return 1 / (1 + F.exp(self.thresholds[num_lower_grades - 1] - score))

    def expected_grade(self, score: Column) -> Column:
        expected = F.lit(self.grades[0] if self.grades else None).cast("double")
        for prev_grade, grade in zip(self.grades, self.grades[1:]):
            expected += (grade - prev_grade) * self.tail_probability(score, grade)
        return expected


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    num_buckets: int = FEATURE_BUCKETS,
    l2: float = 0.02,
) -> QualityModel:
    """Fit a quality model on ``ratings`` (``doc_id``, ``grade``). Grades may be any numbers.

    Samples at most ``max_training_rows`` rated documents by id hash. Executors convert each to a
    sparse vector of at most ``num_buckets`` features, so no text is collected to the driver.
    Ratings with a null value or no matching document are ignored. If a document has several
    ratings, the highest is used.
    """

    def vectorize(texts: list[str]) -> list:
        words = TokenizedTexts(texts)
        per_text = words.by_text(
            np.stack(_features(words, num_buckets), axis=1).astype(np.int32)
        )
        bucket_counts = (
            np.unique(features, return_counts=True) for features in per_text
        )
        return [
            (indices, (counts / (length + _SMOOTHING_WORDS)).astype(np.float32))
            for (indices, counts), length in zip(bucket_counts, words.counts)
        ]

    to_vector = make_text_udf(
        vectorize, "struct<buckets: array<int>, shares: array<float>>"
    )
    sample = sample_labelled_documents(docs, ratings, "grade", max_training_rows)
    train = sample.select(
        "doc_id", F.col("grade").cast("double"), to_vector("text").alias("vector")
    )
    train = train.select("doc_id", "grade", "vector.*").filter("size(buckets) > 0")
    train = train.toArrow().sort_by("doc_id")

    grades, levels = np.unique(train["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return QualityModel(np.zeros(num_buckets), tuple(grades.tolist()), ())
    lengths = pc.list_value_length(train["buckets"]).to_numpy()
    col_indices = pc.list_flatten(train["buckets"]).to_numpy().astype(np.intp)
    values = pc.list_flatten(train["shares"]).to_numpy()
    row_offsets = np.cumsum(lengths) - lengths

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:num_buckets]
        cutoff_params = params[num_buckets:]
        scores = np.add.reduceat(weights[col_indices] * values, row_offsets)
        loss, score_grad, cutoff_grad = ordinal_loss(scores, levels, cutoff_params)
        weight_grad = np.bincount(
            col_indices, np.repeat(score_grad, lengths) * values, num_buckets
        )
        return (
            loss + l2 / 2 * (params @ params),
            np.append(weight_grad, cutoff_grad) + l2 * params,
        )

    params = minimize(
        objective, np.zeros(num_buckets + len(grades) - 1), tolerance=1e-5
    )
    thresholds = _compute_thresholds(params[num_buckets:])
    return QualityModel(
        params[:num_buckets], tuple(grades.tolist()), tuple(thresholds.tolist())
    )


def grade_documents(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``expected_grade``, ``tail_probability`` and ``kept`` for each row.

    A row is kept if P(grade >= ``min_grade``) is at least ``min_probability``. Texts are scored
    without truncation, and null or empty texts get the lowest grade. Rows are scored independently,
    so null ids and duplicate rows are preserved, and empty input gives empty output. If the model
    was fit without ratings, the expected grade is null and all rows are kept.
    """
    scored = docs.select("doc_id", model.merit("text").alias("merit"))
    tail_prob = model.tail_probability(F.col("merit"), min_grade)
    return scored.select(
        "doc_id",
        model.expected_grade(F.col("merit")).alias("expected_grade"),
        tail_prob.alias("tail_probability"),
        (tail_prob >= min_probability).alias("kept"),
    )


def select_documents(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Filter to the rows ``grade_documents`` keeps, preserving all columns, without a shuffle."""
    return docs.filter(
        model.tail_probability(model.merit("text"), min_grade) >= min_probability
    )


def ordinal_loss(
    scores: np.ndarray, levels: np.ndarray, cutoff_params: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood and its gradients for ``scores`` and ``cutoff_params``."""
    edges = np.concatenate([[-np.inf], _compute_thresholds(cutoff_params), [np.inf]])
    p_ge = sigmoid(scores - edges[levels])
    p_gt = sigmoid(scores - edges[levels + 1])
    likelihood = np.maximum(p_ge - p_gt, 1e-15)
    lo_grad = p_ge * (1 - p_ge) / likelihood
    hi_grad = -p_gt * (1 - p_gt) / likelihood

    edge_grad = np.bincount(
        np.append(levels, levels + 1), np.append(lo_grad, hi_grad), len(edges)
    )
    cutoff_grad = np.cumsum(edge_grad[-2:0:-1])[::-1] * np.append(
        1.0, np.exp(cutoff_params[1:])
    )
    return -np.log(likelihood).sum(), -(lo_grad + hi_grad), cutoff_grad


def _compute_thresholds(cutoff_params: np.ndarray) -> np.ndarray:
    """Build thresholds from the first threshold and the log gaps, which guarantees their order."""
    return np.cumsum(np.append(cutoff_params[0], np.exp(cutoff_params[1:])))


def _features(words: TokenizedTexts, num_buckets: int) -> list[np.ndarray]:
    """Hash three features per word: the word, trailing punctuation, and case plus repetition."""
    punct = words.hash_between(words.ends, words.gap_ends())
    is_repeat = words.hashes == words.shifted(words.hashes, -1)
    shape = combine_hashes(
        words.kinds[words.starts], words.kinds[words.ends - 1], is_repeat
    )
    return [
        (h % np.uint64(num_buckets)).astype(np.intp)
        for h in (words.hashes, punct, shape)
    ]
