"""Queries that evaluate the logged suggestions of external routing models."""

from pyspark.sql import DataFrame, SparkSession

from tenderflow.operators import evaluation
from tenderflow.operators.fees import compute_overall_metrics
from tenderflow.plans.features import PRICED_ATTEMPTS_SQL
from tenderflow.sources.tables import ATTEMPTS, FEES, SUGGESTIONS


def _load_labeled_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    suggestions = SUGGESTIONS.read(spark, data_dir)
    attempts = ATTEMPTS.read(spark, data_dir)
    return evaluation.match_suggestions_to_attempts(suggestions, attempts)


LABELED_SUGGESTIONS_SQL = """
SELECT *, psp AS true_psp, (psp = suggested_psp)::INT AS hit
FROM (SELECT DISTINCT * FROM suggestion_log) JOIN payment_attempts USING (row_id)
WHERE psp IS NOT NULL AND suggested_psp IS NOT NULL
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count suggestions by model, true provider and suggested provider."""
    return evaluation.confusion_matrix(_load_labeled_suggestions(spark, data_dir))


CONFUSION_MATRIX_SQL = f"""
WITH judged AS ({LABELED_SUGGESTIONS_SQL}),
     classes AS (SELECT DISTINCT model_name, unnest([true_psp, suggested_psp]) AS name FROM judged)
SELECT model_name, true_psp, suggested_psp, count(suggestion_id) AS suggestions
FROM (SELECT model_name, t.name AS true_psp, s.name AS suggested_psp
      FROM classes t JOIN classes s USING (model_name))
LEFT JOIN judged USING (model_name, true_psp, suggested_psp) GROUP BY ALL
"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per model and provider, with their averages."""
    return evaluation.build_classification_report(
        _load_labeled_suggestions(spark, data_dir)
    )


CLASSIFICATION_REPORT_SQL = f"""
WITH classes AS (
    SELECT model_name, true_psp AS psp, suggestions AS hits, support::BIGINT AS support,
           coalesce(hits / nullif(named, 0), 0) AS p, coalesce(hits / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM (SELECT *, sum(suggestions) OVER (PARTITION BY model_name, true_psp) AS support,
                 sum(suggestions) OVER (PARTITION BY model_name, suggested_psp) AS named
          FROM ({CONFUSION_MATRIX_SQL}))
    WHERE true_psp = suggested_psp
)
SELECT model_name, 'class' AS row_kind, psp, p AS precision_value, r AS recall_value, f AS f1,
       support FROM classes
UNION ALL SELECT model_name, 'macro', NULL, avg(p), avg(r), avg(f), sum(support)::BIGINT
          FROM classes GROUP BY model_name
UNION ALL SELECT model_name, 'weighted', NULL, weighted_avg(p, support), weighted_avg(r, support),
                 weighted_avg(f, support), sum(support)::BIGINT FROM classes GROUP BY model_name
UNION ALL SELECT model_name, 'accuracy', NULL, avg(hit), avg(hit), avg(hit), count(*)
          FROM ({LABELED_SUGGESTIONS_SQL}) GROUP BY model_name
"""


def fee_adjusted_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by accuracy minus a penalty for the mean transaction fee."""
    metrics = compute_overall_metrics(
        ATTEMPTS.read(spark, data_dir), FEES.read(spark, data_dir)
    )
    mean_fee = metrics.select("mean_fee").scalar()
    return evaluation.rank_by_fee_adjusted_score(
        _load_labeled_suggestions(spark, data_dir), mean_fee
    )


FEE_ADJUSTED_SCORE_SQL = f"""
SELECT *, accuracy - 0.1 * mean_fee AS score,
       row_number() OVER (ORDER BY accuracy DESC, model_name)::INT AS model_rank
FROM (SELECT model_name, count(*) AS suggestions, avg(hit) AS accuracy,
             (SELECT avg(transaction_fee) FROM ({PRICED_ATTEMPTS_SQL})) AS mean_fee
      FROM ({LABELED_SUGGESTIONS_SQL}) GROUP BY model_name)
"""


def accuracy_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each model's accuracy by country, card and 3-D Secure setting."""
    return evaluation.accuracy_by_dimension(_load_labeled_suggestions(spark, data_dir))


ACCURACY_BY_DIMENSION_SQL = f"""
SELECT model_name, dimension, item, count(*) AS suggestions, avg(hit) AS accuracy,
       list_max(map_values(histogram(true_psp))) / count(*) AS majority_share
FROM (SELECT *, unnest(['country', 'card', 'secured_3d']) AS dimension,
             unnest([country, card, secured_3d::VARCHAR]) AS item
      FROM ({LABELED_SUGGESTIONS_SQL}))
WHERE item IS NOT NULL GROUP BY ALL
"""
