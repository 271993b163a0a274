"""Data quality checks on the attempts table."""

from pyspark.sql import DataFrame, SparkSession

from tenderflow.operators import quality
from tenderflow.plans.features import PRICED_ATTEMPTS_SQL
from tenderflow.sources.tables import ATTEMPTS, FEES


def double_logged_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspected duplicate attempts logged under different IDs, with their excess fees."""
    return quality.find_duplicate_attempts(
        ATTEMPTS.read(spark, data_dir), FEES.read(spark, data_dir)
    )


DUPLICATE_ATTEMPTS_SQL = f"""
SELECT min(row_id) AS first_row_id, max(row_id) AS last_row_id, count(*) AS times_logged,
       tmsp, country, amount, success, psp, secured_3d, card,
       sum(transaction_fee) - max(transaction_fee) AS excess_fee
FROM ({PRICED_ATTEMPTS_SQL}) WHERE tmsp IS NOT NULL AND country IS NOT NULL AND amount IS NOT NULL
GROUP BY ALL HAVING times_logged > 1
"""


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find variants of the most frequent country, provider and card spellings.

    A variant differs only by case or by leading or trailing spaces.
    """
    return quality.find_spelling_variants(ATTEMPTS.read(spark, data_dir))


SPELLING_VARIANTS_SQL = """
SELECT *, first(item) OVER (PARTITION BY dimension, lower(trim(item, ' '))
                            ORDER BY attempts DESC, item) AS usual_spelling
FROM (SELECT dimension, item, count(*) AS attempts
      FROM payment_attempts UNPIVOT (item FOR dimension IN (country, psp, card)) GROUP BY ALL)
QUALIFY item <> usual_spelling
"""
