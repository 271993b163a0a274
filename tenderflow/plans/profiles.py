"""Queries that profile the attempts table and its amount distribution."""

from pyspark.sql import DataFrame, SparkSession

from tenderflow.operators import profiling
from tenderflow.operators.amounts import AmountBoxes, AmountSpread
from tenderflow.sources.tables import ATTEMPTS


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and the null and non-null counts of each attempt column."""
    return profiling.profile_columns(ATTEMPTS.read(spark, data_dir))


COLUMN_PROFILE_SQL = """
SELECT *, row_count - filled_count AS null_count FROM (
    SELECT unnest(['row_id', 'tmsp', 'country', 'amount',
                   'success', 'psp', 'secured_3d', 'card']) AS column_name,
           unnest(range(1, 9))::INT AS column_no,
           unnest(['bigint', 'timestamp_ntz', 'string', 'double',
                   'int', 'string', 'int', 'string']) AS data_type,
           count(*) AS row_count,
           unnest([count(row_id), count(tmsp), count(country), count(amount),
                   count(success), count(psp), count(secured_3d), count(card)]) AS filled_count
    FROM payment_attempts)
"""


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles of each numeric attempt column."""
    return profiling.describe_numeric(ATTEMPTS.read(spark, data_dir))


_NUMERIC_COLUMNS = ["row_id", "amount", "success", "secured_3d"]

NUMERIC_VALUES_SQL = f"""
SELECT row_id, unnest({_NUMERIC_COLUMNS}) AS column_name,
       unnest([row_id, amount, success, secured_3d]::DOUBLE[]) AS value
FROM payment_attempts
"""

NUMERIC_SUMMARY_SQL = f"""
SELECT column_name, count(value) AS value_count, avg(value) AS mean_value,
       stddev_samp(value) AS std_value, min(value) AS min_value, quantile_cont(value, 0.25) AS q1,
       median(value) AS median_value, quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM ({NUMERIC_VALUES_SQL}) GROUP BY column_name
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the numeric attempt columns."""
    return profiling.correlation_matrix(ATTEMPTS.read(spark, data_dir))


CORRELATION_MATRIX_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY column_a ORDER BY correlation DESC, column_b)::INT
          AS partner_rank
FROM (SELECT column_a, unnest({_NUMERIC_COLUMNS}) AS column_b
      FROM unnest({_NUMERIC_COLUMNS}) names(column_a)),
LATERAL (SELECT count(a.value + b.value) AS pair_count,
                nullif(corr(a.value, b.value), 'NaN') AS correlation
         FROM ({NUMERIC_VALUES_SQL}) a JOIN ({NUMERIC_VALUES_SQL}) b USING (row_id)
         WHERE a.column_name = column_a AND b.column_name = column_b)
"""


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of amounts with 30 equal-width bins."""
    return AmountSpread.measure(ATTEMPTS.read(spark, data_dir)).histogram()


AMOUNT_HISTOGRAM_SQL = """
WITH bins AS (
    SELECT min(amount) - if(min(amount) = max(amount), 0.5, 0) AS lo,
           max(amount) + if(min(amount) = max(amount), 0.5, 0) AS hi,
           unnest(range(30))::INT AS bin_no
    FROM payment_attempts HAVING count(amount) > 0
)
SELECT bin_no, lo + bin_no * (hi - lo) / 30 AS bin_start,
       lo + (bin_no + 1) * (hi - lo) / 30 AS bin_end,
       (SELECT count(amount) FROM payment_attempts
        WHERE least(floor(30 * (amount - lo) / (hi - lo)), 29) = bin_no) AS attempts
FROM bins
"""


def amount_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a Gaussian kernel density estimate to overlay on the amount histogram."""
    return AmountSpread.measure(ATTEMPTS.read(spark, data_dir)).density()


AMOUNT_DENSITY_SQL = """
WITH grid AS (
    SELECT *, lo + point_no * span / 199 AS amount_at FROM (
        SELECT count(amount) AS n, min(amount) AS lo, max(amount) - min(amount) AS span,
               stddev_samp(amount) * pow(count(amount), -0.2) AS h,
               unnest(range(200))::INT AS point_no
        FROM payment_attempts HAVING min(amount) < max(amount))
), curve AS (
    SELECT *, (SELECT avg(exp(-pow((amount_at - amount) / h, 2) / 2)) FROM payment_attempts)
              / (h * sqrt(2 * pi())) AS height
    FROM grid
)
SELECT point_no, amount_at, if(height < 1e-12, 0, height) AS density,
       density * n * span / 30 AS scaled_density
FROM curve
"""


def amount_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amount quartiles, whiskers and outlier counts for successful and failed attempts."""
    return AmountBoxes.measure(ATTEMPTS.read(spark, data_dir)).statistics()


FENCED_AMOUNTS_SQL = """
SELECT row_id, success, amount,
       quantile_cont(amount, 0.25) OVER (PARTITION BY success) AS q1,
       quantile_cont(amount, 0.75) OVER (PARTITION BY success) AS q3,
       q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
FROM payment_attempts WHERE success IS NOT NULL AND amount IS NOT NULL
"""

AMOUNT_BOX_STATS_SQL = f"""
SELECT success, count(*) AS attempts, q1, median(amount) AS median_amount, q3,
       least(min(amount) FILTER (amount >= low_fence), q1) AS low_whisker,
       greatest(max(amount) FILTER (amount <= high_fence), q3) AS high_whisker,
       count(*) FILTER (amount < low_fence) AS low_outliers,
       count(*) FILTER (amount > high_fence) AS high_outliers
FROM ({FENCED_AMOUNTS_SQL}) GROUP BY success, q1, q3
"""


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attempts whose amount is an outlier for their outcome under the 1.5 * IQR rule."""
    return AmountBoxes.measure(ATTEMPTS.read(spark, data_dir)).outliers()


AMOUNT_OUTLIERS_SQL = f"""
SELECT row_id, success, amount, if(amount < low_fence, 'low', 'high') AS side,
       if(amount < low_fence, low_fence, high_fence) AS fence
FROM ({FENCED_AMOUNTS_SQL}) WHERE amount NOT BETWEEN low_fence AND high_fence
"""
