"""Queries that apply late-arriving attempts and corrections."""

from pyspark.sql import DataFrame, SparkSession

from tenderflow.jobs import maintenance
from tenderflow.operators.refresh import RETRY_FEATURES
from tenderflow.plans.features import RETRY_FLAGS_SQL, RETRY_HISTORY_SQL
from tenderflow.session import new_scratch_dir
from tenderflow.sources.tables import ATTEMPTS, UPDATES


def merge_attempt_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all updates into the attempts table and return it with each row's merge action."""
    attempts = ATTEMPTS.read(spark, data_dir)
    updates = UPDATES.read(spark, data_dir)
    output = maintenance.merge_updates(
        attempts, updates, new_scratch_dir(spark, "merged")
    )
    return output.read("attempts").drop("received_at")


LATEST_UPDATES_SQL = """
FROM attempt_updates
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY received_at DESC, update_id DESC) = 1
"""

MERGED_ATTEMPTS_SQL = f"""
SELECT u.* EXCLUDE (update_id, received_at), update_id,
       CASE WHEN a.row_id IS NULL THEN 'inserted'
            WHEN (u.tmsp, u.country, u.amount, u.success, u.psp, u.secured_3d, u.card)
                 IS DISTINCT FROM
                 (a.tmsp, a.country, a.amount, a.success, a.psp, a.secured_3d, a.card)
            THEN 'updated' ELSE 'unchanged' END AS merge_action
FROM ({LATEST_UPDATES_SQL}) u LEFT JOIN payment_attempts a USING (row_id)
UNION ALL
SELECT *, NULL, 'unchanged' FROM payment_attempts ANTI JOIN attempt_updates USING (row_id)
"""


def refresh_retry_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored retry features and return the attempts with new or changed features."""
    attempts = ATTEMPTS.read(spark, data_dir)
    updates = UPDATES.read(spark, data_dir)
    table = maintenance.RetryFeatureTable(
        spark, new_scratch_dir(spark, "retry-features")
    )
    return table.refresh(attempts, updates).select(
        "row_id", "change_kind", *RETRY_FEATURES
    )


RETRY_FEATURES_SQL = f"""
SELECT row_id, is_retry, retry_count, time_since_first_attempt
FROM ({RETRY_FLAGS_SQL}) JOIN ({RETRY_HISTORY_SQL}) USING (row_id)
"""

RETRY_FEATURE_CHANGES_SQL = f"""
WITH merged AS ({MERGED_ATTEMPTS_SQL}),
     refreshed AS (WITH payment_attempts AS (FROM merged) {RETRY_FEATURES_SQL})
SELECT row_id,
       if(row_id IN (SELECT row_id FROM payment_attempts), 'changed', 'new') AS change_kind,
       is_retry, retry_count, time_since_first_attempt
FROM (FROM refreshed EXCEPT ({RETRY_FEATURES_SQL}))
"""


def attempt_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each attempt, for point-in-time reporting."""
    attempts = ATTEMPTS.read(spark, data_dir)
    updates = UPDATES.read(spark, data_dir)
    output = maintenance.keep_versions(
        attempts, updates, new_scratch_dir(spark, "versions")
    )
    return output.read("attempt_versions")


ATTEMPT_VERSIONS_SQL = """
WITH states AS (
    FROM payment_attempts
    UNION ALL BY NAME
    (FROM attempt_updates
     QUALIFY row_number() OVER (PARTITION BY row_id, received_at ORDER BY update_id DESC) = 1)
), changes AS (
    SELECT * FROM (
        SELECT *, (row_id, tmsp, country, amount, success, psp, secured_3d, card) AS state
        FROM states)
    QUALIFY state IS DISTINCT FROM
            lag(state) OVER (PARTITION BY row_id ORDER BY received_at NULLS FIRST)
)
SELECT row_id, (row_number() OVER in_time)::INT AS version_no,
       tmsp, country, amount, success, psp, secured_3d, card,
       update_id, received_at AS valid_from, lead(received_at) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY row_id ORDER BY received_at NULLS FIRST)
"""
