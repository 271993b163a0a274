"""Attempt version history (SCD Type 2) and point-in-time queries."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderflow.operators.key_filter import split_by_keys
from tenderflow.operators.ordering import scan_in_order
from tenderflow.operators.shaping import get_latest_per_key
from tenderflow.schemas import ATTEMPT_COLUMNS
from tenderflow.session import materialize

_VERSION_ORDER = ("row_id", "is_update", "valid_from")


def attempt_versions(attempts: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per version, valid over ``[valid_from, valid_to)``; null means unbounded.

    The stored attempt is the first version. Updates to an attempt with the same timestamp are
    deduplicated by keeping the highest ``update_id``, and no-op updates do not create a version.
    Only updated attempts are sorted, in balanced slices, so an attempt can have any number of
    updates.
    """
    deduped_df = get_latest_per_key(updates, ["row_id", "received_at"], ["update_id"])
    deduped_df = materialize(
        deduped_df.withColumnRenamed("received_at", "valid_from"), "timed-updates"
    )
    updated_df, unchanged_df = split_by_keys(
        attempts.select(*ATTEMPT_COLUMNS), deduped_df, "row_id"
    )

    states_df = deduped_df.unionByName(updated_df, allowMissingColumns=True)
    states_df = materialize(
        states_df.withColumn("is_update", F.isnotnull("update_id")), "states"
    )
    lagged_df = scan_in_order(states_df, _VERSION_ORDER, previous=ATTEMPT_COLUMNS)
    changes_df = lagged_df.filter(
        ~F.struct(*ATTEMPT_COLUMNS).eqNullSafe(F.col("previous"))
    )
    changes_df = materialize(
        changes_df.drop("previous").withColumn("version_no", F.lit(1)), "changes"
    )

    numbered_df = scan_in_order(
        changes_df, _VERSION_ORDER, group=["row_id"], running={"version_no": F.sum}
    )
    reversed_df = scan_in_order(
        materialize(numbered_df, "versions"),
        _VERSION_ORDER,
        previous=_VERSION_ORDER,
        reverse=True,
    )
    valid_to = F.when(
        F.col("previous.row_id") == F.col("row_id"), F.col("previous.valid_from")
    )
    unchanged_df = unchanged_df.withColumn("version_no", F.lit(1))
    versions = reversed_df.withColumn("valid_to", valid_to)
    return versions.unionByName(unchanged_df, allowMissingColumns=True).select(
        "row_id",
        F.col("version_no").cast("int"),
        *ATTEMPT_COLUMNS[1:],
        "update_id",
        "valid_from",
        "valid_to",
    )


def attempts_as_of(versions: DataFrame, as_of: datetime | str) -> DataFrame:
    """Return the version of each attempt that was current at the wall-clock time ``as_of``."""
    as_of_ts = F.lit(str(as_of)).cast("timestamp_ntz")
    has_started = F.isnull("valid_from") | (F.col("valid_from") <= as_of_ts)
    not_expired = F.isnull("valid_to") | (F.col("valid_to") > as_of_ts)
    return versions.filter(has_started & not_expired).select(*ATTEMPT_COLUMNS)
