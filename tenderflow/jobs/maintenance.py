"""Jobs that apply late and corrected attempts to stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderflow.operators.history import attempt_versions
from tenderflow.operators.refresh import build_retry_feature_table, compute_upsert_rows
from tenderflow.operators.shaping import get_latest_per_key
from tenderflow.operators.updates import apply_updates, winning_updates
from tenderflow.sources.incremental import IncrementalTable
from tenderflow.sources.versions import (
    Version,
    get_current_version,
    find_current_version,
    publish,
)


def merge_updates(target: DataFrame, updates: DataFrame, output_dir: str) -> Version:
    """Upsert ``updates`` and publish ``attempts``. ``target`` may be the version being replaced."""
    return publish(output_dir, attempts=apply_updates(target, winning_updates(updates)))


def keep_versions(attempts: DataFrame, updates: DataFrame, output_dir: str) -> Version:
    """Publish ``attempt_versions``, the history table used to rebuild point-in-time snapshots."""
    return publish(output_dir, attempt_versions=attempt_versions(attempts, updates))


class RetryFeatureTable:
    """Merge-on-read table of retry features: an immutable base plus subsequent upserts."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._base_dir = f"{path}/base"
        self._upserts = IncrementalTable(
            spark,
            f"{path}/upserts",
            lambda df: get_latest_per_key(df, ["row_id"], ["refresh"]),
        )

    def refresh(self, attempts: DataFrame, updates: DataFrame) -> DataFrame:
        """Upsert the rows affected by ``updates`` and return those with new or changed features.

        ``attempts`` is read only to build the base table on the first call.
        """
        if find_current_version(self._spark, self._base_dir) is None:
            publish(self._base_dir, retry_features=build_retry_feature_table(attempts))
        commit_id = self._upserts.commit_count()
        upserts = compute_upsert_rows(self.read(), updates).withColumn(
            "refresh", F.lit(commit_id)
        )
        self._upserts.commit(commit_id, upserts)
        written = self._upserts.unmerged(before=commit_id + 1).filter(
            F.col("refresh") == commit_id
        )
        return written.filter("change_kind IS NOT NULL").drop("refresh")

    def read(self) -> DataFrame:
        """Return all features. ``change_kind`` marks rows added or changed by the last refresh."""
        base = get_current_version(self._spark, self._base_dir).read("retry_features")
        base = base.withColumn("change_kind", F.lit(None).cast("string"))
        refresh_count = self._upserts.commit_count()
        if not refresh_count:
            return base
        change_kind = F.when(
            F.col("refresh") == refresh_count - 1, F.col("change_kind")
        )
        upserted = (
            self._upserts.read().withColumn("change_kind", change_kind).drop("refresh")
        )
        return base.join(upserted, "row_id", "anti").unionByName(upserted)
