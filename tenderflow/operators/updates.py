"""Upserts of late-arriving and corrected attempts. Each update is a full record of one attempt."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderflow.operators.key_filter import sift
from tenderflow.operators.shaping import get_latest_per_key
from tenderflow.schemas import ATTEMPT_COLUMNS, UPDATES

# Among updates to the same attempt, the one that sorts highest by these columns takes precedence.
PRECEDENCE_COLUMNS = ("received_at", "update_id")


def winning_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each attempt, breaking ties by highest ``update_id``."""
    return get_latest_per_key(updates, ["row_id"], PRECEDENCE_COLUMNS)


def new_attempts(target: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Return the rows of ``latest_updates`` whose ``row_id`` is not in ``target``."""
    existing_keys = target.select("row_id").join(latest_updates, "row_id", "semi")
    return latest_updates.join(existing_keys, "row_id", "anti")


def add_precedence_columns(target: DataFrame) -> DataFrame:
    """Add any missing ``PRECEDENCE_COLUMNS`` as nulls, for tables that were never updated."""
    missing_columns = [
        name for name in PRECEDENCE_COLUMNS if name not in target.columns
    ]
    return target.withColumns(
        {name: F.lit(None).cast(UPDATES[name].dataType) for name in missing_columns}
    )


def apply_updates(target: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Upsert ``latest_updates``, one per ``row_id``, into a table with some or all attempt columns.

    An update overwrites those columns, even with nulls; other target columns are preserved. Each
    row retains the ``PRECEDENCE_COLUMNS`` of its last update, so later merges ignore stale updates.
    ``merge_action`` records the result of this merge: ``inserted``, ``updated`` or ``unchanged``.

    A full outer join would always shuffle the target table. Instead, only rows that may have an
    update are joined, even when the updates are too large to broadcast.
    """
    target = add_precedence_columns(target).drop("merge_action")
    value_columns = [
        name for name in target.columns if name in ATTEMPT_COLUMNS and name != "row_id"
    ]
    update_columns = [*value_columns, *PRECEDENCE_COLUMNS]
    update = F.col("update")
    is_newer = F.struct(*(update[name] for name in PRECEDENCE_COLUMNS)) > F.struct(
        *PRECEDENCE_COLUMNS
    )
    has_changes = F.struct(*(update[name] for name in value_columns)) != F.struct(
        *value_columns
    )
    action = F.when(F.col("applies") & has_changes, "updated").otherwise("unchanged")
    candidates, unmatched = sift(target, latest_updates, "row_id")
    merged = (
        candidates.join(
            latest_updates.select("row_id", F.struct(*update_columns).alias("update")),
            "row_id",
            "left",
        )
        .withColumn("applies", update.isNotNull() & is_newer)
        .withColumn("merge_action", action)
        .withColumns(
            {
                name: F.expr(f"if(applies, update.{name}, {name})")
                for name in update_columns
            }
        )
        .select(*target.columns, "merge_action")
    )
    inserted = new_attempts(candidates, latest_updates).select(
        "row_id", *update_columns, F.lit("inserted").alias("merge_action")
    )
    unchanged = unmatched.withColumn("merge_action", F.lit("unchanged"))
    return merged.unionByName(unchanged).unionByName(inserted, allowMissingColumns=True)
