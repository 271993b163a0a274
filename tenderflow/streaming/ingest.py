"""Streaming ingestion of exports and updates into the attempts table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tenderflow.functions.outcomes import sum_columns
from tenderflow.operators.updates import apply_updates, winning_updates
from tenderflow.session import cached
from tenderflow.sources import csv_exports
from tenderflow.sources.incremental import IncrementalTable
from tenderflow.streaming.runner import start_foreach_batch

_LINE_STATUSES = ("skipped", "good", "bad")
_LINE_IDS_PER_BATCH = 2**40


class ExportLoader:
    """Loads incoming CSV exports into ``attempts``, ``rejected_lines`` and ``load_record``."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.output_dir = output_dir
        self.attempts = IncrementalTable(
            spark, f"{output_dir}/attempts", csv_exports.latest_attempts
        )
        self.rejected_lines = IncrementalTable(spark, f"{output_dir}/rejected_lines")
        self.load_record = IncrementalTable(
            spark, f"{output_dir}/load_record", _merge_load_records
        )

    def start(self, lines: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start ingesting a stream of numbered export lines, or one from ``watch_export_files``."""
        return start_foreach_batch(lines, self._load, self.output_dir, interval)

    def _load(self, lines: DataFrame, batch_id: int) -> None:
        if "line_id" not in lines.columns:
            lines = csv_exports.as_export_lines(lines, batch_id * _LINE_IDS_PER_BATCH)
        with cached(csv_exports.check_lines(lines)) as validated:
            self.rejected_lines.commit(batch_id, csv_exports.rejected_lines(validated))
            self.attempts.commit(batch_id, csv_exports.loaded_attempts(validated))
            self.load_record.commit(
                batch_id, _merge_load_records(_to_load_records(validated))
            )


def _to_load_records(validated: DataFrame) -> DataFrame:
    return validated.select(
        "file_name",
        *(
            (F.col("verdict") == name).cast("long").alias(f"{name}_lines")
            for name in _LINE_STATUSES
        ),
        F.col("success").eqNullSafe(1).cast("long").alias("successes"),
        F.col("tmsp").alias("first_tmsp"),
        F.col("tmsp").alias("last_tmsp"),
    )


def _merge_load_records(records: DataFrame) -> DataFrame:
    return records.groupBy("file_name").agg(
        *sum_columns(*(f"{name}_lines" for name in _LINE_STATUSES), "successes"),
        F.min("first_tmsp").alias("first_tmsp"),
        F.max("last_tmsp").alias("last_tmsp"),
    )


@dataclass(frozen=True)
class LiveAttempts:
    """A merge-on-read attempts table that receives upserts from a stream of updates.

    It is stored as the immutable base table ``history`` plus the latest update for each attempt.
    The cost of a micro-batch therefore depends on its updates rather than the table size, and a
    late-arriving stale update never overwrites a newer one.
    """

    history: DataFrame
    output_dir: str

    @property
    def winners(self) -> IncrementalTable:
        folder = f"{self.output_dir}/winning_updates"
        return IncrementalTable(self.history.sparkSession, folder, winning_updates)

    def start(self, updates: DataFrame, interval: str | None = None) -> StreamingQuery:
        return start_foreach_batch(updates, self.upsert, self.output_dir, interval)

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        self.winners.commit(batch_id, winning_updates(updates))

    def read(self) -> DataFrame:
        """Return the current state of all attempts, with the columns added by ``apply_updates``."""
        return apply_updates(self.history, self.winners.read())
