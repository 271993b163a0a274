"""Merge-on-read Parquet tables that streaming jobs update by appending changes."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderflow.sources.versions import (
    Version,
    find_current_version,
    list_versions,
    new_version,
)

COMPACTION_INTERVAL = 16

_ROWS_TABLE = "rows"


@dataclass(frozen=True)
class IncrementalTable:
    """A merge-on-read table: ``merge`` applied to the union of its commits, numbered from 0.

    ``merge`` must be associative and preserve the schema, such as "latest row per key" or "sum per
    key". The default is append-only.

    Compaction is tiered: by default, every 16th commit is compacted with the previous 15, every
    256th with the previous 255, and so on. Readers therefore open few directories, and each row is
    rewritten only a logarithmic number of times. Compacted commits are sorted by ``cluster_by``,
    so filters on that column can skip most of their data.

    Only one writer at a time is supported. It lists the table directory on startup and then caches
    the version metadata it needs.
    """

    spark: SparkSession
    folder: str
    merge: Callable[[DataFrame], DataFrame] = lambda df: df
    fold_every: int = COMPACTION_INTERVAL
    cluster_by: str | None = None
    _known: dict[int, Version] = field(default_factory=dict, compare=False, repr=False)
    _last_written: list[int] = field(default_factory=list, compare=False, repr=False)

    def commit(self, commit_id: int, changes: DataFrame) -> None:
        """Write ``changes``, which must already be merged. Idempotent per ``commit_id``."""
        if commit_id - 1 not in self._last_written and commit_id < self.commit_count():
            # A replayed micro-batch saves its streaming state only if its rows are consumed.
            changes.write.format("noop").mode("append").save()
            return
        if versions_to_compact := self._holders(
            self._first_commit_in(commit_id), commit_id
        ):
            changes = self.merge(changes.unionByName(self._union(versions_to_compact)))
            changes = changes.orderBy(self.cluster_by) if self.cluster_by else changes
        with new_version(self.spark, self.folder, commit_id) as version:
            changes.write.parquet(version.location(_ROWS_TABLE))
        self._known[commit_id], self._last_written[:] = version, [commit_id]
        for stale_id in self._known.keys() - {
            commit_id,
            *self._holder_numbers(0, commit_id),
        }:
            self._known.pop(stale_id)

    def read(self) -> DataFrame:
        """Read the table as of its latest commit."""
        versions = self._holders(0, self.commit_count())
        return (
            self.merge(self._union(versions))
            if len(versions) > 1
            else self._union(versions)
        )

    def unmerged(self, before: int) -> DataFrame:
        """Return unmerged changes from commits earlier than ``before``.

        Callers can filter the result first to ``merge`` only a subset.
        """
        return self._union(self._holders(0, before))

    def unmerged_near(self, df: DataFrame, column: str, before: int) -> DataFrame:
        """Return unmerged changes within the min/max range of ``column`` in ``df``.

        Parquet predicate pushdown skips files outside that range.
        """
        min_value, max_value = df.agg(F.min(column), F.max(column)).first()
        return self.unmerged(before).filter(
            F.col(column).between(F.lit(min_value), F.lit(max_value))
        )

    def superseded(self) -> list[str]:
        """List the directories not needed by new readers or by a replay of the latest commit."""
        count = self.commit_count()
        active_versions = {*self._holders(0, count), *self._holders(0, count - 1)}
        versions = list_versions(self.spark, self.folder)
        return [
            v.path for v in versions if v.number < count and v not in active_versions
        ]

    def commit_count(self) -> int:
        latest = find_current_version(self.spark, self.folder)
        return latest.number + 1 if latest else 0

    def _first_commit_in(self, commit_id: int) -> int:
        """Return the ID of the earliest commit included in the stored commit ``commit_id``."""
        span = 1
        while (commit_id + 1) % (span * self.fold_every) == 0:
            span *= self.fold_every
        return commit_id + 1 - span

    def _holder_numbers(self, start: int, stop: int) -> set[int]:
        """Return the minimal set of stored commit IDs covering [start, stop) without overlap."""
        commit_ids = set()
        while stop > start:
            commit_ids.add(stop - 1)
            stop = self._first_commit_in(stop - 1)
        return commit_ids

    def _holders(self, start: int, stop: int) -> list[Version]:
        commit_ids, versions_by_id = self._holder_numbers(start, stop), dict(
            self._known
        )
        if commit_ids - versions_by_id.keys():
            versions = list_versions(self.spark, self.folder)
            versions_by_id |= {
                v.number: v
                for v in versions
                if v.number in commit_ids and v.is_published()
            }
            self._known.update(versions_by_id)
        if missing := commit_ids - versions_by_id.keys():
            raise FileNotFoundError(
                f"Commits {sorted(missing)} are missing from {self.folder}"
            )
        return [
            versions_by_id[commit_id] for commit_id in sorted(commit_ids, reverse=True)
        ]

    def _union(self, versions: list[Version]) -> DataFrame:
        if not versions:
            raise FileNotFoundError(f"Nothing has been committed to {self.folder}")
        return self.spark.read.parquet(
            *(version.location(_ROWS_TABLE) for version in versions)
        )
