"""Atomic, versioned job output.

A job writes its tables and models to a new directory ``<output>/v<number>-<token>`` and adds a
``_PUBLISHED`` marker on success. Readers use the latest published version. A rerun therefore
replaces the output atomically, an interrupted run leaves the previous output in place, and a job
can read the version it is replacing. Nothing is renamed or deleted, so this is also safe on object
stores.
"""

import hashlib
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tenderflow.session import resolve_hadoop_path, run_concurrently

_PUBLISHED_MARKER = "_PUBLISHED"
_VERSION_PATH_PATTERN = re.compile(r"/(v(\d{8,})-[0-9a-f]{8})[,}]")


@dataclass(frozen=True)
class Version:
    """The output directory of a single run, containing named tables, files and models."""

    spark: SparkSession
    path: str
    number: int
    _written: dict[str, StructType] = field(
        default_factory=dict, compare=False, repr=False
    )

    def location(self, name: str) -> str:
        return f"{self.path}/{name}"

    def read(self, name: str) -> DataFrame:
        """Read a table from this version, skipping schema inference if this instance wrote it."""
        reader = self.spark.read
        if name in self._written:
            reader = reader.schema(self._written[name])
        return reader.parquet(self.location(name))

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and read it back, so downstream steps use the stored data."""
        df.write.partitionBy(*partition_by).parquet(self.location(name))
        self._written[name] = df.schema
        return self.read(name)

    def write_parts(
        self, name: str, df: DataFrame, column: str, values: Sequence[str]
    ) -> None:
        """Write a table partitioned by a low-cardinality ``column`` with path-safe ``values``.

        This scans ``df`` once per value, avoiding the per-task sort that ``partition_by`` requires.
        """
        for value in values:
            partition = df.filter(df[column] == value).drop(column)
            partition.write.parquet(self.location(f"{name}/{column}={value}"))
        self._written[name] = df.schema

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Call ``write`` for several tables concurrently."""
        writes = (partial(self.write, name, df) for name, df in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def has(self, name: str) -> bool:
        """Return whether this version contains a table, model or marker with the given name."""
        file_system, path = resolve_hadoop_path(self.spark, self.location(name))
        return file_system.exists(path)

    def mark(self, name: str) -> None:
        """Create an empty marker file, which can be checked with ``has``."""
        file_system, path = resolve_hadoop_path(self.spark, self.location(name))
        file_system.create(path, False).close()

    def is_published(self) -> bool:
        return self.has(_PUBLISHED_MARKER)


def build_lineage_marker(*inputs: object) -> str:
    """Return a marker name that identifies a version's ``inputs`` by a hash of their ``repr``."""
    return f"_FROM-{hashlib.sha256(repr(inputs).encode()).hexdigest()[:32]}"


@contextmanager
def new_version(
    spark: SparkSession, folder: str, number: int | None = None
) -> Iterator[Version]:
    """Yield a new, empty version and publish it if the ``with`` block succeeds."""
    if number is None:
        number = (
            max((version.number for version in list_versions(spark, folder)), default=0)
            + 1
        )
    version = Version(spark, f"{folder}/v{number:08d}-{uuid.uuid4().hex[:8]}", number)
    yield version
    version.mark(_PUBLISHED_MARKER)


def publish(folder: str, **tables: DataFrame) -> Version:
    """Write the given tables to a new version and publish it."""
    with new_version(next(iter(tables.values())).sparkSession, folder) as version:
        version.write_all(**tables)
    return version


def list_versions(spark: SparkSession, folder: str) -> list[Version]:
    """List all versions in ``folder``, newest first, including unpublished ones."""
    file_system, path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    # Fetch the listing from the JVM as one string: a long-running stream has thousands of versions.
    apache = spark._jvm.org.apache
    paths = apache.hadoop.fs.FileUtil.stat2Paths(file_system.listStatus(path))
    listing = apache.commons.lang3.ArrayUtils.toString(paths)
    versions = (
        Version(spark, f"{folder}/{name}", int(number))
        for name, number in _VERSION_PATH_PATTERN.findall(listing)
    )
    return sorted(
        versions, key=lambda version: (version.number, version.path), reverse=True
    )


def find_current_version(spark: SparkSession, folder: str) -> Version | None:
    """Return the latest published version in ``folder``, or ``None`` if there is none."""
    return next(filter(Version.is_published, list_versions(spark, folder)), None)


def get_current_version(spark: SparkSession, folder: str) -> Version:
    """Return the latest published version in ``folder``, or raise ``FileNotFoundError``."""
    version = find_current_version(spark, folder)
    if version is None:
        raise FileNotFoundError(f"Nothing has been published in {folder}")
    return version
