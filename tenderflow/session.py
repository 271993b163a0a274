"""SparkSession configuration and utilities shared across jobs."""

import contextvars
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = 200 * 2**20

_BYTES_PER_HASH_ENTRY = 64
_scoped_scratch_dirs = contextvars.ContextVar[list[str] | None](
    "scope_folders", default=None
)


def create_session_builder(app_name: str = "tenderflow") -> SparkSession.Builder:
    """Return a builder with library defaults. Master and resources come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
        # Recording a Python call site for every column expression triples the time to build a plan.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions, before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location on any Spark-writable store."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path under ``spark.checkpoint.dir``, accessible to all executors.

    Without a checkpoint directory, a local session falls back to a temporary directory and a
    cluster session raises ``ValueError``.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tenderflow-"))
        root = sc.getCheckpointDir()
    scratch_dir = f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    if (scoped_dirs := _scoped_scratch_dirs.get()) is not None:
        scoped_dirs.append(scratch_dir)
    return scratch_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch directories created within the ``with`` block.

    Directories created outside a scope are kept, because a returned DataFrame may still read them.
    """
    scoped_dirs: list[str] = []
    token = _scoped_scratch_dirs.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for scratch_dir in scoped_dirs:
            file_system, path = resolve_hadoop_path(spark, scratch_dir)
            file_system.delete(path, True)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back to avoid recomputation."""
    path = new_scratch_dir(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def broadcast_if_small(lookup: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint if the lookup table's estimated size is within ``max_bytes``.

    Larger tables fall back to a shuffle join. Join keys such as the provider are low-cardinality
    and skewed, so this does not rely on the session's auto-broadcast threshold.
    """
    row_bytes = F.octet_length(F.struct("*").cast("string")) + _BYTES_PER_HASH_ENTRY
    estimated_bytes = lookup.agg(F.sum(row_bytes)).first()[0] or 0
    limit = MAX_BROADCAST_BYTES if max_bytes is None else max_bytes
    return F.broadcast(lookup) if estimated_bytes <= limit else lookup


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], object], limit: int = 8
) -> list:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(limit) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
        return [future.result() for future in futures]
