"""Commands that show or export a named query's result or a job's output table."""

import inspect

from pyspark.sql import DataFrame

from tenderflow.cli.catalog import get_named_queries
from tenderflow.jobs.maintenance import RetryFeatureTable
from tenderflow.session import resolve_hadoop_path
from tenderflow.sources.incremental import IncrementalTable
from tenderflow.sources.versions import Version, get_current_version, publish
from tenderflow.streaming import monitors, scoring
from tenderflow.streaming.ingest import ExportLoader
from tenderflow.streaming.runner import CHECKPOINT_FOLDER

_SHOWN_ROWS = 50

# Readers for incrementally updated tables. Each takes the session and the output directory.
_LIVE_TABLES = {
    "live_attempts": lambda *args: ExportLoader(*args).attempts.read(),
    "live_rejected_lines": lambda *args: ExportLoader(*args).rejected_lines.read(),
    "live_answers": lambda *args: scoring.LatestModelScorer(*args).answers.read(),
    "load_record": lambda *args: ExportLoader(*args).load_record.read(),
    "hourly_stats": lambda *args: monitors.HourlyProviderStats(*args).read(),
    "retry_features": lambda *args: RetryFeatureTable(*args).read(),
    "retry_state": lambda *args: monitors.RetryState(*args).read(),
    "failed_purchases": lambda *args: monitors.FailedPurchases(*args).read(),
    "request_quality": lambda *args: monitors.RequestQuality(*args).read(),
    "model_accuracy": lambda *args: monitors.ModelAccuracy(*args).read(),
}


def queries():
    """List the named queries."""
    for name, function in get_named_queries().items():
        print(f"{name:32}{inspect.getdoc(function).splitlines()[0]}")


def query(spark, name, data, output=None):
    """Run a named query on a data directory. Show the first rows if no output is given."""
    if name not in get_named_queries():
        raise SystemExit(f"There is no query {name}; the command 'queries' lists them")
    return _write_or_show(get_named_queries()[name](spark, data), name, output)


def table(spark, name, source, output=None):
    """Show the current state of a job or stream table, or publish a plain Parquet snapshot."""
    if name in _LIVE_TABLES:
        return _write_or_show(_LIVE_TABLES[name](spark, source), name, output)
    return _write_or_show(get_current_version(spark, source).read(name), name, output)


def superseded(spark, source):
    """List a stream's superseded table directories, which are no longer read and can be deleted."""
    file_system, source_path = resolve_hadoop_path(spark, source)
    if not file_system.exists(
        resolve_hadoop_path(spark, f"{source}/{CHECKPOINT_FOLDER}")[1]
    ):
        raise SystemExit(f"{source} is not the output folder of a stream")
    for file_status in file_system.listStatus(source_path):
        for path in IncrementalTable(
            spark, file_status.getPath().toString()
        ).superseded():
            print(path)


def _write_or_show(rows: DataFrame, name: str, output: str | None) -> Version | None:
    if output:
        return publish(output, **{name: rows})
    rows.orderBy(*rows.columns[:3]).show(_SHOWN_ROWS, truncate=40)
    return None
