"""End-to-end pipeline from workbook exports to provider recommendations."""

from collections.abc import Callable
from functools import partial
from posixpath import basename

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderflow.jobs.ingest import convert_workbooks
from tenderflow.jobs.preparation import fit_preprocessor
from tenderflow.jobs.scoring import recommend
from tenderflow.jobs.training import train_provider_models
from tenderflow.models.provider import ForestSettings
from tenderflow.sources.csv_exports import read_attempts_csv
from tenderflow.sources.versions import (
    Version,
    find_current_version,
    build_lineage_marker,
    publish,
)


def run_all(
    workbooks: DataFrame,
    fees: DataFrame,
    requests: DataFrame,
    run_dir: str,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Convert, preprocess, train and score; return each request's ``status`` and recommendation.

    Each stage publishes to its own subdirectory of ``run_dir`` with a lineage marker derived from
    its inputs and settings. A rerun skips stages whose marker still matches, so an interrupted run
    can be resumed. If a marker differs, that stage and all downstream stages are recomputed.
    """
    spark = workbooks.sparkSession

    def run_stage(name: str, job: Callable[[str], Version], *inputs: object) -> Version:
        stage_dir = f"{run_dir}/{name}"
        lineage_marker = build_lineage_marker(*inputs)
        version = find_current_version(spark, stage_dir)
        if version is None or not version.has(lineage_marker):
            version = job(stage_dir)
            version.mark(lineage_marker)
        return version

    def load_csv(output_dir: str) -> Version:
        return publish(
            output_dir, attempts=read_attempts_csv(spark, converted.location("csv"))
        )

    convert = partial(convert_workbooks, workbooks, latest_only=True)
    converted = run_stage("converted", convert, _checksum(workbooks))
    loaded = run_stage("loaded", load_csv, basename(converted.path))
    attempts = loaded.read("attempts")
    input_fingerprint = (basename(loaded.path), _checksum(fees))
    run_stage(
        "preprocessor", partial(fit_preprocessor, attempts, fees), input_fingerprint
    )
    train = partial(train_provider_models, attempts, fees, settings=settings)
    models = run_stage("models", train, input_fingerprint, settings)
    score = partial(recommend, requests, f"{run_dir}/models")
    scored = run_stage("answers", score, basename(models.path), _checksum(requests))

    accepted = scored.read("recommendations").withColumn("status", F.lit("accepted"))
    rejected = scored.read("rejected_requests").withColumnRenamed("reason", "status")
    usable_attempts = F.lit(models.read("predictions").count()).cast("long")
    return accepted.unionByName(rejected, allowMissingColumns=True).select(
        "request_id",
        "status",
        usable_attempts.alias("usable_attempts"),
        "recommended_psp",
    )


def _checksum(rows: DataFrame) -> tuple:
    """Compute a content checksum that is independent of row order. Requires one full scan."""
    return tuple(
        rows.agg(F.count("*"), F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()
    )
