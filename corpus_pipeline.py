"""Build a training mix from raw documents in five sequential stages.

Each stage takes the session, the previous stage's output and the data directory. It selects the
five document columns and ignores any others. All stages accept nulls, empty and very long texts,
duplicate rows and empty tables; each stage documents how it handles them.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderflow.llm.decontamination import drop_contaminated
from tenderflow.llm.mixing import plan_mix
from tenderflow.llm.quality_model import select_documents
from tenderflow.llm.queries import READABLE, rated_quality_model, rotating_weights
from tenderflow.llm.secret_scan import redact_secrets
from tenderflow.llm.simhash import drop_near_duplicates
from tenderflow.llm.tables import BENCHMARK, DOCUMENTS
from tenderflow.session import materialize, scratch_scope, create_session_builder

COLUMNS = DOCUMENTS.schema.names


def keep_readable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects, including null and empty texts.

    The classifier is trained on the ratings in ``sf_dir``; without ratings, all rows are kept.
    Duplicate rows get the same prediction.
    """
    return select_documents(
        docs.select(COLUMNS), rated_quality_model(spark, sf_dir), READABLE
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group.

    Null ids sort last. Null and empty texts form a single group.
    """
    return drop_near_duplicates(docs.select(COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs.select(COLUMNS), BENCHMARK.read(spark, sf_dir))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials that appear to be live and recompute ``n_chars``. No rows are dropped."""
    return redact_secrets(docs.select(COLUMNS)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per planned copy, numbered by ``copy_no``. Texts without words are dropped."""
    docs = docs.select(COLUMNS)
    return plan_mix(docs, rotating_weights(docs)).apply(docs)


STAGES = [
    ("quality_classifier", keep_readable),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from ``sf_dir``, materializing each stage in shared scratch space."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the mix, as Parquet")
    args = parser.parse_args()
    spark = create_session_builder("corpus pipeline").getOrCreate()
    with scratch_scope(spark):
        run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
