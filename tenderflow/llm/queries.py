"""Queries that run each operator with production settings on a data directory's full tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderflow.llm import quality_rules
from tenderflow.llm.decontamination import build_contamination_report
from tenderflow.llm.html_text import extract_main_text
from tenderflow.llm.mixing import plan_mix
from tenderflow.llm.personal_data import fit_tagger, find_pii_spans
from tenderflow.llm.personal_patterns import BASE_KINDS
from tenderflow.llm.quality_model import (
    QualityModel,
    fit_quality_model,
    grade_documents,
)
from tenderflow.llm.secret_scan import (
    BASE_DETECTORS,
    EXAMPLE,
    LIVE,
    SHARED,
    secret_spans,
)
from tenderflow.llm.simhash import find_near_duplicate_groups
from tenderflow.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from tenderflow.llm.toxicity import fit_toxicity_model, score_toxicity
from tenderflow.operators.ordering import add_global_row_number
from tenderflow.session import materialize

# Grades derived from the quality and toxic labels: low quality, well written but toxic, and clean.
JUNK, READABLE, CLEAN = range(3)
SOURCE_WEIGHTS = (3, 1, 2)
TOXICITY_THRESHOLD = 0.3


def rated_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit a quality model on the labelled documents in ``data_dir``."""
    quality, toxic = F.col("quality"), F.col("toxic")
    well_written_grade = F.when(toxic > 0, READABLE).otherwise(CLEAN)
    grade = F.when(quality == 0, JUNK).when(quality > 0, well_written_grade)
    ratings = LABELS.read(spark, data_dir).select("doc_id", grade.alias("grade"))
    return fit_quality_model(DOCUMENTS.read(spark, data_dir), ratings)


def rotating_weights(
    docs: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS
) -> DataFrame:
    """Assign ``weights`` round-robin to the distinct sources, sorted by code point, nulls last."""
    sources = materialize(docs.select("source").distinct(), "source-names")
    weight_index = ((F.col("position") - 1) % len(weights)).cast("int")
    ranked = add_global_row_number(sources, ["source"], "position")
    return ranked.select(
        "source", F.get(F.lit(list(weights)), weight_index).alias("weight")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(DOCUMENTS.read(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination, with the matched item and its location."""
    return build_contamination_report(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being readable, and ``kept`` flag."""
    model = rated_quality_model(spark, data_dir)
    return grade_documents(DOCUMENTS.read(spark, data_dir), model, READABLE)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a data mix 1.5 times the size of the corpus."""
    docs = DOCUMENTS.read(spark, data_dir)
    return plan_mix(docs, rotating_weights(docs)).allocation()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, holding out 25% of the labels from training."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_toxicity_model(docs, LABELS.read(spark, data_dir).filter(~held_out))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "passages",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(PAGES.read(spark, data_dir))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts of live, shared and example secrets.

    A document's source is treated as its owner, and the document itself as its repository.
    """
    findings = secret_spans(DOCUMENTS.read(spark, data_dir))
    kinds = [detector.kind for detector in BASE_DETECTORS]
    verdict_counts = (
        _count_occurrences(F.col("spans.verdict"), verdict)
        for verdict in (LIVE, SHARED, EXAMPLE)
    )
    return findings.select("doc_id", *_summarize_spans(kinds), *verdict_counts)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text metrics and whether it passes the quality rule cascade."""
    docs = DOCUMENTS.read(spark, data_dir)
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    cascade = quality_rules.plan_cascade(docs, report=metrics)
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < quality_rules.MIN_WORDS) | (
        100 * n_repeat_words > quality_rules.MAX_REPEATED_PERCENT * n_words
    )
    results = quality_rules.apply_cascade(docs, cascade, metrics)
    return results.select("doc_id", *metrics, base_failed.alias("base_failed"), "kept")


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans: emails, IP addresses, card and phone numbers, and names."""
    docs = DOCUMENTS.read(spark, data_dir)
    return find_pii_spans(docs, fit_tagger(docs)).select(
        "doc_id", *_summarize_spans(BASE_KINDS)
    )


def _count_occurrences(values: Column, target: str) -> Column:
    return (
        F.size(F.filter(values, lambda value: value == target))
        .cast("long")
        .alias(f"n_{target}")
    )


def _summarize_spans(kinds: Sequence[str]) -> list[Column]:
    """Return per-kind counts and a checksum of the base spans, plus all spans as a string."""

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    base_spans = F.filter("spans", lambda span: span["is_base"])
    return [
        *(_count_occurrences(base_spans["kind"], kind) for kind in kinds),
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    ]
