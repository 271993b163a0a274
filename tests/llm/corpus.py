"""Synthetic documents for testing the corpus operators."""

import random
from collections.abc import Iterable, Sequence
from itertools import accumulate, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderflow.llm.tables import DOCUMENTS
from tests.support import make_df

_SYLLABLES = "ba ko mi ru sen tal vo wei lo dü".split()
_VOCABULARY = "the of and to in is".split() + list(
    map("".join, product(_SYLLABLES, repeat=3))
)
_ZIPF_CUM_WEIGHTS = list(
    accumulate(1 / rank for rank in range(2, len(_VOCABULARY) + 2))
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    """anchor base_failed component_id copies count end fingerprint first found gaps
    grade kept key kind merit n_words origin passage place rate rates rest row score size spans
    start stays target toxic value verdict weight""".split()
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words mixed with English stop words."""
    words = random.Random(seed).choices(
        _VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=n_words
    )
    sentences = (" ".join(words[start : start + 9]) for start in range(0, n_words, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def row(
    doc_id: int | None,
    text: str | None,
    source: str | None = "a",
    lang: str | None = "en",
):
    return (doc_id, text, lang, source, None if text is None else len(text))


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, blank and huge texts, and duplicate rows and IDs."""
    return [
        row(9001, None, None, None),
        row(9002, ""),
        row(9003, " \n\t\r "),
        row(None, generate_text(9004, 70)),
        row(None, generate_text(9005, 70), None),
        row(9006, generate_text(9006, 120_000)),
        row(9007, generate_text(9007, 80)),
        row(9007, generate_text(9007, 80)),
        row(9008, generate_text(9008, 60)),
        row(9008, generate_text(9009, 60)),
        row(-9010, f"😀 İstanbul ÄÖ 東京 {generate_text(9010, 60)}"),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a two-partition documents DataFrame with extra columns to expose name collisions."""
    return add_conflicting_columns(make_df(spark, rows, DOCUMENTS.schema).coalesce(2))


def add_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
