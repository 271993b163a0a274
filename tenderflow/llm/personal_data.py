"""Detect personal data (PII) with a skip-chain conditional random field (CRF).

Validated pattern matches and names that follow a title are treated as known mentions. They provide
the training labels and act as evidence at inference time. The CRF finds what patterns cannot:
"Okafor" pages after "Dr. Okafor" or near okafor@..., a phone number repeated without its prefix,
or the last four digits of a card.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderflow.llm.documents import sample_by_id_hash, make_text_udf
from tenderflow.llm.mentions import FEATURE_BUCKETS, LABELS, Mentions
from tenderflow.llm.personal_patterns import BASE_KINDS, EMAIL, NAME
from tenderflow.llm.skip_chain import SkipChainCrf, fit_crf

MAX_TRAINING_ROWS = 4_000
MAX_TRAINING_LENGTH = 10_000

_SPANS_SCHEMA = "array<struct<start: long, kind_no: int, end: long, kind: string, is_base: boolean>>"
# Prior penalty for different labels at the ends of an edge: punctuation, space and skip edges.
_DISAGREEMENT_PENALTIES = (3.0, 2.0, 5.0)


def fit_tagger(
    docs: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_training_length: int = MAX_TRAINING_LENGTH,
    l2: float = 1.0,
) -> SkipChainCrf:
    """Train the CRF on the corpus's known mentions, used as labels but withheld as evidence.

    Samples ``max_training_rows`` documents by id hash, then collects those that contain a number or
    a known mention and have at most ``max_training_length`` characters. If none qualify, the model
    keeps its priors.
    """

    def has_mentions(texts: list[str]) -> np.ndarray:
        mentions = Mentions(texts)
        return (
            np.bincount(mentions.words.rows[mentions.at], mentions.labels, len(texts))
            > 0
        )

    is_informative = F.col("text").rlike("[0-9]") | make_text_udf(
        has_mentions, "boolean"
    )("text")
    sample_df = sample_by_id_hash(docs.select("doc_id", "text"), max_training_rows)
    sample_df = sample_df.filter(F.length("text") <= max_training_length).filter(
        is_informative
    )
    mentions = Mentions(sorted(sample_df.select("text").toArrow()["text"].to_pylist()))

    # Propagate name labels along skip edges: within a text, a repeated name is the same person.
    labels = mentions.labels
    name_label = LABELS.index(NAME)
    edges = np.hstack([mentions.skips, mentions.skips[::-1]])
    while (
        should_propagate := (labels[edges[0]] == name_label) & (labels[edges[1]] == 0)
    ).any():
        labels[edges[1, should_propagate]] = name_label

    pairwise_potentials = np.multiply.outer(
        _DISAGREEMENT_PENALTIES, np.eye(len(LABELS)) - 1
    )
    # An email's local part is often a name, but can also be an ordinary word.
    email_label = LABELS.index(EMAIL)
    pairwise_potentials[-1, email_label, [0, name_label]] = pairwise_potentials[
        -1, [0, name_label], email_label
    ] = (-2.0, 0.0)
    initial_model = SkipChainCrf(
        np.zeros((len(LABELS), FEATURE_BUCKETS)), pairwise_potentials
    )
    return fit_crf(initial_model, mentions.graph, labels, l2)


def find_pii_spans(
    docs: DataFrame, tagger: SkipChainCrf, min_probability: float = 0.5
) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` for each row, sorted by start and then ``LABELS`` order.

    Offsets are in code points, with an exclusive end. Spans with ``is_base`` are validated pattern
    matches and are always included. The rest are runs of other tokens whose PII probability is at
    least ``min_probability``. Texts of any length are tagged in full, without a shuffle; null and
    empty texts have no spans. Rows are processed independently, so null ids and duplicate rows are
    preserved, and empty input gives empty output.
    """
    spans_udf = make_text_udf(
        lambda texts: tag_texts(texts, tagger, min_probability), _SPANS_SCHEMA
    )
    return docs.select("doc_id", spans_udf("text").alias("spans"))


def tag_texts(
    texts: list[str], tagger: SkipChainCrf, min_probability: float = 0.5
) -> list[list[tuple]]:
    """Return the PII spans of each text, as described in ``find_pii_spans``."""
    mentions = Mentions(texts)
    spans = [_build_base_spans(matches) for matches in mentions.matches]
    # Clamp known labels with -inf: enough unlabelled repeats could outweigh any finite penalty.
    is_ruled_out = (np.arange(len(LABELS))[:, None] != mentions.labels) & (
        mentions.labels > 0
    )
    marginals = tagger.marginals(mentions.graph, np.where(is_ruled_out, -np.inf, 0.0))
    is_pattern_match = (mentions.labels > 0) & (mentions.labels <= len(BASE_KINDS))
    predicted_idx = np.flatnonzero(
        (1 - marginals[0] >= min_probability) & ~is_pattern_match
    )
    labels = marginals[1:, predicted_idx].argmax(axis=0) + 1

    continues_span = (
        (np.diff(predicted_idx) == 1)
        & (np.diff(labels) == 0)
        & mentions.is_chained[predicted_idx[:-1]]
    )
    boundaries = np.flatnonzero(~continues_span) + 1
    for run, run_labels in zip(
        np.split(mentions.at[predicted_idx], boundaries), np.split(labels, boundaries)
    ):
        if len(run):
            start, end = mentions.words.span(run[0], run[-1])
            span = (start, int(run_labels[0]), end, LABELS[run_labels[0]], False)
            spans[mentions.words.rows[run[0]]].append(span)
    return [sorted(text_spans) for text_spans in spans]


def _build_base_spans(matches: list[tuple[str, int, int]]) -> list[tuple]:
    base_matches = (match for match in matches if match[0] in BASE_KINDS)
    return [
        (start, LABELS.index(kind), end, kind, True)
        for kind, start, end in base_matches
    ]
