"""Document filtering with heuristic quality rules, ordered to minimize evaluation cost.

Evaluation short-circuits: the first rule that rejects a document drops it, and later rules are
skipped. Each rule's cost and selectivity are profiled on a sample. Rules are then ordered by
rejections per second among the documents that pass the preceding rules.
"""

import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tenderflow.llm.documents import sample_by_id_hash, make_text_udf

SAMPLE_ROWS = 1_000

_SYMBOLS = b"#*$%&|<>"
_UPPERCASE = bytes(range(ord("A"), ord("Z") + 1))
_DIGITS_AND_PUNCTUATION = bytes(
    code for code in range(0x21, 0x7F) if not chr(code).isalpha()
)
_BULLETS = tuple(bullet.encode() for bullet in "•-*")
_ELLIPSES = (b"...", "…".encode())


class TextMetrics(dict):
    """Metrics for a single text, keyed by name. Each is computed on first access and cached."""

    def __missing__(self, name: str):
        self[name] = value = TEXT_METRICS[name](self)
        return value


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by a repeated trigram, including its first occurrence."""
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    repeats = (
        np.fromiter(map(counts.__getitem__, trigrams), np.int64, len(trigrams)) - 1
    )
    return np.count_nonzero(np.convolve(repeats, [1, 1, 1]))


def _count_matching_bytes(charset: bytes, text: bytes) -> int:
    return len(text) - len(text.translate(None, charset))


# Words are split on ASCII whitespace, and blank lines are ignored.
TEXT_METRICS: Mapping[str, Callable[[TextMetrics], object]] = {
    "bytes": lambda m: m["text"].encode(),
    "words": lambda m: m["bytes"].split(),
    "lines": lambda m: [line for line in m["bytes"].split(b"\n") if line.strip()],
    "n_words": lambda m: len(m["words"]),
    "n_lines": lambda m: len(m["lines"]),
    "word_chars": lambda m: len(m["text"])
    - _count_matching_bytes(b" \t\n\v\f\r", m["bytes"]),
    "n_symbols": lambda m: _count_matching_bytes(_SYMBOLS, m["bytes"]),
    "n_capitals": lambda m: _count_matching_bytes(_UPPERCASE, m["bytes"]),
    "n_dup_lines": lambda m: m["n_lines"] - len(set(m["lines"])),
    "n_repeat_words": lambda m: _count_repeated_words(m["words"]),
    "n_top_word": lambda m: max(Counter(m["words"]).values(), default=0),
    "n_letter_words": lambda m: len(
        m["bytes"].translate(None, _DIGITS_AND_PUNCTUATION).split()
    ),
    "n_bullet_lines": lambda m: sum(
        line.lstrip().startswith(_BULLETS) for line in m["lines"]
    ),
    "n_cut_off_lines": lambda m: sum(
        line.rstrip().endswith(_ELLIPSES) for line in m["lines"]
    ),
}


@dataclass(frozen=True)
class QualityRule:
    """A named rejection predicate. ``rejects`` can also read the raw text under ``"text"``."""

    name: str
    rejects: Callable[[TextMetrics], bool]


MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

RULES = (
    QualityRule("too_short", lambda m: m["n_words"] < MIN_WORDS),
    QualityRule(
        "repetitive",
        lambda m: 100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"],
    ),
    QualityRule(
        "odd_word_length",
        lambda m: not 2.5 * m["n_words"] <= m["word_chars"] <= 12 * m["n_words"],
    ),
    QualityRule("symbols", lambda m: m["n_symbols"] > 0.2 * m["n_words"]),
    QualityRule("shouting", lambda m: m["n_capitals"] > 0.4 * m["word_chars"]),
    QualityRule("few_letters", lambda m: m["n_letter_words"] < 0.7 * m["n_words"]),
    QualityRule("one_word_dominates", lambda m: m["n_top_word"] > 0.3 * m["n_words"]),
    QualityRule("duplicate_lines", lambda m: m["n_dup_lines"] > 0.5 * m["n_lines"]),
    QualityRule("bullet_list", lambda m: m["n_bullet_lines"] > 0.9 * m["n_lines"] + 1),
    QualityRule("teasers", lambda m: m["n_cut_off_lines"] > 0.3 * m["n_lines"] + 1),
)


@dataclass(frozen=True)
class CascadeStep:
    """A rule, its estimated seconds per document, and its rejection rate after earlier steps."""

    rule: QualityRule
    seconds: float
    rejection_rate: float


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[CascadeStep]:
    """Profile the rules on ``sample_rows`` documents and order them by rejections per second.

    Metrics in ``report`` are computed for every document anyway, so they are excluded from rule
    costs. The sample only affects rule order, never which documents are kept.
    """

    def profile_rules(text: str) -> tuple[list[bool], list[float]]:
        precomputed = TextMetrics(text=text)
        precomputed.update({name: precomputed[name] for name in report})
        rejections, seconds = [], []
        for rule in rules:
            metrics = TextMetrics(precomputed)
            start_time = time.perf_counter()
            rejections.append(bool(rule.rejects(metrics)))
            seconds.append(time.perf_counter() - start_time)
        return rejections, seconds

    profile_udf = make_text_udf(
        lambda texts: [profile_rules(text) for text in texts],
        "struct<verdicts: array<boolean>, seconds: array<double>>",
    )
    sample = sample_by_id_hash(docs.select("doc_id", "text"), sample_rows)
    profiles = (
        sample.select(profile_udf("text").alias("trial")).select("trial.*").collect()
    )
    shape = (len(profiles), len(rules))
    rejected = np.array([row["verdicts"] for row in profiles], bool).reshape(shape)
    seconds = np.array([row["seconds"] for row in profiles]).reshape(shape).sum(axis=0)
    return order_rules(rules, seconds / max(len(profiles), 1), rejected)


def order_rules(
    rules: Sequence[QualityRule], seconds: np.ndarray, rejected: np.ndarray
) -> list[CascadeStep]:
    """Order rules greedily from a documents x rules rejection matrix. The cheaper rule wins ties."""
    steps, remaining = [], list(range(len(rules)))
    while remaining:
        rates = rejected.sum(axis=0) / max(len(rejected), 1)
        best = min(
            remaining, key=lambda i: (-rates[i] / max(seconds[i], 1e-9), seconds[i])
        )
        steps.append(CascadeStep(rules[best], float(seconds[best]), float(rates[best])))
        remaining.remove(best)
        rejected = rejected[~rejected[:, best]]
    return steps


def apply_cascade(
    docs: DataFrame, cascade: Sequence[CascadeStep], report: Sequence[str] = ()
) -> DataFrame:
    """Return ``doc_id``, the metrics in ``report``, ``kept`` and ``rejected_by`` for each row.

    ``rejected_by`` is the first rule that rejects the text, so it depends on rule order; ``kept``
    does not. Texts are evaluated without truncation or a shuffle. Null and empty texts have all
    counts at zero and are rejected as too short. Rows are evaluated independently, so null ids and
    duplicate rows are preserved, and empty input gives empty output.
    """

    def evaluate(text: str) -> tuple:
        metrics = TextMetrics(text=text)
        reason = next(
            (step.rule.name for step in cascade if step.rule.rejects(metrics)), None
        )
        return (*(metrics[name] for name in report), reason is None, reason)

    fields = [
        *(f"{name}: long" for name in report),
        "kept: boolean",
        "rejected_by: string",
    ]
    rules_udf = make_text_udf(
        lambda texts: [evaluate(t) for t in texts], f"struct<{', '.join(fields)}>"
    )
    return docs.select("doc_id", rules_udf("text").alias("verdict")).select(
        "doc_id", "verdict.*"
    )
