import re
import time

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tenderflow.llm.quality_rules import (
    RULES,
    TextMetrics,
    QualityRule,
    CascadeStep,
    apply_cascade,
    order_rules,
    plan_cascade,
)
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, row

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
CLEAN_TEXT = generate_text(1, 90)
# Deliberately low-quality texts, keyed by the rule that should reject each one.
FAILING_TEXT_BY_RULE = {
    "too_short": generate_text(1, 49),
    "repetitive": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "odd_word_length": CLEAN_TEXT.replace(" ", "qqqqqqqqq "),
    "symbols": CLEAN_TEXT.replace(" ", "# "),
    "shouting": CLEAN_TEXT.upper(),
    "few_letters": CLEAN_TEXT.replace(" ", " 12 "),
    "one_word_dominates": CLEAN_TEXT.replace(" ", " buy "),
    "duplicate_lines": CLEAN_TEXT + "\nMore" * 5,
    "bullet_list": "- " + CLEAN_TEXT.replace(" ", "\n- "),
    "teasers": CLEAN_TEXT.replace(". ", "…\n"),
}


def reference_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = [words[start : start + 3] for start in range(len(words) - 2)]
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigrams.count(trigram) > 1
        for i in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
    )


@given(
    st.lists(
        st.sampled_from([*"\n\n\r\v\x1c é😀#<", *["a ", "A ", "a\n"] * 4]), max_size=40
    )
)
def test_counts_match_reference_implementation(fragments):
    metrics = TextMetrics(text="".join(fragments))
    assert tuple(metrics[name] for name in COUNT_COLUMNS) == reference_counts(
        metrics["text"]
    )


@pytest.mark.parametrize("rule", RULES, ids=lambda rule: rule.name)
def test_rule_rejects_failing_text_and_accepts_clean_text(rule):
    assert rule.rejects(TextMetrics(text=FAILING_TEXT_BY_RULE[rule.name]))
    assert not rule.rejects(TextMetrics(text=CLEAN_TEXT))


def test_redundant_rule_is_ordered_last():
    rules = [QualityRule(name, bool) for name in ("costly", "cheap", "echo of cheap")]
    rejected = np.array([[1, 1, 1], [1, 1, 1], [1, 0, 0], [0, 0, 0]], bool)
    steps = order_rules(rules, np.array([10.0, 1.0, 2.0]), rejected)
    actual = [(step.rule.name, step.rejection_rate) for step in steps]
    assert actual == [("cheap", 0.5), ("costly", 0.5), ("echo of cheap", 0.0)]


def test_rules_are_ordered_by_sampled_cost_and_rejection_rate(spark):
    slow_rule = QualityRule("slow", lambda m: time.sleep(0.01) or m["n_words"] < 30)
    fast_rule = QualityRule("fast", lambda m: m["n_words"] < 20)
    docs = documents(spark, [row(i, generate_text(i, i)) for i in range(40)])
    steps = plan_cascade(
        docs,
        [QualityRule("idle", lambda m: False), slow_rule, fast_rule],
        sample_rows=20,
    )
    assert [step.rule.name for step in steps] == ["fast", "slow", "idle"]


def test_cascade_short_circuits_on_first_rejection(spark):
    divides_by_zero = QualityRule(
        "long_words", lambda m: m["word_chars"] / m["n_words"] > 12
    )
    cascade = [CascadeStep(RULES[0], 0, 0), CascadeStep(divides_by_zero, 0, 0)]
    assert apply_cascade(documents(spark, [row(1, "")]), cascade).first() == (
        1,
        False,
        "too_short",
    )


def test_verdicts_are_independent_of_rule_order(spark):
    docs = documents(
        spark,
        [
            *(
                row(*id_and_text)
                for id_and_text in enumerate(FAILING_TEXT_BY_RULE.values())
            ),
            *make_edge_case_rows(),
        ],
    )
    cascade = plan_cascade(docs, report=COUNT_COLUMNS)
    for steps in (cascade, cascade[::-1]):
        results = apply_cascade(docs, steps, COUNT_COLUMNS).collect()
        assert [row.kept for row in results] == [False] * (
            len(FAILING_TEXT_BY_RULE) + 3
        ) + [True] * 8
    assert results[len(FAILING_TEXT_BY_RULE)][:6] == (9001, 0, 0, 0, 0, 0)


def test_empty_input_preserves_rule_order(spark):
    docs = documents(spark, [])
    cascade = plan_cascade(docs)
    assert tuple(step.rule for step in cascade) == RULES
    assert apply_cascade(docs, cascade).collect() == []
