"""Tests for PII detection. All names, addresses and numbers are synthetic."""

import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tenderflow.llm.personal_data import fit_tagger, find_pii_spans, tag_texts
from tenderflow.llm.personal_patterns import LOOKALIKE, find_pattern_spans
from tenderflow.llm.skip_chain import SkipChainCrf, TokenGraph, bethe_loss
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, row

CARD_NUMBER = "4111111111111111"
FILLER_TEXT = generate_text(0, 400)


def passes_luhn(digits: str) -> bool:
    scaled = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(value - 9 * (value > 9) for value in scaled) % 10 == 0


def reference_spans(text: str) -> list[tuple]:
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    validators = {
        "email": lambda match, digits: True,
        "ip": lambda match, digits: max(map(int, match.split("."))) <= 255,
        "card": lambda match, digits: 12 <= len(digits) <= 19 and passes_luhn(digits),
        "phone": lambda match, digits: 9 <= len(digits) <= 15,
    }
    return [
        (kind, *match.span())
        for kind, pattern in patterns.items()
        for match in re.finditer(pattern, text)
        if validators[kind](match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(0)

    def make_mention(doc_id: int) -> str:
        return [
            f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}",
            ".".join(str(rng.randint(1, 255)) for _ in range(4)),
            f"user.{doc_id}@mail.example.com",
        ][doc_id % 3]

    rows = [
        row(
            i,
            f"{generate_text(i, 30)} Use {make_mention(i)} or {generate_text(-i, 30)}",
        )
        for i in range(90)
    ]
    return fit_tagger(
        documents(spark, rows + make_edge_case_rows()), max_training_rows=80
    )


def added(text: str, tagger: SkipChainCrf) -> list[tuple[str, str]]:
    (spans,) = tag_texts([text], tagger)
    return [
        (kind, text[start:end]) for start, _, end, kind, is_base in spans if not is_base
    ]


TEXT_FRAGMENTS = [
    *"@. -+(_0é😀٣A",
    "a@b.c",
    "1.2.",
    "0255",
    "256",
    "+49 30",
    "1234",
    CARD_NUMBER,
]


@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=3
    )
)
def test_base_spans_match_reference_regexes(tagger, texts):
    for text, spans in zip(texts, tag_texts(texts, tagger), strict=True):
        base_spans = [
            (kind, start, end) for start, _, end, kind, is_base in spans if is_base
        ]
        assert sorted(base_spans) == sorted(reference_spans(text))


def test_long_digit_runs_are_scanned_in_linear_time():
    text = f"{'7' * 300_000} @ {'7' * 9_000}.1.1.1"
    assert [kind for kind, _, _ in find_pattern_spans(text)] == [LOOKALIKE]


def test_belief_propagation_is_exact_on_a_tree():
    rng = np.random.default_rng(0)
    edges = (np.array([[0, 1], [1, 2]]), np.array([[1, 3], [4, 4]]))
    graph = TokenGraph(rng.integers(0, 4, (2, 5)), rng.normal(size=(3, 5)), edges)
    pairwise_weights = rng.normal(size=(2, 3, 3))
    crf = SkipChainCrf(
        rng.normal(size=(3, 4)), pairwise_weights + pairwise_weights.transpose(0, 2, 1)
    )

    labellings = np.array(list(product(range(3), repeat=5)))
    scores = crf.unary(graph)[labellings, range(5)].sum(axis=1)
    for potential, (left, right) in zip(crf.pairs, edges):
        scores += potential[labellings[:, left], labellings[:, right]].sum(axis=1)
    probabilities = np.exp(scores) / np.exp(scores).sum()
    exact_marginals = np.array(
        [probabilities @ (labellings == label) for label in range(3)]
    )
    assert crf.marginals(graph) == pytest.approx(exact_marginals)

    loss, _, pairwise_gradient = bethe_loss(crf, graph, labellings[100])
    assert loss == pytest.approx(-np.log(probabilities[100]))
    perturbed_crf = SkipChainCrf(crf.weights, crf.pairs * (1 + 1e-7))
    finite_difference = (
        bethe_loss(perturbed_crf, graph, labellings[100])[0] - loss
    ) / 1e-7
    assert finite_difference == pytest.approx(
        (pairwise_gradient * crf.pairs).sum(), rel=1e-4
    )


@pytest.mark.parametrize(
    "evidence, mention, span",
    [
        ("Ask Dr. Ada Okafor about it.", "Okafor agreed.", ("name", "Okafor")),
        ("My name is Okafor", "We thank OKAFOR too.", ("name", "OKAFOR")),
        (
            "Write to ada.okafor@example.org",
            "We met Ada Okafor.",
            ("name", "Ada Okafor"),
        ),
        (f"Pay with {CARD_NUMBER} today.", "It ends in 1111.", ("card", "1111")),
        ("Call +1 (984) 555-5227 now.", "Or dial 5555227.", ("phone", "5555227")),
    ],
)
def test_confirmed_label_propagates_to_distant_mention(tagger, evidence, mention, span):
    assert added(f"{FILLER_TEXT} {mention}", tagger) == []
    baseline_spans = added(f"{evidence} \n{FILLER_TEXT}", tagger)
    assert added(f"{evidence} \n{FILLER_TEXT} {mention}", tagger) == [
        *baseline_spans,
        span,
    ]
    assert tag_texts([evidence, mention], tagger)[1] == []


@pytest.mark.parametrize("repeats", [6, 30, 1000])
@pytest.mark.parametrize(
    "evidence, mention, span",
    [
        ("Ask Dr. Okafor about it.", "We thank Okafor too.", ("name", "Okafor")),
        ("Ask Dr. Okafor about it.", "Okafor agreed.", ("name", "Okafor")),
        ("Ask Dr. Ada Okafor about it.", "Ada Okafor agreed.", ("name", "Ada Okafor")),
        ("Write to ada.okafor@example.org now.", "Okafor agreed.", ("name", "Okafor")),
        (f"Pay with {CARD_NUMBER} today.", "It ends in 1111.", ("card", "1111")),
    ],
)
def test_confirmed_label_propagates_to_all_repeated_mentions(
    tagger, evidence, mention, span, repeats
):
    baseline_spans = added(evidence, tagger)
    mentions = " ".join([mention] * repeats)
    assert added(mentions, tagger) == []
    assert added(f"{evidence} {mentions}", tagger) == baseline_spans + [span] * repeats
    assert added(f"{mentions} {evidence}", tagger) == [span] * repeats + baseline_spans


@pytest.mark.parametrize(
    "evidence", ["Ask Dr. Ada Okafor.", "Write to ada.okafor@example.org"]
)
@pytest.mark.parametrize("name", ["okafor", "ada okafor"])
def test_detects_lowercase_mention_of_confirmed_name(tagger, evidence, name):
    mention = f"The user {name} logged in."
    baseline_spans = added(f"{evidence} \n{FILLER_TEXT}", tagger)
    assert added(f"{evidence} \n{FILLER_TEXT} {mention}", tagger) == [
        *baseline_spans,
        ("name", name),
    ]
    assert tag_texts([evidence, mention], tagger)[1] == []


def test_email_roles_domains_and_stop_words_are_not_tagged_as_names(tagger):
    assert (
        added(
            "Ask the.info@example.org for the info, for example. Info is free.", tagger
        )
        == []
    )


def test_evidence_propagates_to_end_of_long_chain():
    chain_edges = np.arange(99) + np.array([[0], [1]])
    graph = TokenGraph(np.zeros((1, 100), int), np.zeros((2, 100)), (chain_edges,))
    crf = SkipChainCrf(np.zeros((2, 1)), 6 * np.eye(2)[None])
    evidence = np.zeros((2, 100))
    evidence[0, 0] = -np.inf
    exact_marginals = (1 + np.tanh(3) ** np.arange(100)) / 2
    assert crf.marginals(graph, evidence)[1] == pytest.approx(exact_marginals)


def test_non_pii_numbers_and_capitalized_words_are_not_tagged(tagger):
    text = "In Paris on 2024-03-05 version 1.2.3 cost 12.50; order 4111111111111112 at 999.1.1.1. "
    assert added(text * 5, tagger) == []
    assert (
        added("Use 3 or 555 of them, under version 1. Use 1984 or 12 13 14.", tagger)
        == []
    )


def test_edge_cases_return_one_row_per_document(spark, tagger):
    rows = [
        row(1, f"😀 {generate_text(1, 100_000)} {CARD_NUMBER}"),
        *make_edge_case_rows(),
    ]
    first, *others = find_pii_spans(documents(spark, rows), tagger).collect()
    assert [rows[0][1][span.start : span.end] for span in first.spans] == [CARD_NUMBER]
    assert others == [(doc_id, []) for doc_id, *_ in make_edge_case_rows()]


def test_empty_corpus_falls_back_to_priors(spark):
    docs = documents(spark, [])
    untrained_tagger = fit_tagger(docs)
    assert find_pii_spans(docs, untrained_tagger).collect() == []
    assert (
        added("Mr Okafor came, and Okafor left.", untrained_tagger)
        == [("name", "Okafor")] * 2
    )
