"""End-to-end query tests against pure-Python references. The added rows are synthetic."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

from tenderflow.llm import queries
from tenderflow.llm.personal_patterns import BASE_KINDS
from tenderflow.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tests.llm.corpus import generate_text, row
from tests.llm.test_personal_data import reference_spans
from tests.support import read_table, to_sorted_tuples, write_table

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \v\n",
    "Two words",
    "TWO\twords",
    "Ä b 😀 a@b.org\n\nx\nx\n\n",
]


@pytest.fixture(scope="module")
def docs(small_dir) -> list[tuple]:
    edge_cases = [
        row(-i, text, None, None)
        for i, text in enumerate([*EDGE_CASE_TEXTS, generate_text(0, 30_000)], 1)
    ]
    return to_sorted_tuples(read_table(DOCUMENTS, small_dir)) + edge_cases


@pytest.fixture(scope="module")
def data_dir(docs, small_dir, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    write_table(DOCUMENTS, docs, corpus_dir)
    for table in (LABELS, BENCHMARK):
        write_table(table, to_sorted_tuples(read_table(table, small_dir)), corpus_dir)
    return str(corpus_dir)


@pytest.fixture(scope="module")
def beside_texts(spark, docs, data_dir):
    """Return a query runner that asserts one row per document and returns (text, row) pairs."""

    def run_query(query) -> list[tuple]:
        results = sorted(query(spark, data_dir).collect())
        sorted_docs = sorted(docs, key=lambda doc: doc[0])
        assert [result.doc_id for result in results] == [doc[0] for doc in sorted_docs]
        return [(doc[1] or "", result) for doc, result in zip(sorted_docs, results)]

    return run_query


def reference_fingerprint(text: str) -> int:
    words = WORD_PATTERN.findall(re.sub("[A-Z]", lambda match: match[0].lower(), text))
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def test_simhash_groups_match_brute_force_comparison(beside_texts):
    results = beside_texts(queries.simhash_groups)
    fingerprints = {
        result.doc_id: reference_fingerprint(text) for text, result in results
    }
    groups = {}
    for root in sorted(fingerprints):
        frontier = set() if root in groups else {root}
        while frontier:
            groups[member := frontier.pop()] = root
            neighbors = {
                other
                for other in fingerprints
                if (fingerprints[member] ^ fingerprints[other]).bit_count() <= 4
            }
            frontier |= neighbors - groups.keys()
    assert len(set(groups.values())) < len(fingerprints)
    for _, (doc_id, fingerprint, component_id) in results:
        assert (fingerprint, component_id) == (
            f"{fingerprints[doc_id]:016x}",
            groups[doc_id],
        )


def test_verbatim_benchmark_items_are_reported_as_leaks(beside_texts, data_dir):
    items = to_sorted_tuples(read_table(BENCHMARK, data_dir))
    for text, result in beside_texts(queries.benchmark_leaks):
        verbatim_ids = {item_id for item_id, item in items if item in text}
        assert verbatim_ids <= {
            leak.item_id for leak in result.leaks if leak.similarity == 1
        }


def test_source_targets_are_proportional_to_weights_until_capped(beside_texts):
    rows_by_source = defaultdict(list)
    for text, result in beside_texts(queries.source_mix):
        assert result.size == len(WORD_PATTERN.findall(text))
        assert result.taken in (0, result.size, 2 * result.size)
        rows_by_source[result.source].append(result)

    names = sorted(rows_by_source, key=lambda name: (name is None, name))
    sizes = {
        name: sum(result.size for result in rows_by_source[name]) for name in names
    }
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    budget = 1.5 * sum(sizes.values())
    for name in sorted(names, key=lambda name: sizes[name] / weights[name]):
        target = min(
            2 * sizes[name], budget / sum(weights.values()) * weights.pop(name)
        )
        budget -= target
        for result in rows_by_source[name]:
            assert (result.source_size, result.target) == (
                sizes[name],
                pytest.approx(target),
            )
        sampled_size = sum(result.taken for result in rows_by_source[name])
        assert abs(sampled_size - target) <= max(
            result.size for result in rows_by_source[name]
        )


def test_held_out_labels_do_not_affect_toxicity_scores(
    spark, beside_texts, docs, data_dir, tmp_path
):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 4 == 2

    labels = to_sorted_tuples(read_table(LABELS, data_dir))
    flipped = [
        (doc_id, quality, 1 - toxic if is_held_out(doc_id) else toxic)
        for doc_id, quality, toxic in labels
    ]
    write_table(LABELS, flipped, tmp_path)
    write_table(DOCUMENTS, [row(*doc[:2]) for doc in reversed(docs)], tmp_path)
    rerun_scores = dict(
        queries.toxicity_scores(spark, str(tmp_path))
        .select("doc_id", "score")
        .collect()
    )
    for _, result in beside_texts(queries.toxicity_scores):
        assert (result.held_out, result.predicted) == (
            is_held_out(result[0]),
            result.score >= 0.3,
        )
        assert result.score == pytest.approx(rerun_scores[result.doc_id])


def test_rule_counts_are_computed_over_full_text(beside_texts):
    for text, result in beside_texts(queries.rule_verdicts):
        words, lines = WORD_PATTERN.findall(text), list(
            filter(WORD_PATTERN.search, text.split("\n"))
        )
        trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
        counts = Counter(trigrams)
        repeated_positions = {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
        assert result[1:7] == (
            len(words),
            sum(map(len, words)),
            len(re.findall("[#*$%&|<>]", text)),
            len(lines) - len(set(lines)),
            len(repeated_positions),
            len(words) < 50 or 2 * len(repeated_positions) > len(words),
        )
        assert not (result.base_failed and result.kept)


def test_pii_counts_and_digest_match_reference_spans(beside_texts):
    for text, result in beside_texts(queries.personal_data_findings):
        spans = sorted(
            reference_spans(text), key=lambda span: (span[1], BASE_KINDS.index(span[0]))
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = Counter(kind for kind, _, _ in spans)
        assert result[1:5] == tuple(counts[kind] for kind in BASE_KINDS)
        assert (
            result.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(result.spans.split(","))
