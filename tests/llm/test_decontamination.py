import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tenderflow.llm import documents as shared
from tenderflow.llm import hash_filter
from tenderflow.llm.alignment import GAP_SCORE, MATCH_SCORE, MISMATCH_SCORE, align_local
from tenderflow.llm.decontamination import (
    DecontaminationSettings,
    build_contamination_report,
    drop_contaminated,
)
from tenderflow.llm.tables import BENCHMARK
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    row,
    add_conflicting_columns,
)
from tests.support import make_df

BENCHMARK_ITEMS = {
    i: generate_text(500 + i, length) for i, length in enumerate([40, 30, 200, 7, 24])
}
TEMPLATE = generate_text(600, 20)


def compute_reference_score(item, passage) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_word in enumerate(item):
        for j, passage_word in enumerate(passage):
            diagonal_score = scores[i, j] + (
                MATCH_SCORE if item_word == passage_word else MISMATCH_SCORE
            )
            scores[i + 1, j + 1] = max(
                0,
                diagonal_score,
                scores[i, j + 1] + GAP_SCORE,
                scores[i + 1, j] + GAP_SCORE,
            )
    return scores.max()


@given(*[st.lists(st.integers(0, 3), max_size=14)] * 2)
def test_alignment_matches_reference_smith_waterman(item, passage):
    score, first, last = align_local(np.array(item), np.array(passage))
    assert (
        score
        == compute_reference_score(item, passage)
        == compute_reference_score(item, passage[first : last + 1])
    )


def perturb_text(text: str) -> str:
    """Replace every fifth word, delete one word and insert another, so no 5-gram stays intact."""
    words = ["changed" if i % 5 == 4 else word for i, word in enumerate(text.split())]
    return " ".join([*words[:7], *words[8:16], "added", *words[16:]])


def make_contaminated_row(doc_id: int | None, passage: str, length: int = 300) -> tuple:
    return row(
        doc_id,
        f"{generate_text(doc_id or 0, length)} 😀 {passage} {generate_text(7, 50)}",
    )


@pytest.fixture(scope="module")
def leaking():
    return [
        make_contaminated_row(1, BENCHMARK_ITEMS[0]),
        make_contaminated_row(2, BENCHMARK_ITEMS[0].upper().replace(" ", ",\n")),
        make_contaminated_row(3, perturb_text(BENCHMARK_ITEMS[1])),
        make_contaminated_row(4, " ".join(BENCHMARK_ITEMS[2].split()[90:125])),
        make_contaminated_row(5, BENCHMARK_ITEMS[3]),
        make_contaminated_row(
            6,
            f"{BENCHMARK_ITEMS[0]} {generate_text(8, 3000)} {BENCHMARK_ITEMS[1]}",
            length=100_000,
        ),
        make_contaminated_row(None, BENCHMARK_ITEMS[1]),
        *(
            row(100 + i, f"{generate_text(i, 3)} {BENCHMARK_ITEMS[4]}")
            for i in range(60)
        ),
    ]


@pytest.fixture(scope="module")
def clean():
    short_quote = " ".join(BENCHMARK_ITEMS[0].split()[10:17])
    unrelated_rows = [row(300 + i, generate_text(300 + i, 400)) for i in range(40)]
    return [
        make_contaminated_row(200, short_quote),
        make_contaminated_row(201, TEMPLATE),
        *unrelated_rows,
        *make_edge_case_rows(),
    ]


@pytest.fixture(scope="module")
def benchmark(spark):
    templated_items = [
        (20 + i, f"{TEMPLATE} {generate_text(700 + i, 20)}") for i in range(8)
    ]
    edge_case_items = [
        (0, BENCHMARK_ITEMS[0]),
        (10, None),
        (11, ""),
        (12, "of the"),
        (None, generate_text(13, 30)),
    ]
    return add_conflicting_columns(
        make_df(
            spark,
            [*BENCHMARK_ITEMS.items(), *templated_items, *edge_case_items],
            BENCHMARK.schema,
        )
    )


def test_flags_only_contaminated_documents(spark, leaking, clean, benchmark):
    docs = documents(spark, leaking + clean)
    report = build_contamination_report(
        docs, benchmark, DecontaminationSettings(max_items_per_seed=5)
    ).collect()
    assert len(report) == len(leaking + clean)
    flagged = {row.doc_id: row for row in report if row.contaminated}
    assert set(flagged) == {doc[0] for doc in leaking}
    assert sum(row.contaminated for row in report) == len(leaking)

    (exact_match,) = flagged[1].leaks
    assert leaking[0][1][exact_match.start : exact_match.end] == BENCHMARK_ITEMS[
        0
    ].rstrip(".")
    assert flagged[1].similarity == flagged[2].similarity == 1
    assert 0.5 < flagged[3].similarity < 0.8
    assert [leak.item_id for leak in flagged[6].leaks] == [0, 1]


def test_handles_benchmark_too_large_to_broadcast(
    spark, leaking, clean, benchmark, monkeypatch
):
    monkeypatch.setattr(hash_filter, "MAX_BITS", 256)
    monkeypatch.setattr(shared, "MAX_LOOKUP_BYTES", 0)
    docs = documents(spark, leaking + clean)
    decontaminated = drop_contaminated(
        docs, benchmark, DecontaminationSettings(max_items_per_seed=5)
    )
    assert decontaminated.columns == docs.columns
    assert sorted(
        (tuple(row[:5]) for row in decontaminated.collect()), key=str
    ) == sorted(clean, key=str)


def test_reports_each_item_once_when_document_contains_entire_benchmark(spark):
    items = [(i, generate_text(800 + i, 30 + i % 7)) for i in range(150)]
    text = "\n".join(item for _, item in items)
    docs = documents(spark, [row(1, text)])
    (report,) = build_contamination_report(
        docs, make_df(spark, items, BENCHMARK.schema)
    ).collect()
    assert [
        (leak.item_id, f"{text[leak.start : leak.end]}.") for leak in report.leaks
    ] == items


def get_leak_similarities(
    spark, rows: list[tuple], items: list[str]
) -> dict[int, dict[int, float]]:
    benchmark = make_df(spark, list(enumerate(items)), BENCHMARK.schema)
    report = build_contamination_report(documents(spark, rows), benchmark).collect()
    return {
        doc.doc_id: {leak.item_id: leak.similarity for leak in doc.leaks}
        for doc in report
    }


@pytest.mark.parametrize("sharing", [50, 51, 200])
def test_detects_passages_shared_by_many_items(spark, sharing):
    context = generate_text(900, 40)
    prefix = generate_text(901, 9)
    suffix = generate_text(902, 9)
    items = [
        f"{context} {generate_text(1000 + i, 10 + i % 3 * 30)}" for i in range(sharing)
    ]
    items += [f"{prefix} name{i} {suffix}" for i in range(sharing)]
    rows = [
        make_contaminated_row(1, context, 20),
        make_contaminated_row(2, f"{prefix} changed {suffix}", 20),
    ]
    similarities = get_leak_similarities(spark, rows, items)

    def compute_reference_similarity(*texts: str) -> float:
        item, passage = (text.lower().replace(".", "").split() for text in texts)
        return compute_reference_score(item, passage) / MATCH_SCORE / len(item)

    for (doc_id, text, *_), first_item_id in zip(rows, (0, sharing)):
        leaked_item_ids = range(first_item_id, first_item_id + sharing)
        assert similarities[doc_id] == {
            i: compute_reference_similarity(items[i], text) for i in leaked_item_ids
        }


def test_template_seeds_fuzzy_match_but_is_not_flagged_alone(spark):
    questions = [[f"word{i}x{position}" for position in range(21)] for i in range(60)]
    items = [" ".join([TEMPLATE, *question]) for question in questions]
    edited_copy = " added ".join([TEMPLATE, *questions[3]])
    similarities = get_leak_similarities(
        spark,
        [make_contaminated_row(1, TEMPLATE), make_contaminated_row(2, edited_copy)],
        items,
    )
    assert similarities == {1: {}, 2: {3: (20 + 21 / 2) / 41}}


def test_handles_empty_tables(spark, leaking, benchmark):
    assert build_contamination_report(documents(spark, []), benchmark).collect() == []
    report = build_contamination_report(
        documents(spark, leaking[:1]), benchmark.limit(0)
    )
    assert report.collect() == [(1, False, 0.0, [])]
