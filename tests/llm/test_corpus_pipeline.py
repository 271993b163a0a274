"""The low-quality documents, duplicates and credential in this module are synthetic test data."""

import pytest

import corpus_pipeline
from tenderflow.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tenderflow.session import materialize
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    row,
    add_conflicting_columns,
)
from tests.support import write_table

BENCHMARK_ITEM = generate_text(1000, 35)
CLEAN_ROWS = [row(i, generate_text(i, 200), "abc"[i % 3]) for i in range(60)]
LOW_QUALITY_ROWS = [
    row(100 + i, generate_text(100 + i, 200).replace(" ", "$$$ ")) for i in range(20)
]
DUPLICATE_ROWS = [
    row(200, CLEAN_ROWS[0][1]),
    row(201, CLEAN_ROWS[0][1].replace(" ", "\n", 1)),
]
CONTAMINATED_ROW = row(300, f"{generate_text(300, 100)} {BENCHMARK_ITEM}")
SECRET_ROW = row(400, f"{generate_text(400, 100)} password=k3v9Qz71mw")


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    write_table(DOCUMENTS, CLEAN_ROWS + LOW_QUALITY_ROWS, corpus_dir)
    write_table(
        LABELS,
        [
            (doc[0], int(doc in CLEAN_ROWS), 0)
            for doc in (CLEAN_ROWS + LOW_QUALITY_ROWS)[::2]
        ],
        corpus_dir,
    )
    write_table(BENCHMARK, [(1, BENCHMARK_ITEM)], corpus_dir)
    return str(corpus_dir)


def test_each_stage_changes_only_targeted_rows(spark, data_dir):
    docs = documents(
        spark,
        [
            *CLEAN_ROWS,
            *LOW_QUALITY_ROWS,
            *DUPLICATE_ROWS,
            CONTAMINATED_ROW,
            SECRET_ROW,
            *make_edge_case_rows(),
        ],
    )
    snapshots = [docs.select(DOCUMENTS.schema.names).collect()]
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, add_conflicting_columns(docs), data_dir), name)
        snapshots.append(docs.collect())
    raw, filtered, deduplicated, decontaminated, masked, mixed = snapshots

    def get_removed_ids(before: list, after: list) -> list:
        assert set(after) <= set(before)
        return sorted(
            row.doc_id for row in set(before) if before.count(row) > after.count(row)
        )

    assert get_removed_ids(raw, filtered) == [*range(100, 120), 9001, 9002, 9003]
    assert get_removed_ids(filtered, deduplicated) == [200, 201, 9007]
    assert get_removed_ids(deduplicated, decontaminated) == [300]
    assert len(masked) == len(decontaminated)
    assert set(masked) - set(decontaminated) == {
        row(400, SECRET_ROW[1].replace("k3v9Qz71mw", "[SECRET]"))
    }
    assert {row[:5] for row in mixed} <= set(masked)
    assert {row.copy_no for row in mixed} == {1, 2}


def test_empty_inputs_produce_empty_output(spark, tmp_path):
    for table in (DOCUMENTS, LABELS, BENCHMARK):
        write_table(table, [], tmp_path)
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed.columns == [*DOCUMENTS.schema.names, "copy_no"]
    assert mixed.collect() == []
