"""Tests for secret detection and redaction. All credentials are fake."""

import hashlib
import random
import re

import pytest

from tenderflow.llm.queries import secret_findings
from tenderflow.llm.secret_scan import find_secrets, redact_secrets
from tenderflow.llm.tables import DOCUMENTS
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    row,
)
from tests.support import write_table

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
MANUAL_KEY, OWN_KEY, TEAM_KEY = (
    f"AKIA{name}0123456789" for name in ("MANUAL", "OWNERS", "TEAMED")
)
MANUAL_TOKEN, OWN_TOKEN = (
    f"ghp_{name}abcdefghij0123456789" for name in ("Manual", "Owners")
)
HEX_STRING = "0123456789abcdef" * 2


def reference_spans(text: str) -> list[str]:
    detectors = [
        ("assign", ASSIGNMENT_PATTERN, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (match.start(), i, f"{kind}:{match.start()}:{match.end()}")
        for i, (kind, pattern, group, min_length) in enumerate(detectors)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(spans)]


def test_base_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"=: '\"\n😀Z",
        "token",
        "ToKen",
        "API_KEY",
        "secret=",
        "AKIA",
        HEX_STRING[:16],
        "ABCD1234",
    ]
    rows = [
        row(i, "".join(rng.choices(fragments, k=60))) for i in range(300)
    ] + make_edge_case_rows()
    rows += [
        rows[0],
        row(400, "token=token: abcdefgh"),
        row(401, f"é token={HEX_STRING} " * 20_000),
    ]
    write_table(DOCUMENTS, rows, tmp_path)

    def make_expected_row(doc_id: int | None, text: str | None) -> tuple:
        serialized_spans = ",".join(reference_spans(text or ""))
        counts = map(serialized_spans.count, ("assign", "access", "hex"))
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    actual = [tuple(row[:6]) for row in secret_findings(spark, str(tmp_path)).collect()]
    assert sorted(actual, key=str) == sorted(
        (make_expected_row(*row[:2]) for row in rows), key=str
    )


@pytest.fixture(scope="module")
def rows():
    return [
        *(row(i, f"{MANUAL_KEY} {MANUAL_TOKEN}", f"owner {i % 6}") for i in range(12)),
        *(row(20 + i, f"key {OWN_KEY}", None) for i in range(12)),
        *(row(40 + i, TEAM_KEY, f"owner {i}") for i in range(2)),
        row(50, "password = 'changeme123', secret: aaaaaaaaaa"),
        *[
            row(
                None,
                f'{generate_text(1, 900)} 😀 token = "{HEX_STRING}" {OWN_TOKEN} db://me:s3cr3tpw@host',
            )
        ]
        * 2,
        *make_edge_case_rows(),
    ]


def test_owner_count_distinguishes_examples_from_live_credentials(spark, rows):
    findings_df = find_secrets(documents(spark, rows))
    assert {
        (r.kind, r.n_owners, r.n_repositories, r.verdict) for r in findings_df.collect()
    } == {
        ("access", 6, 12, "example"),
        ("vendor", 6, 12, "example"),
        ("access", 1, 12, "live"),
        ("access", 2, 2, "shared"),
        ("assign", 1, 1, "placeholder"),
        *((kind, 1, 1, "live") for kind in ("assign", "hex", "vendor", "url_password")),
    }


def test_redacts_only_live_and_shared_secrets(spark, rows):
    docs = documents(spark, rows)
    redacted_df = redact_secrets(docs)
    assert redacted_df.columns == docs.columns
    assert "Python" not in get_executed_plan(redacted_df)
    secret_pattern = "|".join([OWN_KEY, TEAM_KEY, HEX_STRING, OWN_TOKEN, "s3cr3tpw"])
    expected = [
        (doc_id, text and re.sub(secret_pattern, "[SECRET]", text))
        for doc_id, text, *_ in rows
    ]
    assert sorted((tuple(r[:2]) for r in redacted_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_empty_input_returns_no_secrets(spark):
    assert find_secrets(documents(spark, [])).collect() == []
