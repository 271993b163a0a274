"""Tests for workbook conversion. Files built here are synthetic, some deliberately corrupted."""

from contextlib import suppress
from datetime import datetime
from tenderflow.plans.ingest import convert_workbooks_to_csv
from tenderflow.schemas import ATTEMPT_COLUMNS
from tenderflow.sources import xlsx
from tests.spreadsheets import build_workbook
from tests.support import to_sorted_tuples

TIMESTAMP = datetime(2024, 3, 31, 2, 30, 59)
VALID_ROW = (
    2**53 + 1,
    TIMESTAMP,
    ' Öster"reich" & <co> ',
    19.99,
    1,
    "UK_Card",
    0,
    "NA",
)

# Pairs of (input sheet row, expected parsed attempt).
CASES = [
    (VALID_ROW, VALID_ROW),
    ((), None),
    ((None, None, ""), None),
    (
        (2.0, TIMESTAMP.replace(microsecond=600_000)),
        (2, datetime(2024, 3, 31, 2, 31), *[None] * 6),
    ),
    ((3, str(TIMESTAMP), "", "12", "1", 5, True), (3, TIMESTAMP, *[None] * 6)),
    ((4.5, "2024-02-30 10:00:00", None, TIMESTAMP, 0.5, None, 1e10), (None,) * 8),
    ((None,) * 8 + ("a remark",), (None,) * 8),
]


def test_corrupt_workbook_raises_only_known_read_errors():
    content = build_workbook([VALID_ROW])
    for offset in range(len(content)):
        for byte in (0, 1, 12, 14, 255):
            with suppress(*xlsx.READ_ERRORS):
                list(
                    xlsx.iter_first_sheet_rows(
                        content[:offset] + bytes([byte]) + content[offset + 1 :], 8
                    )
                )


def test_sample_workbooks_pass_data_quality_checks(spark, medium_dir):
    attempts_pdf = convert_workbooks_to_csv(spark, medium_dir).toArrow().to_pandas()
    assert not attempts_pdf.duplicated(["file_id", "sheet_row"]).any()
    assert attempts_pdf.notna().mean().min() > 0.95
    assert set(attempts_pdf.tmsp.dropna().dt.year) == {2024}
