"""Helpers for building small .xlsx test files."""

import io
import zipfile
from collections.abc import Sequence
from datetime import datetime, timedelta
from xml.sax.saxutils import escape

HEADER = (None, "tmsp", "country", "amount", "success", "PSP", "3D_secured", "card")

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_STYLES_XML = (
    f'<styleSheet {_MAIN_XMLNS}><numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd hh:mm"/>'
    '<numFmt numFmtId="165" formatCode="0.00 &quot;days&quot;"/></numFmts>'
    '<cellXfs><xf numFmtId="165"/><xf numFmtId="164"/></cellXfs></styleSheet>'
)


def build_workbook(
    rows: Sequence[Sequence], from_1904: bool = False, inline: bool = False
) -> bytes:
    """Build a workbook with the header and ``rows`` on its first sheet, stored as sheet2.xml."""
    shared_strings: list[str] = []
    epoch = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, str):
            text_runs = (
                f"<r><t>{escape(value[:2])}</t></r><r><t>{escape(value[2:])}</t></r>"
            )
            if inline:
                return f'<c r="{address}" t="inlineStr"><is>{text_runs}</is></c>'
            shared_strings.append(
                f"<si><t>{escape(value)}</t><rPh><t>hint</t></rPh></si>"
            )
            return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'
        if isinstance(value, datetime):
            return f'<c r="{address}" s="1"><v>{(value - epoch) / timedelta(days=1)}</v></c>'
        if isinstance(value, bool):
            return f'<c r="{address}" t="b"><v>{int(value)}</v></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_sheet(data_rows: Sequence[Sequence]) -> str:
        xml = ""
        for row_number, row in enumerate([HEADER, *data_rows], start=1):
            cells = (
                render_cell(f"{column}{row_number}", value)
                for column, value in zip("ABCDEFGHI", row)
            )
            xml += f'<row r="{row_number}">{"".join(cells)}</row>' if row else ""
        return f"<worksheet {_MAIN_XMLNS}><sheetData>{xml}</sheetData></worksheet>"

    parts = {
        "_rels/.rels": _build_relationships_xml(
            main=("officeDocument", "xl/workbook.xml")
        ),
        "xl/workbook.xml": (
            f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><workbookPr date1904="{int(from_1904)}"/>'
            '<sheets><sheet name="data" r:id="data"/><sheet name="notes" r:id="notes"/></sheets>'
            "</workbook>"
        ),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            notes=("worksheet", "worksheets/sheet1.xml"),
            data=("worksheet", "/xl/worksheets/sheet2.xml"),
            styles=("styles", "styles.xml"),
            strings=("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": render_sheet([(-1, "not an attempt")]),
        "xl/worksheets/sheet2.xml": render_sheet(rows),
        "xl/styles.xml": _STYLES_XML,
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{''.join(shared_strings)}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def _build_relationships_xml(**targets: tuple[str, str]) -> str:
    relationships = (
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in targets.items()
    )
    return f"<Relationships>{''.join(relationships)}</Relationships>"
