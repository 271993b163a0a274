"""Parse raw cells from a workbook's first sheet (ECMA-376). Type casting is left to Spark.

This module runs on executors and depends only on the standard library.
"""

import io
import lzma
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from string import digits
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Exceptions raised when parsing a truncated, encrypted, corrupt or non-XLSX file.
READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# IDs of the built-in date and time number formats.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}

_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^]]*]|[\\_*].')
_DATE_TOKEN = re.compile("[ymdhs]", re.IGNORECASE)
_ESCAPED_CHARACTER = re.compile("_x(00[0-9A-Fa-f]{2})_")

Cell = tuple[str, str]


def iter_first_sheet_rows(
    content: bytes, num_columns: int
) -> Iterator[tuple[int, list[Cell | None]]]:
    """Yield the row number and the first ``num_columns`` cells of each non-empty row.

    A cell is ``(kind, text)``. The kinds are ``text``, ``number``, ``days_1900`` and ``days_1904``
    (serial dates), ``iso_date`` and ``other`` (booleans and errors).
    """
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook_part = _read_relationships(archive, "")["officeDocument"]
        workbook = ElementTree.fromstring(archive.read(workbook_part))
        parts = _read_relationships(archive, workbook_part)

        first_sheet = workbook.findall("{*}sheets/{*}sheet")[0]
        (sheet_rel_id,) = (
            value for name, value in first_sheet.items() if name.endswith("}id")
        )
        strings = [
            _extract_rich_text(item)
            for item in _iter_elements(archive, parts.get("sharedStrings"), "si")
        ]
        settings = workbook.findall("{*}workbookPr")
        is_1904 = any(setting.get("date1904") in ("1", "true") for setting in settings)
        date_kinds = dict.fromkeys(
            _read_date_styles(archive, parts.get("styles")),
            "days_1904" if is_1904 else "days_1900",
        )

        row_no = 0
        for row in _iter_elements(archive, parts[sheet_rel_id], "row"):
            row_no = int(row.get("r", row_no + 1))
            namespace = row.tag.removesuffix("row")
            cells, column_no = {}, 0
            for element in row:
                column_no = (
                    _parse_column_number(element.get("r", "").rstrip(digits))
                    or column_no + 1
                )
                if cell := _parse_cell(element, namespace, strings, date_kinds):
                    cells[column_no] = cell
            if cells:
                yield row_no, [cells.get(i) for i in range(1, num_columns + 1)]


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the target paths of ``part``'s relationships, keyed by both id and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, f"_rels/{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target
        )
    return targets


def _iter_elements(
    archive: zipfile.ZipFile, part: str | None, tag: str
) -> Iterator[Element]:
    """Yield the ``tag`` elements of a part, clearing each after use to free memory."""
    if part is None:
        return
    suffix = "}" + tag
    with archive.open(part) as xml:
        for _, element in ElementTree.iterparse(xml):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _read_date_styles(archive: zipfile.ZipFile, part: str | None) -> list[str]:
    """Return the indices of the cell styles that format a number as a date."""
    if part is None:
        return []
    styles = ElementTree.fromstring(archive.read(part))
    date_format_ids = _DATE_FORMAT_IDS | {
        int(custom_format.attrib["numFmtId"])
        for custom_format in styles.iterfind("{*}numFmts/{*}numFmt")
        if _DATE_TOKEN.search(
            _FORMAT_LITERALS.sub("", custom_format.get("formatCode", ""))
        )
    }
    format_ids = (
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return [
        str(i) for i, format_id in enumerate(format_ids) if format_id in date_format_ids
    ]


def _parse_cell(
    element: Element, namespace: str, strings: list[str], date_kinds: dict[str, str]
) -> Cell | None:
    text = element.findtext(namespace + "v")
    match element.get("t", "n"):
        case "n":
            kind = date_kinds.get(element.get("s", "0"), "number")
        case "s":
            kind, text = "text", text and strings[int(text)]
        case "inlineStr":
            kind = "text"
            text = "".join(map(_extract_rich_text, element.findall(namespace + "is")))
        case "str":
            kind = "text"
        case "d":
            kind = "iso_date"
        case _:
            kind = "other"
    return (kind, text) if text else None


def _extract_rich_text(item: Element) -> str:
    """Concatenate the text runs of a string item, excluding phonetic hints."""
    namespace = item.tag[: item.tag.find("}") + 1]
    text = item.findtext(namespace + "t", "")
    for run in item.findall(namespace + "r"):
        text += run.findtext(namespace + "t", "")
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _parse_column_number(letters: str) -> int:
    """Convert column letters to a number: 1 for ``A``, 27 for ``AA``, 0 for no cell reference."""
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
