"""Extract a text column from an xlsx file. Runs on executors using only the standard library."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    LookupError,
    ValueError,
)


class WorkbookError(Exception):
    """Raised when parsing fails, with the reason ``no_sheet``, ``no_heading`` or ``unreadable``."""


def read_column_cells(
    content: bytes, sheet_name: str, header: str
) -> Iterator[tuple[int, str]]:
    """Yield the row number and value of each non-empty text cell in the ``header`` column.

    The first row containing text is treated as the header row.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            sheet_part, strings_part = _find_parts(archive, sheet_name)
            shared = (
                list(map(_extract_text, _iter_elements(archive, strings_part, "si")))
                if strings_part
                else []
            )
            rows = _iter_nonempty_rows(archive, sheet_part, shared)
            _, headers = next(rows, (0, {}))
            column_no = next(
                (column_no for column_no, text in headers.items() if text == header),
                None,
            )
            if column_no is None:
                raise WorkbookError("no_heading")
            yield from (
                (row_no, cells[column_no])
                for row_no, cells in rows
                if column_no in cells
            )
    except _DAMAGE as error:
        raise WorkbookError("unreadable") from error


def _find_parts(archive: zipfile.ZipFile, sheet_name: str) -> tuple[str, str | None]:
    """Return the archive paths of the worksheet and the shared strings table."""
    parts_by_id, strings_part = {}, None
    for relationship in _iter_elements(
        archive, "xl/_rels/workbook.xml.rels", "Relationship"
    ):
        part = posixpath.normpath(
            posixpath.join("xl", relationship.attrib["Target"])
        ).lstrip("/")
        parts_by_id[relationship.get("Id")] = part
        if relationship.get("Type", "").endswith("/sharedStrings"):
            strings_part = part
    for sheet in _iter_elements(archive, "xl/workbook.xml", "sheet"):
        attributes = {_local_name(name): value for name, value in sheet.items()}
        if attributes["name"] == sheet_name:
            return parts_by_id[attributes["id"]], strings_part
    raise WorkbookError("no_sheet")


def _iter_nonempty_rows(
    archive: zipfile.ZipFile, part: str, shared: list[str]
) -> Iterator[tuple[int, dict[int, str]]]:
    row_no = 0
    for row in _iter_elements(archive, part, "row"):
        row_no = int(row.get("r", row_no + 1))
        cells, column_no = {}, 0
        for cell in row.iterfind("{*}c"):
            column_no = _column_number(cell.get("r", "")) or column_no + 1
            if text := _cell_text(cell, shared):
                cells[column_no] = text
        if cells:
            yield row_no, cells


def _cell_text(cell: ElementTree.Element, shared: list[str]) -> str | None:
    cell_type = cell.get("t")
    value = cell.findtext("{*}v")
    if cell_type == "s" and value:
        return shared[int(value)]
    if cell_type == "inlineStr":
        return "".join(map(_extract_text, cell.iterfind("{*}is")))
    return _unescape(value) if cell_type == "str" and value else None


def _extract_text(string: ElementTree.Element) -> str:
    text_elements = [*string.iterfind("{*}t"), *string.iterfind("{*}r/{*}t")]
    return _unescape("".join(element.text or "" for element in text_elements))


def _unescape(text: str) -> str:
    """Decode xlsx ``_xHHHH_`` escape sequences, which represent UTF-16 code units."""
    code_units = re.sub(
        r"_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text
    )
    return code_units.encode("utf-16-le", "surrogatepass").decode(
        "utf-16-le", "replace"
    )


def _column_number(cell_ref: str) -> int:
    column_no = 0
    for letter in cell_ref.rstrip("0123456789"):
        column_no = column_no * 26 + ord(letter) - ord("A") + 1
    return column_no


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if _local_name(element.tag) == tag:
                yield element
                element.clear()


def _local_name(name: str) -> str:
    return name.rpartition("}")[2]
