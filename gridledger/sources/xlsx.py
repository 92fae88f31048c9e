"""Parse the cells of an .xlsx file's first sheet (ECMA-376).

This is the only step with no native Spark expression. It only distinguishes text from numbers;
headers, types and dates are handled in ``workbooks``.
"""

import io
import math
import posixpath
import re
from collections.abc import Iterator
from typing import NamedTuple
from xml.etree.ElementTree import Element, fromstring, iterparse
from zipfile import ZipFile

# Text, a number, or None for any other cell value, such as an error.
Cell = str | float | None

MAX_ROWS = 1_048_576

_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")


class Sheet(NamedTuple):
    """Non-empty cells keyed by row and column number, plus the workbook's date system."""

    rows: dict[int, dict[int, Cell]]
    dates_from_1904: bool


def read_first_sheet(content: bytes) -> Sheet:
    """Read the first sheet in tab order. Raises if ``content`` is not a complete workbook."""
    with ZipFile(io.BytesIO(content)) as package:
        workbook_path = next(
            path
            for _, rel_type, path in _read_relationships(package, "")
            if rel_type == "officeDocument"
        )
        workbook = fromstring(package.read(workbook_path))
        rels = _read_relationships(package, workbook_path)
        sheet = workbook.find("{*}sheets/{*}sheet")
        sheet_rel_id = next(
            value for name, value in sheet.attrib.items() if name.endswith("}id")
        )
        sheet_path = next(path for rel_id, _, path in rels if rel_id == sheet_rel_id)
        shared_strings = [
            _rich_text(item)
            for _, rel_type, path in rels
            if rel_type == "sharedStrings"
            for item in _iter_elements(package, path, "si")
        ]
        rows, row_number = {}, 0
        for row in _iter_elements(package, sheet_path, "row"):
            row_number = int(row.get("r", row_number + 1))
            if not 1 <= row_number <= MAX_ROWS:
                raise ValueError(f"Row {row_number} lies outside the sheet")
            if cells := dict(_iter_non_empty_cells(row, shared_strings)):
                rows[row_number] = cells
    properties = workbook.find("{*}workbookPr")
    return Sheet(
        rows, properties is not None and properties.get("date1904") in ("1", "true")
    )


def _read_relationships(package: ZipFile, part: str) -> list[tuple[str, str, str]]:
    """Return the ID, type and target path of each relationship of a package part."""
    directory, name = posixpath.split(part)
    return [
        (
            rel.get("Id"),
            rel.get("Type").rpartition("/")[2],
            posixpath.normpath(posixpath.join(directory, rel.get("Target"))).lstrip(
                "/"
            ),
        )
        for rel in fromstring(
            package.read(posixpath.join(directory, "_rels", f"{name}.rels"))
        )
    ]


def _iter_elements(package: ZipFile, part: str, tag: str) -> Iterator[Element]:
    suffix = "}" + tag
    with package.open(part) as xml:
        for _, element in iterparse(xml):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _iter_non_empty_cells(
    row: Element, shared_strings: list[str]
) -> Iterator[tuple[int, Cell]]:
    namespace, column = row.tag.removesuffix("row"), 0
    for cell in row.iterfind(namespace + "c"):
        letters = cell.get("r", "").rstrip("0123456789")
        column = _column_number(letters) if letters else column + 1
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(namespace + "v")
        if (
            cell_type == "inlineStr"
            and (inline := cell.find(namespace + "is")) is not None
        ):
            yield column, _rich_text(inline)
        elif cell_type == "str" and raw_value is not None:
            yield column, _unescape(raw_value)
        elif not raw_value:
            continue
        elif cell_type == "s":
            yield column, shared_strings[int(raw_value)]
        elif cell_type == "d":
            yield column, raw_value.partition("T")[0]
        elif cell_type == "n" and math.isfinite(number := float(raw_value)):
            yield column, number
        else:
            yield column, None


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _rich_text(item: Element) -> str:
    """Return the plain text or concatenated rich text runs, skipping phonetic hints."""
    namespace = item.tag[: item.tag.index("}") + 1]
    runs = [item, *item.findall(namespace + "r")]
    return _unescape("".join(run.findtext(namespace + "t", "") for run in runs))


def _unescape(text: str) -> str:
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
