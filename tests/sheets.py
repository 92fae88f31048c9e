"""Build .xlsx test files directly from XML."""

import io
from collections.abc import Sequence
from string import ascii_uppercase
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/package/2006/relationships"
)

HISTORY_HEADERS = ["DATE_MOIS", "Energie", "depart", "POSTE_SOURCE"]


class RawCell(str):
    """A cell given as its attributes and content: ``t="e"><v>#REF!</v>``."""


def make_workbook(
    rows: Sequence[Sequence[object]],
    dates_from_1904: bool = False,
    replaced_parts: dict[str, str | None] | None = None,
) -> bytes:
    """Build a workbook with ``rows`` in its first sheet.

    A dummy second sheet is stored earlier in the archive to catch readers that rely on file order.
    """
    shared_strings: list[str] = []
    data_sheet = _sheet_xml(rows, shared_strings)
    dummy_sheet = _sheet_xml([["decoy"], [1]], shared_strings)
    parts = {
        "_rels/.rels": _relationships_xml(book=("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{MAIN_NS}" xmlns:r="{RELATIONSHIPS_NS}">'
            f'<workbookPr date1904="{int(dates_from_1904)}"/><sheets>'
            '<sheet name="Data" sheetId="2" r:id="data"/>'
            '<sheet name="Draft" sheetId="1" r:id="draft"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _relationships_xml(
            draft=("worksheet", "worksheets/sheet1.xml"),
            data=("worksheet", "/xl/worksheets/sheet2.xml"),
            texts=("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": dummy_sheet,
        "xl/worksheets/sheet2.xml": data_sheet,
        "xl/sharedStrings.xml": f'<sst xmlns="{MAIN_NS}">'
        + "".join(
            f'<si><t xml:space="preserve">{escape(text)}</t></si>'
            for text in shared_strings
        )
        + "</sst>",
    } | (replaced_parts or {})
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            if xml is not None:
                archive.writestr(name, xml)
    return buffer.getvalue()


def workbook_row(
    path: str, kind: str, content: bytes, modified_at: str = "2025-01-01"
) -> dict:
    """Build a row for the ``workbooks`` input table."""
    return {
        "file_path": path,
        "file_kind": kind,
        "modified_at": modified_at,
        "file_bytes": content,
    }


def _relationships_xml(**targets: tuple[str, str]) -> str:
    relationships = (
        f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{path}"/>'
        for rel_id, (rel_type, path) in targets.items()
    )
    return f'<Relationships xmlns="{PACKAGE_RELATIONSHIPS_NS}">{"".join(relationships)}</Relationships>'


def _sheet_xml(rows: Sequence[Sequence[object]], shared_strings: list[str]) -> str:
    def render_cell(cell_ref: str, value: object) -> str:
        if isinstance(value, RawCell):
            return f'<c r="{cell_ref}" {value}</c>'
        if isinstance(value, str):
            shared_strings.append(value)
            return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'
        return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'

    row_elements = (
        f'<row r="{row_number}">'
        + "".join(
            render_cell(f"{letter}{row_number}", value)
            for letter, value in zip(ascii_uppercase, row)
        )
        + "</row>"
        for row_number, row in enumerate(rows, 1)
    )
    return f'<worksheet xmlns="{MAIN_NS}"><sheetData>{"".join(row_elements)}</sheetData></worksheet>'
