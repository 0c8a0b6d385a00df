"""Helpers for building XLSX test files."""

import io
import zipfile
from collections.abc import Sequence
from datetime import datetime, timedelta
from xml.sax.saxutils import escape

from pricewright import schemas
from tests.shop import HEADERS, START_DATE

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def _build_relationships_xml(*relationships: tuple[str, str]) -> str:
    relationships_xml = "".join(
        f'<Relationship Id="r{i}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for i, (rel_type, target) in enumerate(relationships)
    )
    return (
        f'<Relationships xmlns="{PACKAGE_RELS_NS}">{relationships_xml}</Relationships>'
    )


def build_workbook(
    *sheets: Sequence[Sequence] | str, inline: bool = False, properties: str = ""
) -> bytes:
    """Build an XLSX file from sheets given as rows of values or raw XML. Sheet parts are numbered in reverse order."""
    shared_strings: dict[str, int] = {}

    def build_text_xml(value: str) -> str:
        return f'<t xml:space="preserve">{escape(value)}</t>'

    def build_cell_xml(address: str, value) -> str:
        if isinstance(value, datetime):
            value = (value - datetime(1899, 12, 30)) / timedelta(days=1)
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        if inline:
            return (
                f'<c r="{address}" t="inlineStr"><is>{build_text_xml(value)}</is></c>'
            )
        return f'<c r="{address}" t="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v></c>'

    def build_row_xml(row_no: int, values: Sequence) -> str:
        non_null_cells = [
            (f"{chr(65 + column)}{row_no}", value)
            for column, value in enumerate(values)
            if value is not None
        ]
        return (
            f'<row r="{row_no}">{"".join(build_cell_xml(*cell) for cell in non_null_cells)}</row>'
            if values
            else ""
        )

    def build_sheet_xml(rows: Sequence[Sequence]) -> str:
        rows_xml = "".join(
            build_row_xml(row_no, values) for row_no, values in enumerate(rows, start=1)
        )
        return f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'

    sheet_paths = [f"worksheets/sheet{len(sheets) - i}.xml" for i in range(len(sheets))]
    sheets_xml = "".join(
        f'<sheet name="S{i}" r:id="r{i}"/>' for i in range(len(sheets))
    )
    parts = {
        f"xl/{path}": sheet if isinstance(sheet, str) else build_sheet_xml(sheet)
        for path, sheet in zip(sheet_paths, sheets)
    }
    workbook_body = f"{properties}<sheets>{sheets_xml}</sheets>"
    parts |= {
        "_rels/.rels": _build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}">{workbook_body}</workbook>',
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            *[("worksheet", path) for path in sheet_paths],
            ("sharedStrings", "/xl/strings.xml"),
        ),
        "xl/strings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{"".join(f"<si>{build_text_xml(value)}</si>" for value in shared_strings)}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, xml in parts.items():
            archive.writestr(path, xml)
    return buffer.getvalue()


def lines_to_sheet(lines: Sequence[dict]) -> list[list]:
    return [HEADERS, *([line[name] for name in schemas.LINES.names] for line in lines)]


def build_upload_rows(*contents: bytes) -> list[dict]:
    """Build upload table rows with IDs starting at 1, upload times one day apart and the same file name."""
    return [
        {
            "file_id": file_id,
            "file_name": "sales.xlsx",
            "uploaded_at": START_DATE + timedelta(file_id),
            "file_bytes": content,
        }
        for file_id, content in enumerate(contents, start=1)
    ]
