"""Helpers for building minimal .xlsx files in tests."""

from __future__ import annotations

import io
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape
from zipfile import ZipFile, ZipInfo

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

# Styles 1 and 2 are date formats. Style 3 is a number format that could be mistaken for one.
STYLES_XML = f"""<styleSheet xmlns="{SPREADSHEET_NS}"><numFmts>
<numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>
<numFmt numFmtId="165" formatCode="[Red]0.0 &quot;days&quot;"/></numFmts>
<cellXfs><xf/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>"""


def make_sheet_xml(*rows: Sequence) -> str:
    """Serialize rows of strings, numbers and datetimes to XML, omitting cells that are None."""

    def make_cell_xml(cell_ref: str, value) -> str:
        if isinstance(value, str):
            return (
                f'<c r="{cell_ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            )
        if isinstance(value, datetime):
            serial_date = (value - datetime(1899, 12, 30)) / timedelta(days=1)
            return f'<c r="{cell_ref}" s="1"><v>{serial_date}</v></c>'
        return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'

    def make_row_xml(row_num: int, values: Sequence) -> str:
        cells = (
            make_cell_xml(f"{chr(code)}{row_num}", value)
            for code, value in enumerate(values, ord("A"))
        )
        return f'<row r="{row_num}">{"".join(cells)}</row>'

    return "".join(
        make_row_xml(row_num, values) for row_num, values in enumerate(rows, 1)
    )


def make_workbook(
    sheets: Mapping[str, str], shared_strings_xml: str = "", properties_xml: str = ""
) -> bytes:
    """Build .xlsx bytes from sheet names and row XML, numbering sheet parts in reverse tab order."""

    def make_rels_xml(relationships: Mapping[str, tuple[str, str]]) -> str:
        entries_xml = "".join(
            f'<Relationship Id="{rel_id}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in relationships.items()
        )
        return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{entries_xml}</Relationships>'

    sheet_paths = {
        name: f"xl/sheet{part_num}.xml"
        for part_num, name in enumerate(reversed(sheets), 1)
    }
    sheets_xml = "".join(f'<sheet name="{name}" r:id="to-{name}"/>' for name in sheets)
    parts = {
        "_rels/.rels": make_rels_xml({"book": ("officeDocument", "xl/workbook.xml")}),
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}">{properties_xml}'
            f"<sheets>{sheets_xml}</sheets></workbook>"
        ),
        "xl/_rels/workbook.xml.rels": make_rels_xml(
            {
                f"to-{name}": ("worksheet", f"/{path}")
                for name, path in sheet_paths.items()
            }
            | {"a": ("styles", "styles.xml"), "b": ("sharedStrings", "strings.xml")}
        ),
        "xl/styles.xml": STYLES_XML,
        "xl/strings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings_xml}</sst>',
    }
    for name, rows_xml in sheets.items():
        parts[sheet_paths[name]] = (
            f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )

    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for path, part_xml in parts.items():
            archive.writestr(ZipInfo(path), part_xml)
    return buffer.getvalue()


def write_source_file(
    base_dir: Path, source: str, filename: str, content: bytes
) -> None:
    """Write a file to the source's workbook input directory, creating the directory if needed."""
    (base_dir / source).mkdir(parents=True, exist_ok=True)
    (base_dir / source / filename).write_bytes(content)
