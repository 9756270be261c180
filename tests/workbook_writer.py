"""Builds small XLSX files for the tests."""

import io
import itertools
import zipfile
from xml.sax.saxutils import escape

SPREADSHEETML_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
OFFICE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
PACKAGE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/package/2006/relationships"
)


class RawCell(str):
    """Raw cell XML, with an `{at}` placeholder for the cell reference."""


def build_workbook(rows, shared_strings=True, leave_out=(), row_numbers=None) -> bytes:
    """Build an XLSX workbook with `rows` in its first worksheet.

    The first worksheet is stored as sheet2.xml; sheet1.xml holds a scratch worksheet.
    Strings are written as string cells and numbers as numeric cells. None values and
    empty rows are omitted.
    """
    shared_string_items = []

    def build_cell_xml(cell_ref, value):
        if value is None:
            return ""
        if isinstance(value, RawCell):
            return value.format(at=cell_ref)
        if not isinstance(value, str):
            return f'<c r="{cell_ref}"><v>{value}</v></c>'
        text_xml = f'<t xml:space="preserve">{escape(value, {chr(13): "&#13;"})}</t>'
        if not shared_strings:
            return f'<c r="{cell_ref}" t="inlineStr"><is>{text_xml}</is></c>'
        shared_string_items.append(f"<si>{text_xml}</si>")
        return f'<c r="{cell_ref}" t="s"><v>{len(shared_string_items) - 1}</v></c>'

    def build_sheet_xml(sheet_rows):
        rows_xml = "".join(
            f'<row r="{row_number}">'
            + "".join(
                build_cell_xml(
                    f"{_get_column_letters(column_index)}{row_number}", value
                )
                for column_index, value in enumerate(row)
            )
            + "</row>"
            for row_number, row in zip(
                row_numbers or itertools.count(1), sheet_rows, strict=False
            )
            if row
        )
        return f'<worksheet xmlns="{SPREADSHEETML_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'

    parts = {
        "_rels/.rels": _build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEETML_NS}" xmlns:r="{OFFICE_RELATIONSHIPS_NS}"><sheets>'
            '<sheet name="Report" sheetId="2" r:id="rId2"/>'
            '<sheet name="Scratch" sheetId="1" r:id="rId1"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": build_sheet_xml([["not this tab"]]),
        "xl/worksheets/sheet2.xml": build_sheet_xml(rows),
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEETML_NS}">{"".join(shared_string_items)}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for part_name in parts.keys() - set(leave_out):
            archive.writestr(part_name, parts[part_name])
    return buffer.getvalue()


def _build_relationships_xml(*relationships) -> str:
    relationships_xml = "".join(
        f'<Relationship Id="rId{rel_id}" Type="{OFFICE_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in enumerate(relationships, 1)
    )
    return f'<Relationships xmlns="{PACKAGE_RELATIONSHIPS_NS}">{relationships_xml}</Relationships>'


def _get_column_letters(column_index: int) -> str:
    return (
        _get_column_letters(column_index // 26 - 1) if column_index >= 26 else ""
    ) + chr(65 + column_index % 26)
