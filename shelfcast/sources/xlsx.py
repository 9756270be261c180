"""Parse the first sheet of an XLSX file. Runs on executors and uses only the standard library."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

_ESCAPED_CHARACTER = re.compile(r"_x(00[01][0-9A-F]|005F)_")
_MAX_SHEET_ROWS = 2**20


class NumericCell(str):
    """String value of a numeric cell, which may be an Excel serial date."""


def iter_first_sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield (row number, cells) for each non-empty row, with cells keyed by 1-based column."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook_path = _read_relationships(archive, "")["officeDocument"]
        parts = _read_relationships(archive, workbook_path)
        first_sheet = ElementTree.fromstring(archive.read(workbook_path)).find(
            "{*}sheets/{*}sheet"
        )
        (rel_id,) = (
            value for name, value in first_sheet.attrib.items() if name.endswith("}id")
        )
        shared_strings = []
        if "sharedStrings" in parts:
            shared_strings = list(
                map(
                    _extract_text,
                    ElementTree.fromstring(archive.read(parts["sharedStrings"])),
                )
            )
        row_number, seen = 0, set()
        for _, element in ElementTree.iterparse(archive.open(parts[rel_id])):
            if element.tag.endswith("}row"):
                row_number = int(element.get("r", row_number + 1))
                if row_number in seen or not 1 <= row_number <= _MAX_SHEET_ROWS:
                    raise ValueError(
                        f"row number {row_number} is repeated or out of range"
                    )
                seen.add(row_number)
                if cells := _parse_cells(element, shared_strings):
                    yield row_number, cells
                element.clear()


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the target paths of `part`'s relationships, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    relationships = ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return {
        key: posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
            "/"
        )
        for rel in relationships
        for key in (rel.attrib["Id"], posixpath.basename(rel.attrib["Type"]))
    }


def _parse_cells(row: Element, shared_strings: list[str]) -> dict[int, str]:
    namespace = row.tag.removesuffix("row")
    cells, column = {}, 0
    for cell in row.iter(f"{namespace}c"):
        cell_ref = cell.get("r")
        cell_type = cell.get("t", "n")
        column = (
            _column_number(cell_ref.rstrip("0123456789")) if cell_ref else column + 1
        )
        inline_string = cell.find(f"{namespace}is")
        raw_value = cell.findtext(f"{namespace}v")
        if inline_string is not None:
            cells[column] = _extract_text(inline_string)
        elif raw_value and cell_type == "s":
            cells[column] = shared_strings[int(raw_value)]
        elif raw_value and cell_type == "n":
            cells[column] = NumericCell(raw_value)
        elif raw_value and cell_type == "b":
            cells[column] = "TRUE" if raw_value == "1" else "FALSE"
        elif raw_value is not None:
            cells[column] = raw_value
    return cells


def _extract_text(string: Element) -> str:
    """Concatenate a string element's rich text runs, skipping phonetic runs."""
    runs = (run for run in string if not run.tag.endswith("}rPh"))
    text_nodes = (
        node for run in runs for node in run.iter() if node.tag.endswith("}t")
    )
    text = "".join(node.text or "" for node in text_nodes)
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
