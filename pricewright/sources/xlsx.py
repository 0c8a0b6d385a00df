"""Parse the cells of an xlsx file as strings within a task. Type casting and validation are left to Spark."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from functools import lru_cache
from xml.etree import ElementTree

# Keep the first chunk of a sheet small, because every reader has to parse it to get the header.
FIRST_CHUNK_BYTES = 16 * 1024
CHUNK_BYTES = 128 * 1024

SHEET_ROOT_PATTERN = re.compile(rb"<(?:\w+:)?worksheet\b[^>]*>")
SHEET_DATA_PATTERN = re.compile(rb"<(\w+:|)sheetData\s*>")
NUMBERED_ROW_PATTERN = re.compile(rb"<(?:\w+:)?row\s[^>]*?\br=")
ESCAPED_CHARACTER_PATTERN = re.compile(r"_x(00[01][0-9A-F]|005F)_")
# Days to add to a serial date in the 1904 date system to convert it to the default 1900 system.
DAYS_TO_1904 = 1462


def _unescape(text: str) -> str:
    return (
        ESCAPED_CHARACTER_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _parse_string_item(item: ElementTree.Element, namespace: str) -> str:
    """Return the text of a shared or inline string, concatenating rich text runs and ignoring phonetic hints."""
    runs = (run.findtext(namespace + "t", "") for run in item.findall(namespace + "r"))
    return _unescape(item.findtext(namespace + "t") or "".join(runs))


def _get_namespace(root: ElementTree.Element) -> str:
    return root.tag[: root.tag.find("}") + 1]


def plain_number(text: str) -> str:
    """Format a number without an exponent or redundant decimals, so that a code like 123 never becomes '123.0'."""
    try:
        if text.lstrip("-").isdigit():
            return str(int(text))
        value = float(text)
    except ValueError:
        return text
    if value.is_integer():
        return str(round(Decimal(text)))
    shortest_repr = repr(value)
    return (
        format(Decimal(shortest_repr), "f") if "e" in shortest_repr else shortest_repr
    )


def column_number(letters: str) -> int:
    """Convert column letters to a 1-based index, e.g. 'A' to 1 and 'AA' to 27."""
    number = 0
    for letter in letters:
        number = 26 * number + ord(letter) - ord("A") + 1
    return number


class Workbook:
    """Reads the sheets of an xlsx file in workbook order. Opening or reading a corrupt file raises an exception."""

    def __init__(self, content: bytes) -> None:
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        workbook_path = dict(self._links("").values()).get(
            "officeDocument", "xl/workbook.xml"
        )
        root = self._parse(workbook_path)
        relationships = self._links(workbook_path)
        if root.tag != _get_namespace(root) + "workbook":
            raise ValueError("the document is not a workbook")
        sheet_rel_ids = [
            value
            for sheet in root.iterfind("{*}sheets/{*}sheet")
            for attribute, value in sheet.items()
            if attribute.endswith("}id")
        ]
        self.sheets = [relationships[rel_id][1] for rel_id in sheet_rel_ids]
        uses_1904_dates = any(
            item.get("date1904") in ("1", "true")
            for item in root.iterfind("{*}workbookPr")
        )
        self.serial_offset = DAYS_TO_1904 if uses_1904_dates else 0
        # Cache the conversions, since the same few column letters, codes and prices recur throughout a workbook.
        self._column_number, self._plain_number = (
            lru_cache(4096)(func) for func in (column_number, plain_number)
        )
        self._strings = []
        if strings_path := dict(relationships.values()).get("sharedStrings"):
            string_table = self._parse(strings_path)
            namespace = _get_namespace(string_table)
            self._strings = [
                _parse_string_item(item, namespace)
                for item in string_table.findall(namespace + "si")
            ]

    def _parse(self, part_path: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._archive.read(part_path))

    def _links(self, part_path: str) -> dict[str, tuple[str, str]]:
        """Return a part's relationships as a mapping from relationship ID to (type, archive path)."""
        folder, name = posixpath.split(part_path)
        rels_path = posixpath.join(folder, "_rels", f"{name}.rels")
        if rels_path not in self._archive.namelist():
            return {}
        relationships = {}
        for rel in self._parse(rels_path):
            target = posixpath.normpath(posixpath.join("/", folder, rel.get("Target")))
            relationships[rel.get("Id")] = (
                posixpath.basename(rel.get("Type")),
                target.lstrip("/"),
            )
        return relationships

    def pieces(self, sheet_path: str) -> Iterator[bytes]:
        """Split a sheet at row boundaries into small XML documents. This is cheap, so tasks can parse in parallel."""
        buffer = bytearray()
        opening_tags = None
        offset = 0
        with self._archive.open(sheet_path) as stream:
            while block := stream.read(CHUNK_BYTES):
                buffer += block
                if opening_tags is None:
                    data_tag = SHEET_DATA_PATTERN.search(buffer, offset)
                    if not (
                        data_tag and (root_tag := SHEET_ROOT_PATTERN.search(buffer))
                    ):
                        offset = max(buffer.rfind(b"<"), 0)
                        continue
                    opening_tags, offset = (
                        buffer[: root_tag.end()] + data_tag[0],
                        data_tag.end() + FIRST_CHUNK_BYTES,
                    )
                    closing_tags = b"</%bsheetData></%bworksheet>" % (
                        data_tag[1],
                        data_tag[1],
                    )
                while row_tag := NUMBERED_ROW_PATTERN.search(buffer, offset):
                    yield bytes(buffer[: row_tag.start()]) + closing_tags
                    buffer, offset = (
                        opening_tags + buffer[row_tag.start() :],
                        len(opening_tags) + CHUNK_BYTES,
                    )
                offset = max(offset, len(buffer))
        yield bytes(buffer)

    def rows(self, chunk: bytes) -> Iterator[tuple[int, dict[int, str]]]:
        """Yield each row's number and the text of its non-empty cells, keyed by column number."""
        root = ElementTree.fromstring(chunk)
        namespace = _get_namespace(root)
        row_no = 0
        for row in root.iter(namespace + "row"):
            row_no = int(row.get("r", row_no + 1))
            column, cells = 0, {}
            for cell in row.findall(namespace + "c"):
                address = cell.get("r")
                column = (
                    self._column_number(address.rstrip("0123456789"))
                    if address
                    else column + 1
                )
                if text := self._text(cell, namespace):
                    cells[column] = text
            yield row_no, cells

    def _text(self, cell: ElementTree.Element, namespace: str) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(
                _parse_string_item(item, namespace)
                for item in cell.findall(namespace + "is")
            )
        value = cell.findtext(namespace + "v")
        if not value:
            return None
        if cell_type == "n":
            return self._plain_number(value)
        if cell_type == "s":
            return self._strings[int(value)]
        if cell_type == "b":
            return "FALSE" if value == "0" else "TRUE"
        return _unescape(value)
