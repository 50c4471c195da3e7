"""Parse an XLSX file (ECMA-376) into the raw text and type of each cell.

This is the only place cells are processed in Python. Spark expressions interpret their values.
"""

from __future__ import annotations

import io
import posixpath
import re
import zlib
from collections.abc import Collection, Iterator
from functools import cache, reduce
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import BadZipFile, ZipFile

# Exceptions raised when reading a corrupt, encrypted or non-XLSX file.
CORRUPT_FILE_ERRORS = (
    BadZipFile,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
    zlib.error,
)

# Built-in number formats that display a date or time.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
# Quoted text, colors and escaped characters, whose letters must not be read as date tokens.
_FORMAT_DECORATION = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_DATE_LETTER = re.compile("[dmyhs]", re.IGNORECASE)
_ESCAPED_CHARACTER = re.compile("_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")
_CELL_TYPES = {
    "s": "text",
    "str": "text",
    "inlineStr": "text",
    "b": "boolean",
    "d": "date",
}
_MAX_COLUMNS = 16_384

# (row number, raw cell text, cell types); both lists are indexed by column position.
Row = tuple[int, list[str | None], list[str | None]]


class Workbook:
    """XLSX workbook reader. Error cells, empty strings and ``null_words`` are read as null."""

    def __init__(self, content: bytes, null_words: Collection[str]) -> None:
        self._archive = ZipFile(io.BytesIO(content))
        self._null_words = frozenset(null_words)
        workbook_part = dict(self._related("").values())["officeDocument"]
        relationships = self._related(workbook_part)
        parts = dict(relationships.values())
        root = self._parse(workbook_part)
        self.date1904 = any(
            settings.get("date1904") in ("1", "true")
            for settings in root.iterfind("{*}workbookPr")
        )
        self.sheets = [
            (sheet.attrib["name"], relationships[value][1])
            for sheet in root.iterfind("{*}sheets/{*}sheet")
            for key, value in sheet.items()
            if key.endswith("}id")
        ]
        shared = (
            self._stream(parts["sharedStrings"], "si")
            if "sharedStrings" in parts
            else ()
        )
        self._strings = [_extract_text(item) for item in shared]
        self._date_styles = (
            _date_styles(self._parse(parts["styles"])) if "styles" in parts else ()
        )

    def rows(self, part: str) -> Iterator[Row]:
        """Lazily yield the non-empty rows of a sheet."""
        row_no, column_number = 0, cache(_column_number)
        for row in self._stream(part, "row"):
            row_no = int(row.get("r", row_no + 1))
            if not 0 < row_no < 2**31:
                raise ValueError(f"no sheet has a row {row_no}")
            namespace = row.tag.removesuffix("row")
            cells, column = {}, 0
            for cell in row.findall(f"{namespace}c"):
                column = (
                    column_number(cell.get("r", "").rstrip("0123456789")) or column + 1
                )
                if value := self._value(cell, namespace):
                    cells[column] = value
            if cells:
                dense = [
                    cells.get(column, (None, None))
                    for column in range(1, max(cells) + 1)
                ]
                yield row_no, [text for text, _ in dense], [
                    cell_type for _, cell_type in dense
                ]

    def _value(self, cell: Element, namespace: str) -> tuple[str, str] | None:
        type_code = cell.get("t")
        text = cell.findtext(f"{namespace}v")
        if type_code == "inlineStr":
            text = "".join(map(_extract_text, cell.findall(f"{namespace}is")))
        elif type_code == "s" and text:
            text = self._strings[int(text)]
        if not text or type_code == "e" or text in self._null_words:
            return None
        numeric_type = "date" if cell.get("s", "0") in self._date_styles else "number"
        return text, _CELL_TYPES.get(type_code, numeric_type)

    def _parse(self, part: str) -> Element:
        return ElementTree.fromstring(self._archive.read(part))

    def _stream(self, part: str, tag: str) -> Iterator[Element]:
        suffix = "}" + tag
        with self._archive.open(part) as source:
            for _, element in ElementTree.iterparse(source):
                if element.tag.endswith(suffix):
                    yield element
                    element.clear()

    def _related(self, part: str) -> dict[str, tuple[str, str]]:
        """Return the type and path of each part that ``part`` references, by relationship id."""
        folder, name = posixpath.split(part)
        return {
            rel.attrib["Id"]: (
                posixpath.basename(rel.attrib["Type"]),
                posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
                    "/"
                ),
            )
            for rel in self._parse(posixpath.join(folder, "_rels", f"{name}.rels"))
        }


def _extract_text(item: Element) -> str:
    """Return a string item's text, including rich text runs but excluding phonetic hints."""
    elements = [item, *(child for child in item if child.tag.endswith("}r"))]
    text = "".join(
        t.text or "" for element in elements for t in element if t.tag.endswith("}t")
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _date_styles(styles: Element) -> set[str]:
    """Return the indices of the cell styles that format a number as a date."""
    custom_formats = {
        int(item.attrib["numFmtId"]): _FORMAT_DECORATION.sub(
            "", item.attrib["formatCode"]
        )
        for item in styles.iterfind("{*}numFmts/{*}numFmt")
    }
    date_fmt_ids = _DATE_FORMAT_IDS - custom_formats.keys()
    date_fmt_ids |= {
        fmt_id for fmt_id, code in custom_formats.items() if _DATE_LETTER.search(code)
    }
    return {
        str(index)
        for index, style in enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
        if int(style.get("numFmtId", 0)) in date_fmt_ids
    }


def _column_number(letters: str) -> int:
    """Convert column letters to a number: 1 for ``A``, 28 for ``AB``, 0 for an empty string."""
    column_no = reduce(lambda acc, letter: acc * 26 + int(letter, 36) - 9, letters, 0)
    if not 0 <= column_no <= _MAX_COLUMNS:
        raise ValueError(f"no sheet has a column {letters!r}")
    return column_no
