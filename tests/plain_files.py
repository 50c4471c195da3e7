"""Row-by-row pure Python reference implementation of the file ingestion jobs."""

import csv
import io
import re
import unicodedata
import zipfile
from collections import defaultdict
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal
from functools import cache
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow.parquet as pq

from finmart.functions.text import NULL_TOKENS
from finmart.model import DIMENSIONS, FACTS, INTEGER, TEXT

FACT_BY_SHEET_NAME = {fact.sheet.name: fact for fact in FACTS}
INVALID_VALUE = object()


def normalize_name(name: str) -> str:
    letters = [
        c
        for c in unicodedata.normalize("NFD", name)
        if unicodedata.category(c)[0] != "M"
    ]
    return "_".join(re.findall("[a-z0-9]+", "".join(letters).lower()))


def parse_date(text: str, day_first: bool = False) -> datetime | None:
    text = text.strip()
    if match := re.fullmatch(
        r"(\d{4})-(\d\d)-(\d\d)(?:[ T](\d\d):(\d\d):(\d\d))?", text, re.ASCII
    ):
        candidates = [match.groups("0")]
    elif match := re.fullmatch(r"(\d\d?)/(\d\d?)/(\d{4})", text, re.ASCII):
        candidates = [match.group(3, 1, 2), match.group(3, 2, 1)][
            :: -1 if day_first else 1
        ]
    else:
        return None
    for parts in candidates:
        try:
            parsed = datetime(*map(int, parts))
        except ValueError:
            continue
        return parsed if 1678 <= parsed.year <= 2261 else None
    return None


@dataclass
class SheetGrid:
    """The non-empty cells of one sheet, stored as ``rows[row_no][column_no] = (kind, text)``."""

    file: dict
    position: int
    name: str
    rows: dict[int, dict[int, tuple[str, str]]]
    widths: dict[int, int]
    epoch: datetime | None = None

    @property
    def headers(self) -> dict[int, str]:
        return {
            column: text for column, (_, text) in sorted(self.rows.get(1, {}).items())
        }

    def is_malformed(self, row_no: int) -> bool:
        return self.widths.get(row_no) != self.widths.get(1)

    def records(self) -> dict[int, dict[str, tuple[str, str]]]:
        """The cells of each non-blank data row by standard name."""
        columns = {}
        for column, header in self.headers.items():
            columns.setdefault(normalize_name(header), column)
        columns.pop("", None)
        named_rows = {
            row_no: {
                name: cells[column]
                for name, column in columns.items()
                if column in cells
            }
            for row_no, cells in self.rows.items()
        }
        return {
            row_no: cells
            for row_no, cells in named_rows.items()
            if row_no > 1 and cells
        }

    def stored_time(self, text: str) -> datetime:
        return self.epoch + timedelta(seconds=round(float(text) * 86_400))

    def value(self, column: str, target_type, cell):
        if cell is None:
            return None
        kind, text = cell
        if "data" in column:
            if kind == "text":
                return parse_date(text, self.file.get("day_first", False))
            return self.stored_time(text) if kind == "date" else None
        if target_type == TEXT:
            return text.strip().lower()
        if kind == "text":
            if decimal_mark := self.file.get("decimal_mark"):
                text = text.replace("," if decimal_mark == "." else ".", "").replace(
                    decimal_mark, "."
                )
            if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text.strip()):
                return INVALID_VALUE
        elif kind != "number":
            return INVALID_VALUE
        scale = 0 if target_type == INTEGER else target_type.scale
        limit = (
            2**31 if target_type == INTEGER else 10 ** (target_type.precision - scale)
        )
        number = Decimal(text.strip()).quantize(
            Decimal(10) ** -scale, ROUND_HALF_UP, Context(99)
        )
        return number if abs(number) < limit else INVALID_VALUE

    def conformed(self) -> dict[int, dict]:
        columns = FACT_BY_SHEET_NAME[normalize_name(self.name)].sheet.columns
        return {
            row_no: {
                name: self.value(name, columns[name], cells.get(name))
                for name in columns
            }
            for row_no, cells in self.records().items()
            if not self.is_malformed(row_no)
        }


@cache
def workbook_grids(data_dir: str) -> list[SheetGrid]:
    grids = []
    for file in pq.read_table(f"{data_dir}/workbook_files.parquet").to_pylist():
        try:
            grids += _read_workbook_grids(file)
        except (zipfile.BadZipFile, ExpatError):
            continue
    return grids


def _read_workbook_grids(file: dict) -> list[SheetGrid]:
    archive = zipfile.ZipFile(io.BytesIO(file["file_bytes"] or b""))

    def find_elements(part: str, tag: str) -> list:
        if f"xl/{part}" not in archive.namelist():
            return []
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)

    def get_text(node, tag: str) -> str:
        return "".join(
            t.data for item in node.getElementsByTagName(tag) for t in item.childNodes
        )

    shared_strings = [
        get_text(item, "t") for item in find_elements("sharedStrings.xml", "si")
    ]
    styles = find_elements("styles.xml", "cellXfs")[0].getElementsByTagName("xf")
    is_date = [
        style.getAttribute("numFmtId") in ("14", "22", "164") for style in styles
    ]
    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    paths = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    uses_1904_epoch = (
        find_elements("workbook.xml", "workbookPr")[0].getAttribute("date1904") == "1"
    )
    epoch = datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
    grids = []
    for position, sheet in enumerate(find_elements("workbook.xml", "sheet")):
        rows = defaultdict(dict)
        for cell in find_elements(paths[sheet.getAttribute("r:id")], "c"):
            letters, row_no = re.fullmatch(
                r"([A-Z]+)(\d+)", cell.getAttribute("r")
            ).groups()
            column = sum((ord(c) - 64) * 26**n for n, c in enumerate(reversed(letters)))
            cell_type = cell.getAttribute("t")
            text = get_text(cell, "v") + get_text(cell, "t")
            text = shared_strings[int(text)] if cell_type == "s" else text
            numeric_kind = (
                "date" if is_date[int(cell.getAttribute("s") or 0)] else "number"
            )
            kind = {"": numeric_kind, "b": "boolean"}.get(cell_type, "text")
            if text and text not in NULL_TOKENS and cell_type != "e":
                rows[int(row_no)][column] = (kind, text)
        grids.append(
            SheetGrid(file, position, sheet.getAttribute("name"), dict(rows), {}, epoch)
        )
    return grids


@cache
def extract_grids(data_dir: str) -> list[SheetGrid]:
    grids = []
    for file in pq.read_table(f"{data_dir}/csv_files.parquet").to_pylist():
        encoding = file["text_encoding"]
        separator = file["field_separator"]
        is_supported = encoding in ("UTF-8", "ISO-8859-1") and file["decimal_mark"] in (
            ".",
            ",",
        )
        if not (is_supported and len(separator) == 1 and file["file_bytes"]):
            continue
        try:
            text = file["file_bytes"].decode(encoding).removeprefix("\ufeff")
        except UnicodeDecodeError:
            continue
        reader = csv.reader(io.StringIO(text, newline=""), delimiter=separator)
        records = dict(enumerate(filter(None, reader), 1))
        rows = {
            row_no: {
                n: ("text", f)
                for n, f in enumerate(fields, 1)
                if f and f not in NULL_TOKENS
            }
            for row_no, fields in records.items()
        }
        widths = {row_no: len(fields) for row_no, fields in records.items()}
        grids.append(SheetGrid(file, 0, file["sheet_name"], rows, widths))
    return grids


def split_by_arrival_time(grids: list[SheetGrid]) -> list[tuple[str, list[SheetGrid]]]:
    """Split grids into batches b1 (received before July 2025 or time unknown) and b2 (the rest)."""
    batches = {"b1": [], "b2": []}
    for grid in grids:
        received_at = grid.file["received_at"] or datetime.min
        batches["b1" if received_at < datetime(2025, 7, 1) else "b2"].append(grid)
    return list(batches.items())


def simulate_load(grids: list[SheetGrid], members: dict) -> list[tuple]:
    """Return the accepted ``(fact, grain, amount, grid, row_no)`` rows, oldest first.

    New dimension members are added to ``members`` in place.
    """

    def arrival_sort_key(grid: SheetGrid) -> tuple:
        received_at = grid.file["received_at"] or datetime.min
        return received_at, grid.file["file_id"], grid.epoch is None, grid.position

    rows = []
    for grid in sorted(grids, key=arrival_sort_key):
        fact = FACT_BY_SHEET_NAME.get(normalize_name(grid.name))
        for row_no, row in sorted(grid.conformed().items()) if fact else ():
            if INVALID_VALUE in row.values():
                continue
            row = {
                name: v.date() if isinstance(v, datetime) else v
                for name, v in row.items()
            }
            for link in fact.links:
                if link.feeds and row[link.source] is not None:
                    members[link.dimension].add(row[link.source])
            grain = [link.source for link in fact.links]
            grain += fact.measures.values() if fact.measures_in_grain else []
            amount = row[fact.measures[fact.main_amount]]
            rows.append(
                (fact, tuple(row[column] for column in grain), amount, grid, row_no)
            )
    return [
        (fact, grain, *rest)
        for fact, grain, *rest in rows
        if all(
            v in members[link.dimension]
            for link, v in zip(fact.links, grain)
            if link.required
        )
    ]


def compute_warehouse_summary(grids: list[SheetGrid]) -> list[tuple]:
    """Return each table's row count and main amount total after loading ``grids`` in one batch."""
    members = {dimension: set() for dimension in DIMENSIONS}
    amounts = {fact: {} for fact in FACTS}
    for fact, grain, amount, *_ in simulate_load(grids, members):
        amounts[fact][grain] = amount or 0
    summary = [
        (dimension.table, len(keys), None) for dimension, keys in members.items()
    ]
    return summary + [
        (fact.table, len(by_grain), sum(by_grain.values()))
        for fact, by_grain in amounts.items()
    ]
