"""Helpers for building small XLSX files in tests."""

import io
import zipfile
from dataclasses import dataclass
from datetime import datetime
from xml.sax.saxutils import escape, quoteattr

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
PACKAGE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/package/2006/relationships"
)

BUILT_IN_DATE, CUSTOM_DATE, CURRENCY = 1, 2, 3
STYLES_XML = f"""<styleSheet xmlns="{SPREADSHEET_NS}">
<numFmts><numFmt numFmtId="164" formatCode="[$-416]dd\\-mmm\\-yy"/>
<numFmt numFmtId="165" formatCode="&quot;USD&quot; 0.00\\d;[Red]-0.00"/></numFmts>
<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""


@dataclass(frozen=True)
class RawCell:
    """A cell defined by its raw XML attributes and content."""

    attributes: str
    content: str = ""


def build_workbook(
    sheets: dict[str, list[list]], *, date1904=False, shared=True
) -> bytes:
    """Serialize a mapping of sheet names to rows as XLSX bytes.

    Cells may be strings, numbers, booleans, datetimes, ``RawCell`` or ``None`` to omit the cell.
    """
    shared_strings: dict[str, int] = {}
    epoch = datetime(1904, 1, 1) if date1904 else datetime(1899, 12, 30)

    def encode_cell(value) -> RawCell:
        if isinstance(value, RawCell):
            return value
        if isinstance(value, bool):
            return RawCell('t="b"', f"<v>{value:d}</v>")
        if isinstance(value, datetime):
            days = (value - epoch).total_seconds() / 86_400
            return RawCell(f's="{BUILT_IN_DATE}"', f"<v>{days!r}</v>")
        if not isinstance(value, str):
            return RawCell("", f"<v>{value!r}</v>")
        if shared:
            return RawCell(
                't="s"',
                f"<v>{shared_strings.setdefault(value, len(shared_strings))}</v>",
            )
        return RawCell('t="inlineStr"', f"<is>{_build_text_xml(value)}</is>")

    def build_row_xml(row_no: int, row: list) -> str:
        cells = [
            (_get_column_letters(n), encode_cell(value))
            for n, value in enumerate(row, 1)
            if value is not None
        ]
        body = "".join(
            f'<c r="{column}{row_no}" {c.attributes}>{c.content}</c>'
            for column, c in cells
        )
        return f'<row r="{row_no}">{body}</row>' if cells else ""

    parts, sheets_xml, relationships = {}, "", []
    for sheet_id, (name, rows) in enumerate(sheets.items(), 1):
        body = "".join(build_row_xml(*row) for row in enumerate(rows, 1))
        # Number the parts in reverse: sheet order must come from workbook.xml, not part names.
        path = f"worksheets/sheet{len(sheets) - sheet_id}.xml"
        parts[f"xl/{path}"] = (
            f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{body}</sheetData></worksheet>'
        )
        sheets_xml += (
            f'<sheet name={quoteattr(name)} sheetId="{sheet_id}" r:id="r{sheet_id}"/>'
        )
        relationships.append(("worksheet", path))
    relationships.append(("styles", "/xl/styles.xml"))
    if shared_strings:
        items = "".join(
            f"<si>{_build_text_xml(value)}</si>" for value in shared_strings
        )
        parts["xl/sharedStrings.xml"] = f'<sst xmlns="{SPREADSHEET_NS}">{items}</sst>'
        relationships.append(("sharedStrings", "sharedStrings.xml"))
    parts["xl/styles.xml"] = STYLES_XML
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELATIONSHIPS_NS}">'
        f'<workbookPr date1904="{date1904:d}"/><sheets>{sheets_xml}</sheets></workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = _build_relationships_xml(relationships)
    parts["_rels/.rels"] = _build_relationships_xml(
        [("officeDocument", "xl/workbook.xml")]
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, text in parts.items():
            archive.writestr(path, text)
    return buffer.getvalue()


def _build_text_xml(value: str) -> str:
    return '<t xml:space="preserve">{}</t>'.format(escape(value, {"\r": "&#13;"}))


def _get_column_letters(column_no: int) -> str:
    quotient, remainder = divmod(column_no - 1, 26)
    return (_get_column_letters(quotient) if quotient else "") + chr(
        ord("A") + remainder
    )


def _build_relationships_xml(relationships: list[tuple[str, str]]) -> str:
    body = "".join(
        f'<Relationship Id="r{rel_id}" Type="{DOCUMENT_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in enumerate(relationships, 1)
    )
    return f'<Relationships xmlns="{PACKAGE_RELATIONSHIPS_NS}">{body}</Relationships>'
