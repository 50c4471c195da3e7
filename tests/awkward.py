"""Small synthetic input tables in which nearly every row is an edge case.

Values are drawn from short lists to produce duplicate keys, tied arrival timestamps and zero totals.
"""

import csv
import io
import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from finmart.model import FACT_SHEETS, FRACTION, INTEGER, MONEY, SHEETS, TEXT
from tests.workbook_writer import CURRENCY, CUSTOM_DATE, RawCell, build_workbook

DATES = [
    *[
        "2024-01-31",
        "1/31/2024",
        "31/1/2024",
        "2024-01-31T23:59:59",
        " 2024-02-29\u00a0",
    ]
    * 2,
    *["03/04/2024", "2024-03-10 02:30:00", "2024-12-31", "2025-01-01", "2025-03-15"]
    * 2,
    *[
        "2025-07-01",
        "2025-09-30",
        "2025-10-01",
        "2014-02-01",
        "1678-01-01",
        "2261-12-31",
    ],
]
DATES += [None, "", "2023-02-29", "2024-1-5", "45292", "1677-12-31", "13/13/2024"]
DATES += ["2024-01-01 24:00:00"]
CLIENTS = ["Açaí Comércio Ltda", "AÇAÍ COMÉRCIO LTDA\u2003", "Acai Comercio Ltda."]
CLIENTS += ["Acai Comercio Lda", "Beta", "Beto", "beta\u200b"]
CLIENTS += ["x' or '1'='1", "\x1f", "***", "😀", "\uff21", None]
UNITS = [
    "Varejo",
    " VAREJO\t",
    "Indústria",
    "Industria",
    "Atacado",
    "unallocated",
    " ",
    None,
]
CENTERS = [*(f"CC-{n}" for n in range(7)), "cc-1\n", "\u3000", None]
LABELS = {
    "unidade_negocio": UNITS,
    "cliente": CLIENTS,
    "tipo_contrato": ["Licença", "LICENÇA ", "Licenc\u0327a", "Mensal", "Mensal", None],
    "categoria": [
        "Custo Direto",
        "DEPRECIAÇÃO",
        "Depreciacao",
        "Financeiro",
        "Pessoal",
        "",
        None,
    ],
    "tipo_despesa": ["Fixa", "fixa ", "Variável", "", None],
    "centro_custo": CENTERS,
    "centro_pai": [*CENTERS, "Matriz"],
    "tipo": ["Receita", "CUSTO", "Custo", "Investimento", None],
    "status": ["Pago", " PAGO", "Em Aberto", "Atrasado", "", None],
    "observacao": [None, None, "", " Nota ", 'a;b,"c"\r\nd', "É" * 40_000],
    "aprovador": [None],
}
NUMBERS = {
    MONEY: [
        None,
        *map(Decimal, ["0", "100.00", "100.00", "-100.00", "0.01", "98765432.10"]),
    ],
    FRACTION: [None, Decimal("0"), Decimal("0.1250"), Decimal("-0.5")],
    INTEGER: [None, -3, 0, 1, 30, 31, 60, 61, 90, 91],
}
ARRIVALS = [
    None,
    datetime(2022, 5, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 7, 1),
    datetime(2025, 6, 30, 23, 59, 59, 999_999),
    datetime(2025, 7, 1),
    datetime(2026, 4, 1),
]
ROW_COUNTS = {"metas_negocio": 12, "mapa_centros": 14}

WORKBOOK_DATES = [
    datetime(2024, 1, 31, 8, 0, 1),
    RawCell(f's="{CUSTOM_DATE}"', "<v>45000</v>"),
    7,
    True,
]
TYPED_NUMBERS = ["12", " -0.005 ", "1,234.5", "1.234,5", "", "NA"]
INVALID_NUMBERS = ["dez", "1e3", "+1", "1.", "9" * 20]
WORKBOOK_NUMBERS = [
    *[12, 0.125, -2.5, 1.005, 937.4999999999999, None] * 5,
    *[
        RawCell(f's="{CURRENCY}"', "<f>A1*2</f><v>2.5E+1</v>"),
        RawCell('t="e"', "<v>#DIV/0!</v>"),
    ],
    *[1e30, True, datetime(2024, 1, 1), " "],
]
WORKBOOK_LABELS = [
    *[7, False, "N/A", RawCell('t="str"', "<f>B1</f><v>Varejo</v>")],
    RawCell(
        't="inlineStr"', "<is><r><t>Men</t></r><r><rPr><b/></rPr><t>sal</t></r></is>"
    ),
]
CSV_SETTINGS = [
    ("UTF-8", ",", ".", False),
    ("UTF-8", ",", ",", True),
    ("ISO-8859-1", ";", ",", True),
    ("UTF-8", "\t", ".", False),
    ("UTF-8", "|", ".", True),
    ("UTF-8", "\\", ",", False),
]

FILE_FIELDS = {
    "file_id": pa.int64(),
    "file_name": pa.string(),
    "received_at": pa.timestamp("us"),
}
WORKBOOK_FILES_SCHEMA = pa.schema({**FILE_FIELDS, "file_bytes": pa.binary()})
CSV_FILES_SCHEMA = pa.schema(
    {
        **FILE_FIELDS,
        "sheet_name": pa.string(),
        "text_encoding": pa.string(),
        "field_separator": pa.string(),
        "decimal_mark": pa.string(),
        "day_first": pa.bool_(),
        "file_bytes": pa.binary(),
    }
)


def write_awkward_tables(folder: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    for spec in SHEETS.values():
        ids = rng.sample(range(-500, 500), ROW_COUNTS.get(spec.name, 400))
        rows = [_make_table_row(rng, spec, row_id) for row_id in ids]
        # Make every third row a duplicate of one row, keeping its own ID, source and arrival time.
        rows = [
            row if n % 3 else (*row[:3], *rows[1][3:]) for n, row in enumerate(rows)
        ]
        _write(folder, spec.name, to_arrow_schema(spec.schema), rows)
    _write(
        folder,
        "workbook_files",
        WORKBOOK_FILES_SCHEMA,
        _make_file_rows(rng, zip(_make_workbooks(rng))),
    )
    _write(
        folder, "csv_files", CSV_FILES_SCHEMA, _make_file_rows(rng, _make_extracts(rng))
    )


def write_empty_tables(folder: Path) -> None:
    for spec in SHEETS.values():
        _write(folder, spec.name, to_arrow_schema(spec.schema), [])
    _write(folder, "workbook_files", WORKBOOK_FILES_SCHEMA, [])
    _write(folder, "csv_files", CSV_FILES_SCHEMA, [])


def _write(folder: Path, name: str, schema: pa.Schema, rows) -> None:
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, folder / f"{name}.parquet")


def _get_candidate_values(spec, column: str) -> list:
    if "data" in column:
        return DATES
    if (spec.name, column) == ("orcamento", "categoria"):
        return [*UNITS, "Só Orçamento"]
    if (spec.name, column) == ("metas_negocio", "unidade_negocio"):
        return [*UNITS, "Só Metas", "Só Metas"]
    return LABELS.get(column) or NUMBERS[spec.columns[column]]


def _make_table_row(rng: random.Random, spec, row_id: int) -> tuple:
    is_blank = rng.random() < 0.05
    cells = [
        None if is_blank else rng.choice(_get_candidate_values(spec, column))
        for column in spec.columns
    ]
    source = (
        "blank.xlsx"
        if is_blank and row_id % 2
        else rng.choice(["a.xlsx", "A.xlsx", "b.xlsx"])
    )
    return (row_id, source, rng.choice(ARRIVALS), *cells)


def _make_file_rows(rng: random.Random, contents) -> list[tuple]:
    contents = list(contents)
    names = ["filial 1/março.dat", "../_hidden", "a*[1]?.gz", "", "x" * 400]
    ids = rng.sample(range(-50, 50), len(contents))
    return [
        (file_id, rng.choice(names), rng.choice(ARRIVALS), *content)
        for file_id, content in zip(ids, contents)
    ]


def _make_sheet_grid(
    rng: random.Random, spec, dates: list, labels: list, numbers: list
) -> list[list]:
    """Build a sheet with header variants and shuffled, missing, duplicate, unnamed and extra columns."""
    columns = rng.sample(list(spec.columns), len(spec.columns) - (rng.random() < 0.2))
    columns.append(rng.choice(columns))
    header_formatters = [
        str,
        str.upper,
        lambda name: f" {name.replace('_', ' ').replace('c', 'ç')}.",
    ]
    headers = [rng.choice(header_formatters)(name) for name in columns]
    headers += [None, "??", "Metadata", "Valor"]

    def make_cell(column: str):
        if spec.columns[column] != TEXT:
            return rng.choice(numbers)
        return rng.choice(
            _get_candidate_values(spec, column) * 2
            + (dates if "data" in column else labels)
        )

    rows = [
        [*map(make_cell, columns), None, "x", rng.choice(DATES), "dez"]
        for _ in range(14)
    ]
    rows += [
        [None] * len(columns) + extra for extra in ([None] * 4, ["a", "b", None, None])
    ]
    rows.append([None] * len(columns) + [None, None, "only metadata", None])
    rng.shuffle(rows)
    return [headers, *rows]


def _make_workbooks(rng: random.Random) -> list[bytes | None]:
    workbooks = []
    for i in range(8):
        numbers = WORKBOOK_NUMBERS * 2 + TYPED_NUMBERS + INVALID_NUMBERS
        sheets = {
            name: _make_sheet_grid(rng, spec, WORKBOOK_DATES, WORKBOOK_LABELS, numbers)
            for spec in rng.sample(FACT_SHEETS, 4)
            for name in [spec.name.title(), f"{spec.name}!"][: 1 + (i == 0)]
        }
        sheets["Notas"] = [
            ["Quando", "Batch ID", 2024, "Ok?", "Vazia", "Misto", "Data"],
            [
                datetime(2024, 3, 10, 2, 30),
                " B ",
                1.5,
                True,
                None,
                rng.choice([1, "A"]),
                "logo",
            ],
        ]
        sheets |= {
            "***": [["a"], [1]],
            "Vazia": [],
            "Só Título": [["a"]],
            "Sem Título": [[], [1]],
        }
        workbooks.append(build_workbook(sheets, date1904=i % 3 == 0, shared=i % 2 == 0))
    # Include deliberately corrupt files. The last has a valid first sheet and a malformed second one.
    corrupt_workbook = build_workbook(
        {"Faturamento": [["Cliente"], ["Perdido"]], "B": [[RawCell("", "<v>")]]}
    )
    return [
        *workbooks,
        workbooks[1],
        None,
        b"",
        b"not a workbook",
        workbooks[2][:-40],
        corrupt_workbook,
    ]


def _make_extracts(rng: random.Random) -> list[tuple]:
    extracts = []
    for i in range(24):
        spec = FACT_SHEETS[i % 5]
        settings = CSV_SETTINGS[i % 6]
        grid = _make_sheet_grid(
            rng, spec, [], ["null", '5" disk'], TYPED_NUMBERS * 5 + INVALID_NUMBERS
        )
        grid += [[], ["too few"], [*grid[1], "too many"], [""], grid[2]]
        buffer = io.StringIO("\ufeff\n" if i % 6 == 1 else "")
        buffer.seek(0, io.SEEK_END)
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        line_ending = rng.choice(["\n", "\r\n"])
        writer = csv.writer(
            buffer, delimiter=settings[1], quoting=quoting, lineterminator=line_ending
        )
        writer.writerows(grid)
        content = buffer.getvalue().removesuffix(line_ending if i % 2 else "")
        extracts.append(
            (spec.name.upper(), *settings, content.encode(settings[0], "replace"))
        )
    default_settings = ("faturamento", "UTF-8", ",", ".", False)
    # Include deliberately malformed or unsupported files.
    contents_without_rows = [None, b"", b"\n\r\n", b"cliente\n", b"cliente\n\xe7\n"]
    return [
        *extracts,
        *[(*default_settings, content) for content in contents_without_rows],
        (*default_settings, b'cliente,receita_bruta\na"b,1\n"c"d,2\ne,"3\n4'),
        ("notas", *default_settings[1:], b"valor\n1\n"),
        ("faturamento", "UTF-16", ",", ".", False, b"cliente\nx\n"),
        ("faturamento", "UTF-8", ";;", ".", False, b"cliente\nx\n"),
        ("faturamento", "UTF-8", ",", "'", False, b"cliente\nx\n"),
    ]
