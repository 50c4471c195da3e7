"""Tests for landing folders, workbooks, extracts and the database sink. Corrupt files are synthetic."""

import csv
import io
import os
import random
from dataclasses import asdict
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, substring_index

from finmart.model import BUDGET, REVENUE
from finmart.quality.profiles import profile_staged_columns
from finmart.sources import xlsx
from finmart.sources.blocks import data_rows, unreadable_files
from finmart.sources.conform import records_with_amount
from finmart.sources.extracts import CsvSettings, decode_extracts, read_extracts
from finmart.sources.landing import list_files, restore_archive
from finmart.sources.workbooks import decode_workbooks
from finmart.warehouse.audit import AUDIT_TABLE
from finmart.warehouse.file_loads import load_extracts, load_workbooks, stage_workbooks
from finmart.warehouse.quarantine import INVALID_ROWS_TABLE, UNREADABLE_FILES_TABLE
from finmart.warehouse.staging import DISCOVERED
from tests.helpers import executed_plan, rows_of
from tests.workbook_writer import RawCell, build_workbook

HEADERS = [
    "Data Competência",
    "Unidade_Negocio",
    "CLIENTE ",
    "Tipo Contrato",
    "Receita Bruta",
]
SALE_KEY = [datetime(2024, 1, 5), "Norte", "Acme", "Mensal"]


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "caixa de entrada"
    folder.mkdir()
    return folder


def test_lists_files_recursively_with_received_at(spark, landing):
    (landing / "office").mkdir()
    names = [
        "office/a.xlsx",
        "7__2025-03-09T02_30_00.25__b",
        "-8__undated__c",
        ".draft",
        "_log",
    ]
    for name, content in zip(names, [b"a", b"bb", b"", b"", b"x"]):
        (landing / name).write_bytes(content)
    os.utime(landing / names[0], (0, datetime(2024, 7, 1, 12, tzinfo=UTC).timestamp()))
    files = {row.length: row for row in list_files(spark, str(landing)).collect()}
    assert {length: row.received_at for length, row in files.items()} == {
        1: datetime(2024, 7, 1, 12),
        2: datetime(2025, 3, 9, 2, 30, 0, 250_000),
        0: None,
    }
    assert (files[2].file_id, files[0].file_id) == (7, -8)


def test_parses_uncommon_cell_encodings():
    cells = [
        RawCell('t="inlineStr"', "<is><t>東京</t><rPh><t>トウキョウ</t></rPh></is>"),
        "a_x000D_b_x005F_x0041_",
        RawCell('t="d"', "<v>2024-01-05T10:00:00</v>"),
        RawCell('s="1"'),
        RawCell("", "<f>NOW()</f>"),
    ]
    workbook = xlsx.Workbook(build_workbook({"S": [cells]}), null_words=())
    assert list(workbook.rows(workbook.sheets[0][1])) == [
        (1, ["東京", "a\rb_x0041_", "2024-01-05T10:00:00"], ["text", "text", "date"])
    ]


def test_corrupt_workbook_raises_only_expected_errors():
    rng = random.Random(4)
    valid_bytes = build_workbook({"S": [HEADERS, [*SALE_KEY, 1]]})
    error_count = 0
    for _ in range(2_000):
        corrupt_bytes = bytearray(valid_bytes)
        corrupt_bytes[rng.randrange(len(valid_bytes))] = rng.randrange(256)
        try:
            workbook = xlsx.Workbook(bytes(corrupt_bytes), null_words=())
            assert [len(list(workbook.rows(part))) for _, part in workbook.sheets] == [
                2
            ]
        except xlsx.CORRUPT_FILE_ERRORS:
            error_count += 1
    assert error_count > 1_000


@pytest.mark.parametrize("held_bytes", [10**6, 1_000])
def test_every_block_of_long_sheet_includes_headers(spark, landing, held_bytes):
    (landing / "long.xlsx").write_bytes(
        build_workbook({"S": [["N"], *([n] for n in range(2, 51))]})
    )
    files_df = list_files(spark, str(landing))
    blocks_df = decode_workbooks(files_df, cells_per_block=7, held_bytes=held_bytes)
    assert blocks_df.count() == 8
    rows = rows_of(data_rows(blocks_df), "row_no", "names", "cells")
    assert rows == [(n, ["n"], [str(n)]) for n in range(2, 51)]


def test_load_quarantines_unreadable_files_and_invalid_rows(spark, landing, warehouse):
    rows = [HEADERS, [*SALE_KEY, 10], [SALE_KEY[0], "Sul", "Beta", "Mensal", " Dez "]]
    (landing / "new.xlsx").write_bytes(build_workbook({"Faturamento": rows}))
    (landing / "old.xlsx").write_bytes(
        build_workbook({"FATURAMENTO": [HEADERS, [*SALE_KEY, 99]]})
    )
    os.utime(landing / "old.xlsx", (0, 0))
    (landing / "cut.xlsx").write_bytes(build_workbook({"Faturamento": rows})[:300])
    (landing / "empty.xlsx").write_bytes(b"")
    batch = load_workbooks(spark, str(landing), warehouse.folder.location)
    snapshot = warehouse.snapshot()
    assert rows_of(snapshot.fact(REVENUE), "gross_revenue", "batch_id") == [
        (10, batch.batch_id)
    ]
    file_name = substring_index("source_file", "/", -1)
    assert rows_of(snapshot.table(UNREADABLE_FILES_TABLE), file_name) == [
        ("cut.xlsx",),
        ("empty.xlsx",),
    ]
    assert rows_of(
        snapshot.table(INVALID_ROWS_TABLE), file_name, "row_no", "problem", "cells"
    ) == [("new.xlsx", 3, "bad_measure", ["45296.0", "Sul", "Beta", "Mensal", " Dez "])]


def test_infers_common_type_for_discovered_columns(spark, landing, warehouse):
    headers = ["Qtd", "Taxa", "Ok", "Quando", "Misto", "Batch ID", "Vazia", "Metadata"]
    rows = [headers, [1, 2, True, datetime(2024, 1, 5), 10, " X ", None, "texto"]]
    (landing / "a.xlsx").write_bytes(build_workbook({"Anotações": rows}))
    (landing / "b.xlsx").write_bytes(
        build_workbook({"ANOTACOES": [["MISTO", "taxa"], [" Dez ", 0.5]]})
    )
    stage_workbooks(spark, str(landing), warehouse.folder.location)
    staged_df = warehouse.snapshot().table(DISCOVERED.table("anotacoes"))
    assert "vazia" not in staged_df.columns
    assert rows_of(
        staged_df, "qtd", "taxa", "ok", "quando", "misto", "batch_id_", "metadata"
    ) == [
        (None, 0.5, None, None, "dez", None, None),
        (1, 2.0, True, datetime(2024, 1, 5), "10", "x", None),
    ]


def test_numbers_records_across_blocks_and_preserves_large_fields(spark, landing):
    large_field = 'a,"\r\n' * 100_000
    lines = ["nota,valor", *(f"n,{n}" for n in range(1, 12_001))]
    lines += ['"{}",12001'.format(large_field.replace('"', '""')), "lone\rreturn,12002"]
    (landing / "2024 Custos-Despesas (1).csv").write_bytes("\r\n".join(lines).encode())
    records_df = records_with_amount(read_extracts(spark, str(landing), CsvSettings()))
    actual = rows_of(records_df, "record_no", "main_amount", col("cells")[0])
    assert [row[:2] for row in actual] == [(n, n) for n in range(1, 12_003)]
    assert [row[2] for row in actual[-2:]] == [large_field, "lone\rreturn"]


def test_reports_unreadable_extracts_with_reason(spark, landing):
    (landing / "latin.csv").write_bytes("orçado".encode("ISO-8859-1"))
    (landing / "empty.csv").write_bytes(b"")
    errors_df = unreadable_files(read_extracts(spark, str(landing), CsvSettings()))
    assert rows_of(errors_df, "file_problem") == [("empty file",), ("not valid UTF-8",)]
    unmatched_settings_df = spark.createDataFrame(
        [{"file_id": 1, **asdict(CsvSettings("orcamento"))}]
    )
    errors_df = unreadable_files(
        read_extracts(spark, str(landing), unmatched_settings_df)
    )
    assert ("missing or unsupported reader settings",) in rows_of(
        errors_df, "file_problem"
    )


@pytest.mark.parametrize(
    "wrong",
    [{"field_separator": "\\t"}, {"field_separator": '"'}, {"text_encoding": "UTF-16"}],
)
def test_rejects_unsupported_csv_settings(wrong):
    with pytest.raises(ValueError, match="unsupported"):
        CsvSettings(**wrong)


@pytest.mark.parametrize("split_bytes", [1, 7, 100])
def test_extract_parsing_is_independent_of_split_size(spark, landing, split_bytes):
    rng, expected = random.Random(split_bytes), []
    for file_id in range(40):
        text = "".join(rng.choices(["a", "ç", "§", '"', '""', "\n", "\r\n"], k=90))
        (landing / f"{file_id}__undated__[a] 100%.csv").write_bytes(
            text.encode("utf-8-sig")
        )
        _, *records = filter(
            None, csv.reader(io.StringIO(text, newline=""), delimiter="§")
        )
        expected += [
            (file_id, n, [f or None for f in row]) for n, row in enumerate(records, 1)
        ]
    files_df = list_files(spark, str(landing))
    settings = CsvSettings("x", field_separator="§")
    records = records_with_amount(
        decode_extracts(files_df, settings, split_bytes=split_bytes)
    )
    assert rows_of(records, "file_id", "record_no", "cells") == expected
    assert "block#" not in executed_plan(records).partition("Exchange")[2]


def test_undecodable_and_unrecognized_extracts_are_fully_quarantined(
    spark, landing, warehouse
):
    text = "data_competencia,tipo,categoria,valor_orcado\n2024-01-01,custo,sul,5\n"
    for name in ("orcamento.csv", "vendas.csv", "faturamento_orcamento.csv"):
        (landing / name).write_text(text)
    (landing / "orcamento_2.csv").write_text(
        f"{text}2024-01-01,custo,Ação,5", "ISO-8859-1"
    )
    blocks_df = decode_extracts(
        list_files(spark, str(landing)), CsvSettings(), split_bytes=20
    )
    assert records_with_amount(blocks_df).count() == 1
    load_extracts(spark, str(landing), CsvSettings(), warehouse.folder.location)
    snapshot = warehouse.snapshot()
    file_name = substring_index("source_file", "/", -1)
    assert rows_of(snapshot.table("stg_orcamento"), file_name) == [("orcamento.csv",)]
    assert rows_of(
        snapshot.table(UNREADABLE_FILES_TABLE), file_name, "file_problem"
    ) == [
        ("faturamento_orcamento.csv", "its name holds no sheet's name, or several"),
        ("orcamento_2.csv", "not valid UTF-8"),
        ("vendas.csv", "its name holds no sheet's name, or several"),
    ]
    assert (
        snapshot.parts(INVALID_ROWS_TABLE) == {}
        and snapshot.table(INVALID_ROWS_TABLE).isEmpty()
    )


def test_reports_oversized_workbook_and_reads_remaining_files(spark, landing):
    small_workbook = build_workbook({"S": [["N"], [1]]})
    (landing / "small.xlsx").write_bytes(small_workbook)
    (landing / "large.xlsx").write_bytes(
        build_workbook({"S": [[n] for n in range(500)]})
    )
    rows_df = data_rows(
        decode_workbooks(list_files(spark, str(landing)), max_bytes=len(small_workbook))
    )
    expected = [(None, ["1"]), (f"larger than {len(small_workbook)} bytes", None)]
    assert rows_of(rows_df, "file_problem", "cells") == expected


def test_long_file_name_is_not_truncated_in_staging_or_quarantine(
    spark, landing, warehouse
):
    name = "relatório/março: " * 18 + ".xlsx"
    content = build_workbook(
        {"Faturamento": [HEADERS, [*SALE_KEY, 1], [*SALE_KEY, "dez"]]}
    )
    schema = (
        "file_id long, file_name string, received_at timestamp_ntz, file_bytes binary"
    )
    archive_df = spark.createDataFrame(
        [(1, name, None, content), (2, name, None, None)], schema
    )
    restore_archive(archive_df, str(landing))
    load_workbooks(spark, str(landing), warehouse.folder.location)
    for table in (
        "stg_faturamento",
        "sheet_faturamento",
        UNREADABLE_FILES_TABLE,
        INVALID_ROWS_TABLE,
    ):
        assert set(rows_of(warehouse.snapshot().table(table), "source_file")) == {
            (name,)
        }


def test_sheet_without_valid_rows_overwrites_staging_table(spark, landing, warehouse):
    for amount, notes in ((5, [["a"], ["b"]]), ("cinco", [])):
        budget = [list(BUDGET.sheet.columns), ["2024-01-01", "Custo", "Sul", amount]]
        sheets = {"Orcamento": budget, "Notas": [["texto"], *notes], "Vazia": notes}
        (landing / "a.xlsx").write_bytes(build_workbook(sheets))
        batch = load_workbooks(spark, str(landing), warehouse.folder.location)
    snapshot = warehouse.snapshot()
    for table in ("stg_orcamento", "sheet_notas", "sheet_vazia"):
        assert (
            snapshot.table(table).isEmpty()
            and not warehouse.snapshot(1).table(table).isEmpty()
        )
    assert rows_of(snapshot.table("sheet_orcamento"), "valor_orcado") == [("cinco",)]
    assert (batch.batch_id, 0) in rows_of(
        snapshot.table(AUDIT_TABLE), "batch_id", "staged"
    )


def test_job_count_does_not_scale_with_sheets_sharing_a_schema(
    spark, landing, warehouse
):
    sc, job_counts = spark.sparkContext, []
    for sheet_count in (2, 30):
        sheets = {
            f"Filial {n}": [["valor"], *[[n]] * (n + 1)] for n in range(sheet_count)
        }
        (landing / "a.xlsx").write_bytes(build_workbook(sheets))
        sc.setLocalProperty("spark.jobGroup.id", f"{sheet_count} sheets")
        stage_workbooks(spark, str(landing), warehouse.folder.location)
        actual = rows_of(
            profile_staged_columns(warehouse.snapshot(), DISCOVERED),
            "row_count",
            "sheet",
        )
        assert actual == [(n + 1, f"filial_{n}") for n in range(sheet_count)]
        job_counts.append(
            len(sc.statusTracker().getJobIdsForGroup(f"{sheet_count} sheets"))
        )
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < job_counts[1] <= job_counts[0] + 1
