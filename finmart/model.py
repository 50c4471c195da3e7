"""The data model: the source sheets sent by offices and the star schema they are loaded into.

Loads, checks and views are all driven by these definitions. Source sheets keep their original
Portuguese names; warehouse tables and columns use English names.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
MONEY = DecimalType(18, 2)
FRACTION = DecimalType(9, 4)
INTEGER = IntegerType()
LONG = LongType()
TIME = TimestampNTZType()

# Row provenance. The latest version of a record has the greatest RECENCY_COLUMNS values.
RECENCY_COLUMNS = {"received_at": TIME, "file_id": LONG, "row_id": LONG}
PROVENANCE_COLUMNS = {"source_file": TEXT, **RECENCY_COLUMNS}
# The row's location in its source workbook or extract.
ORIGIN_COLUMNS = {"source_kind": TEXT, "sheet_name": TEXT, "row_no": LONG}
# The batch that loaded the row.
LINEAGE_COLUMNS = {"batch_id": TEXT, "loaded_at": TIME}
# The partition column of monthly tables: yyyymm, or 0 for rows without a date.
PERIOD_COLUMN = "period"


def build_schema(columns: Mapping[str, DataType]) -> StructType:
    """Build a schema of nullable columns from a mapping of names to data types."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True, eq=False)
class Sheet:
    """A source table and the raw types of its columns. Dates arrive as strings."""

    name: str
    columns: Mapping[str, DataType]

    @property
    def schema(self) -> StructType:
        """The sheet's Parquet schema, where ``row_id`` identifies both file and row position."""
        return build_schema(
            {"row_id": LONG, "source_file": TEXT, "received_at": TIME, **self.columns}
        )


@dataclass(frozen=True, eq=False)
class Dimension:
    """An insert-only dimension table whose members have stable surrogate keys."""

    table: str
    id_column: str
    member_column: str
    columns: Mapping[str, DataType]

    @classmethod
    def of_labels(cls, name: str) -> Dimension:
        return cls(f"dim_{name}", f"{name}_id", name, {f"{name}_id": LONG, name: TEXT})

    @property
    def schema(self) -> StructType:
        return build_schema({**self.columns, **LINEAGE_COLUMNS})


@dataclass(frozen=True)
class ForeignKey:
    """A source column that a fact table stores as a dimension's surrogate key.

    Rows missing a ``required`` key are rejected. If ``feeds`` is false, the column doesn't
    populate its dimension and can only reference members loaded from other sheets.
    """

    source: str
    dimension: Dimension
    name: str
    id_column: str
    required: bool = True
    feeds: bool = True

    @classmethod
    def to(cls, dimension: Dimension, source: str, **options: bool) -> ForeignKey:
        return cls(
            source, dimension, dimension.member_column, dimension.id_column, **options
        )

    @property
    def is_date(self) -> bool:
        return self.dimension is DATE


@dataclass(frozen=True, eq=False)
class Fact:
    """A fact table with one row per grain key, loaded from one sheet.

    ``links`` lists foreign keys in sheet order; ``measures`` maps fact columns to sheet columns.
    """

    name: str
    sheet: Sheet
    links: tuple[ForeignKey, ...]
    measures: Mapping[str, str]
    main_amount: str
    measures_in_grain: bool = False

    @property
    def table(self) -> str:
        return f"fact_{self.name}"

    @property
    def grain(self) -> list[str]:
        """The columns that uniquely identify a row, using natural keys."""
        return [fk.name for fk in self.links] + self._grain_measures

    @property
    def stored_grain(self) -> list[str]:
        """The columns that uniquely identify a row, using surrogate keys."""
        return [fk.id_column for fk in self.links] + self._grain_measures

    @property
    def required_links(self) -> list[ForeignKey]:
        return [fk for fk in self.links if fk.required]

    @property
    def dated_by(self) -> ForeignKey | None:
        """The date foreign key that determines a row's month, if the fact has one."""
        return next((fk for fk in self.links if fk.is_date), None)

    @property
    def schema(self) -> StructType:
        id_columns = {
            fk.id_column: INTEGER if fk.is_date else LONG for fk in self.links
        }
        measures = {
            name: self.sheet.columns[source] for name, source in self.measures.items()
        }
        return build_schema(
            {
                **id_columns,
                **measures,
                **RECENCY_COLUMNS,
                **LINEAGE_COLUMNS,
                PERIOD_COLUMN: INTEGER,
            }
        )

    @property
    def _grain_measures(self) -> list[str]:
        return list(self.measures) if self.measures_in_grain else []


REVENUE_SHEET = Sheet(
    "faturamento",
    {
        "data_competencia": TEXT,
        "unidade_negocio": TEXT,
        "cliente": TEXT,
        "tipo_contrato": TEXT,
        "receita_bruta": MONEY,
        "impostos": MONEY,
        "receita_liquida": MONEY,
        "observacao": TEXT,
    },
)
COSTS_SHEET = Sheet(
    "custos_despesas",
    {
        "data_competencia": TEXT,
        "categoria": TEXT,
        "tipo_despesa": TEXT,
        "centro_custo": TEXT,
        "valor": MONEY,
        "observacao": TEXT,
        "aprovador": TEXT,
    },
)
BUDGET_SHEET = Sheet(
    "orcamento",
    {"data_competencia": TEXT, "tipo": TEXT, "categoria": TEXT, "valor_orcado": MONEY},
)
RECEIVABLES_SHEET = Sheet(
    "contas_receber",
    {
        "cliente": TEXT,
        "data_emissao": TEXT,
        "data_vencimento": TEXT,
        "status": TEXT,
        "valor": MONEY,
        "dias_atraso": INTEGER,
    },
)
TARGETS_SHEET = Sheet(
    "metas_negocio",
    {
        "unidade_negocio": TEXT,
        "margem_meta": FRACTION,
        "crescimento_meta": FRACTION,
        "ticket_medio_meta": MONEY,
    },
)
# Maps each cost center to its business unit and parent. Used by reports, not by fact tables.
REGISTER_SHEET = Sheet(
    "mapa_centros", {"centro_custo": TEXT, "unidade_negocio": TEXT, "centro_pai": TEXT}
)
REGISTER_KEY = ["centro_custo"]

DATE = Dimension(
    "dim_date",
    "date_id",
    "calendar_date",
    {
        "date_id": INTEGER,
        "calendar_date": DateType(),
        "year_no": INTEGER,
        "month_no": INTEGER,
        "day_no": INTEGER,
    },
)
CLIENT = Dimension.of_labels("client")
BUSINESS_UNIT = Dimension.of_labels("business_unit")
CONTRACT_TYPE = Dimension.of_labels("contract_type")
CATEGORY = Dimension.of_labels("category")
EXPENSE_TYPE = Dimension.of_labels("expense_type")
COST_CENTER = Dimension.of_labels("cost_center")
STATUS = Dimension.of_labels("status")
BUDGET_TYPE = Dimension.of_labels("budget_type")

_ACCRUAL_DATE = ForeignKey("data_competencia", DATE, "accrual_date", "date_id")

REVENUE = Fact(
    "revenue",
    REVENUE_SHEET,
    links=(
        _ACCRUAL_DATE,
        ForeignKey.to(BUSINESS_UNIT, "unidade_negocio"),
        ForeignKey.to(CLIENT, "cliente"),
        ForeignKey.to(CONTRACT_TYPE, "tipo_contrato"),
    ),
    measures={
        "gross_revenue": "receita_bruta",
        "taxes": "impostos",
        "net_revenue": "receita_liquida",
    },
    main_amount="gross_revenue",
)
COSTS = Fact(
    "costs",
    COSTS_SHEET,
    links=(
        _ACCRUAL_DATE,
        ForeignKey.to(CATEGORY, "categoria"),
        ForeignKey.to(EXPENSE_TYPE, "tipo_despesa"),
        ForeignKey.to(COST_CENTER, "centro_custo"),
    ),
    measures={"amount": "valor"},
    main_amount="amount",
)
BUDGET = Fact(
    "budget",
    BUDGET_SHEET,
    # In the budget sheet, "categoria" names a business unit rather than a cost category.
    links=(
        _ACCRUAL_DATE,
        ForeignKey.to(BUDGET_TYPE, "tipo"),
        ForeignKey.to(BUSINESS_UNIT, "categoria"),
    ),
    measures={"budget_amount": "valor_orcado"},
    main_amount="budget_amount",
)
RECEIVABLES = Fact(
    "receivables",
    RECEIVABLES_SHEET,
    links=(
        ForeignKey.to(CLIENT, "cliente"),
        ForeignKey("data_emissao", DATE, "issue_date", "issue_date_id", required=False),
        ForeignKey("data_vencimento", DATE, "due_date", "due_date_id", required=False),
        ForeignKey.to(STATUS, "status", required=False),
    ),
    measures={"amount": "valor", "days_late": "dias_atraso"},
    main_amount="amount",
    # There is no invoice number, so each reported state of an invoice is stored as a separate row.
    measures_in_grain=True,
)
TARGETS = Fact(
    "targets",
    TARGETS_SHEET,
    links=(ForeignKey.to(BUSINESS_UNIT, "unidade_negocio", feeds=False),),
    measures={
        "margin_target": "margem_meta",
        "growth_target": "crescimento_meta",
        "avg_ticket_target": "ticket_medio_meta",
    },
    main_amount="avg_ticket_target",
)

# The natural key of an invoice in RECEIVABLES; compared with null-safe equality.
INVOICE_KEY = ["client", "issue_date", "due_date", "amount"]

DIMENSIONS = (
    DATE,
    CLIENT,
    BUSINESS_UNIT,
    CONTRACT_TYPE,
    CATEGORY,
    EXPENSE_TYPE,
    COST_CENTER,
    STATUS,
    BUDGET_TYPE,
)
FACTS = (REVENUE, COSTS, BUDGET, RECEIVABLES, TARGETS)
DATED_FACTS = tuple(fact for fact in FACTS if fact.dated_by)
FACT_SHEETS = tuple(fact.sheet for fact in FACTS)
SHEETS = {sheet.name: sheet for sheet in (*FACT_SHEETS, REGISTER_SHEET)}
