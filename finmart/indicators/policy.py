"""Accounting rules for classifying cost categories, invoice statuses and budget types."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, fields

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# Sentinel for costs with no unit or client. Real labels are lowercase, so it cannot collide.
UNALLOCATED = "UNALLOCATED"

COST_CLASSES = ("direct_costs", "operating_expenses", "depreciation", "financial_costs")


@dataclass(frozen=True)
class Policy:
    """Normalized labels used to classify costs, invoices and budgets by exact match."""

    direct_categories: Sequence[str] = ("custo direto",)
    depreciation_categories: Sequence[str] = ("depreciação",)
    financial_categories: Sequence[str] = ("financeiro",)
    paid_statuses: Sequence[str] = ("pago",)
    revenue_budget_type: str = "receita"
    cost_budget_type: str = "custo"

    def __post_init__(self) -> None:
        for setting in fields(self):
            value = getattr(self, setting.name)
            if isinstance(value, str) != isinstance(setting.default, str):
                raise TypeError(
                    f"{setting.name} must be like {setting.default!r}, not {value!r}"
                )
            labels = [value] if isinstance(value, str) else value
            if any(label != label.strip().lower() for label in labels):
                raise ValueError(
                    f"{setting.name} must be trimmed and lower-case: {value!r}"
                )

    def cost_class(self) -> Column:
        """Map a cost's ``category`` to one of ``COST_CLASSES``, defaulting to operating expenses."""
        category = col("category")
        return (
            when(category.isin(*self.direct_categories), "direct_costs")
            .when(category.isin(*self.depreciation_categories), "depreciation")
            .when(category.isin(*self.financial_categories), "financial_costs")
            .otherwise("operating_expenses")
        )

    def is_unpaid(self) -> Column:
        """Return true if an invoice's ``status`` is null or not in ``paid_statuses``."""
        return ~col("status").isin(*self.paid_statuses).eqNullSafe(True)

    def is_overdue(self) -> Column:
        """Return true if an invoice is unpaid and its ``days_late`` is non-null and positive."""
        return self.is_unpaid() & (col("days_late") > 0).eqNullSafe(True)
