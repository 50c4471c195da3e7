"""Parsing, summing and dividing amounts. Monetary values stay decimal until they are divided."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_substr,
    replace,
    try_divide,
    when,
)
from pyspark.sql.types import DataType, DecimalType, IntegralType

from finmart.functions.text import trim_text

MONEY_TOTAL = DecimalType(28, 2)

_PLAIN_NUMBER_PATTERN = r"^-?\d++(?:\.\d++)?\z"


def normalize_number(
    text: Column, decimal_mark: Column, thousands_mark: Column
) -> Column:
    """Normalize a formatted number such as ``1.234,50`` to ``1234.50``; null if invalid."""
    normalized = replace(replace(text, thousands_mark), decimal_mark, lit("."))
    trimmed = regexp_substr(trim_text(normalized), lit(_PLAIN_NUMBER_PATTERN))
    return when(normalized.rlike(_PLAIN_NUMBER_PATTERN), normalized).otherwise(trimmed)


def round_to_decimal(number: Column, target_type: DataType) -> Column:
    """Cast a numeric string to ``target_type``, rounding half away from zero; null on overflow."""
    if isinstance(target_type, IntegralType):
        number = number.try_cast(DecimalType(20, 0))
    return number.try_cast(target_type)


def to_money_total(amount: Column | str) -> Column:
    """Cast an amount to ``MONEY_TOTAL``, treating null as 0."""
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL)


def total(amount: Column | str, condition: Column | None = None) -> Column:
    """Return the exact sum of ``amount`` over rows matching ``condition``; 0 if there are none."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return to_money_total(
        F.sum(amount if condition is None else when(condition, amount))
    )


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide as doubles without rounding; null if the divisor is null or 0."""
    operands = [
        F.col(col) if isinstance(col, str) else col for col in (dividend, divisor)
    ]
    return try_divide(*[col.cast("double") for col in operands])


def growth_rate(amount: Column | str, prior_amount: Column | str) -> Column:
    """Return the relative change from ``prior_amount`` to ``amount``."""
    return safe_divide(amount, prior_amount) - 1
