"""Reporting layer: denormalized fact views and parameterized SQL."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

from finmart.functions.dates import period_key
from finmart.model import DIMENSIONS, FACTS, PERIOD_COLUMN, Fact
from finmart.operators.grain import fact_date
from finmart.operators.lookup import alias_dimension, with_natural_key
from finmart.warehouse.store import Snapshot


def view_name(fact: Fact) -> str:
    """Return the view name that :func:`register_views` uses for a fact."""
    return f"v_{fact.name}"


def fact_view(snapshot: Snapshot, fact: Fact) -> DataFrame:
    """Return all rows of a fact with dimension dates and labels before the stored columns.

    The join on the main date includes the period, so filtering on that date prunes partitions.
    """
    df = snapshot.fact(fact)
    for link in fact.links:
        if link == fact.dated_by:
            dates_df = alias_dimension(snapshot.dimension, link).withColumn(
                PERIOD_COLUMN, period_key(fact_date(fact))
            )
            df = df.join(dates_df, [link.id_column, PERIOD_COLUMN], "left")
        else:
            df = with_natural_key(df, link, snapshot.dimension)
    return df.select(*[link.name for link in fact.links], *fact.schema.names)


def labelled_fact(snapshot: Snapshot, fact: Fact, *extra_columns: str) -> DataFrame:
    """Return a fact's date keys, labels and measures, followed by the stored ``extra_columns``."""
    df = snapshot.fact(fact)
    for link in fact.links:
        if not link.is_date:
            df = with_natural_key(df, link, snapshot.dimension)
    keys = [link.id_column if link.is_date else link.name for link in fact.links]
    return df.select(*keys, *fact.measures, *extra_columns)


def register_views(snapshot: Snapshot) -> list[str]:
    """Register a temp view for every table in the snapshot, plus a denormalized view per fact."""
    views = {dimension.table: snapshot.dimension(dimension) for dimension in DIMENSIONS}
    views |= {fact.table: snapshot.fact(fact) for fact in FACTS}
    views |= {
        name: snapshot.table(name) for name in snapshot.table_names if name not in views
    }
    views |= {view_name(fact): fact_view(snapshot, fact) for fact in FACTS}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def run_sql(
    snapshot: Snapshot, statement: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a SQL statement against the warehouse's tables and views.

    Each ``:name`` marker is bound to ``parameters["name"]``. Spark binds values as typed
    literals, so quotes in a value cannot cause SQL injection.
    """
    register_views(snapshot)
    return snapshot.spark.sql(statement, args=dict(parameters or {}))
