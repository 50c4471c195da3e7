"""Checks for cost center register errors that distort per-unit costs and hierarchy rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, explode, when

from finmart.indicators.books import FactSource
from finmart.indicators.costs import build_cost_center_nodes
from finmart.operators.graph import compute_subtree_totals
from finmart.runtime import checkpoint


def register_issues(fact_source: FactSource) -> DataFrame:
    """Return one row per cost center and issue, with the center's own costs to show the impact.

    The issue is ``not_registered`` if the center is only referenced by costs or other centers,
    ``no_unit`` if its latest entry has no business unit, or ``in_cycle`` if it is its own ancestor.
    """
    centers_df = checkpoint(build_cost_center_nodes(fact_source))
    cycle_flags_df = compute_subtree_totals(centers_df, ["amount"]).select(
        "node", "on_cycle"
    )
    is_registered = col("registered")
    issues = array(
        when(~is_registered, "not_registered"),
        when(is_registered & col("business_unit").isNull(), "no_unit"),
        when(col("on_cycle"), "in_cycle"),
    )
    return centers_df.join(cycle_flags_df, "node").select(
        col("node").alias("cost_center"),
        explode(array_compact(issues)).alias("issue"),
        col("amount").alias("own_amount"),
    )
