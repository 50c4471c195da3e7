"""Connected components and hierarchy rollups, with iterations logarithmic in path length."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from finmart.operators.frames import union_by_name
from finmart.operators.lookup import aggregate_for_skew_join
from finmart.runtime import checkpoint


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` in the two-column ``pairs_df`` to the smallest node in its component.

    That ``root`` itself gets no row. This alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each is a min aggregate
    and a join, so no neighbourhood is collected in a single task, and neither adds edges.
    """
    endpoints = [
        greatest(*pairs_df.columns).alias("node"),
        least(*pairs_df.columns).alias("root"),
    ]
    edges_df = checkpoint(
        pairs_df.select(*endpoints).filter(col("node") != col("root")).distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = checkpoint(_small_star(_large_star(edges_df)))
    return edges_df


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    directions = [
        struct(col(src).alias("node"), col(dst).alias("neighbour"))
        for src, dst in (("node", "root"), ("root", "node"))
    ]
    return edges_df.select(inline(array(*directions)))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    by_node = _symmetrize_edges(edges_df).groupBy("node")
    violates_star = (F.min("neighbour") < col("node")) & (count("*") > 1)
    return by_node.agg(violates_star.alias("tangled")).filter("tangled").isEmpty()


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    neighbours_df = _symmetrize_edges(edges_df)
    min_node_df = aggregate_for_skew_join(
        neighbours_df, "node", least(F.min("neighbour"), "node").alias("root")
    )
    larger_df = neighbours_df.filter(col("neighbour") > col("node"))
    return (
        larger_df.join(min_node_df, "node")
        .select(col("neighbour").alias("node"), "root")
        .distinct()
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_node_df = aggregate_for_skew_join(
        edges_df, "node", F.min("root").alias("least")
    )
    relinked_node = when(col("root") == col("least"), col("node")).otherwise(
        col("root")
    )
    return (
        edges_df.join(min_node_df, "node")
        .select(relinked_node.alias("node"), col("least").alias("root"))
        .distinct()
    )


def compute_subtree_totals(nodes_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum ``measures`` over each ``node`` and all its descendants in the ``parent`` hierarchy.

    The node's original values are also returned, as the struct ``own``. Every parent must have
    a row. Nodes flagged ``on_cycle`` count their whole cycle as descendants. Listing ancestors
    would be quadratic in path length; pointer doubling instead doubles each pointer's distance
    per iteration and keeps one row per node.
    """
    state_df = checkpoint(
        nodes_df.select(
            "node",
            col("parent").alias("ahead"),
            col("node").alias("least"),
            struct(*measures).alias("own"),
            *measures,
            lit(True).alias("reached"),
            lit(True).alias("moving"),
        )
    )
    while not state_df.filter("moving").isEmpty():
        state_df = checkpoint(_pointer_doubling_step(state_df, measures))

    # Only cycle nodes are still ``reached``, and ``least`` identifies their cycle. Their sums
    # are overcounted, so recompute them from all nodes that lead into the cycle.
    sums = [F.sum(name).alias(name) for name in measures]
    cycle_nodes_df = state_df.filter("reached").select(
        "node", "least", "own", "reached"
    )
    inbound_totals_df = (
        state_df.select(col("ahead").alias("node"), "own.*").groupBy("node").agg(*sums)
    )
    cycle_totals_df = (
        inbound_totals_df.join(cycle_nodes_df, "node").groupBy("least").agg(*sums)
    )
    return union_by_name(
        df.select("node", "own", col("reached").alias("on_cycle"), *measures)
        for df in (
            state_df.filter(~col("reached")),
            cycle_nodes_df.join(cycle_totals_df, "least"),
        )
    )


def _pointer_doubling_step(state_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Run one iteration. With pointers spanning ``n`` hops, a node holds the sums of all nodes
    fewer than ``n`` hops below it and, in ``least``, the smallest node fewer than ``n`` hops above.
    """
    target_df = state_df.select(
        col("node").alias("ahead"), struct("ahead", "least").alias("target")
    )
    inbound_totals_df = state_df.groupBy(col("ahead").alias("node")).agg(
        struct(*[F.sum(name).alias(name) for name in measures]).alias("behind")
    )
    min_node = least("least", "target.least")
    is_reached = col("behind").isNotNull()
    # Nodes that point past a root skip the join, where their null keys would skew one partition.
    advanced_df = union_by_name(
        [state_df.join(target_df, "ahead"), state_df.filter(col("ahead").isNull())]
    )
    return advanced_df.join(inbound_totals_df, "node", "left").select(
        "node",
        "target.ahead",
        min_node.alias("least"),
        "own",
        *[
            (col(name) + coalesce(f"behind.{name}", lit(0))).alias(name)
            for name in measures
        ],
        is_reached.alias("reached"),
        when(is_reached, min_node != col("least"))
        .otherwise(col("reached"))
        .alias("moving"),
    )
