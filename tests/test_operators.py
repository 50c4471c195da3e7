"""Cleaning, merge, ranking and graph operator tests using small inputs and brute-force references."""

import itertools
import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, desc, lit

from finmart.operators import cleaning
from finmart.operators.graph import connected_components, compute_subtree_totals
from finmart.operators.history import Closings
from finmart.operators.members import assign_new_member_ids
from finmart.operators.merge import MergePrecedence, upsert
from finmart.operators.ranking import RankingSpec, rank_all, rank_groups
from finmart.runtime import session_settings
from tests.helpers import rows_of

# Without this, AQE would coalesce the small test datasets into a single partition.
NO_PARTITION_COALESCING_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false"
}


def test_normalizes_columns_by_name_and_type(spark):
    raw_df = spark.createDataFrame(
        [
            (
                "03/04/2024",
                "notes",
                " 2024-01-01 ",
                45292,
                date(2024, 1, 2),
                " AÇÃO ",
                1.5,
                "A.xlsx",
            )
        ],
        [
            "Data_Emissao",
            "Metadata",
            "Due_Date",
            "data_n",
            "DATA",
            "a.b`c",
            "Valor",
            "source_file",
        ],
    )
    expected_values = (
        None,
        "2024-01-01",
        None,
        datetime(2024, 1, 2),
        "ação",
        1.5,
        "A.xlsx",
    )
    assert rows_of(cleaning.normalize_table(raw_df)) == [
        (datetime(2024, 3, 4), *expected_values)
    ]
    assert cleaning.normalize_table(raw_df, day_first=True).first()[0] == datetime(
        2024, 4, 3
    )
    explicit_dates_row = cleaning.normalize_table(
        raw_df, date_columns=["Due_Date"]
    ).first()
    assert explicit_dates_row[:3] == ("03/04/2024", "notes", datetime(2024, 1, 1))


def test_empty_rows_and_columns_are_dropped_before_normalization(spark):
    raw_df = spark.createDataFrame(
        [
            (1, None, None, float("nan")),
            (2, "sem data", None, None),
            (3, " ", None, None),
        ],
        "row_id long, data string, nota string, valor double",
    )
    cleaned_df = cleaning.clean_sheet(cleaning.drop_empty_columns(raw_df))
    assert cleaned_df.columns == ["row_id", "data"]
    assert rows_of(cleaned_df) == [(2, None), (3, None)]


def test_standardized_column_names_must_be_unique_and_non_empty(spark):
    df = spark.createDataFrame([(1, 2)], ["Receita Líquida", "VALOR "])
    assert cleaning.standardize_columns(df).columns == ["receita_liquida", "valor"]
    for names in (["Valor", "valor."], ["a", "??"]):
        with pytest.raises(ValueError, match="standard name"):
            cleaning.standardize_columns(df.toDF(*names))


@pytest.mark.parametrize(
    "precedence, older, repeated",
    [
        (MergePrecedence.LAST_RUN, "arriving", "arriving"),
        (MergePrecedence.NEWEST_ROW, "stored", "stored"),
    ],
)
def test_upsert_replaces_whole_rows(spark, precedence, older, repeated):
    schema = "key string, value string, row_id long"
    existing_rows = [
        (key, "stored", 5) for key in ("kept", "nulled", "older", "repeated", None)
    ]
    incoming_rows = [
        ("nulled", None, 6),
        ("older", "arriving", 1),
        ("repeated", "arriving", 5),
        (None, "arriving", 7),
        ("new", "superseded", 8),
        ("new", "arriving", 9),
    ]
    dfs = [
        spark.createDataFrame(rows, schema) for rows in (existing_rows, incoming_rows)
    ]
    merged_df = upsert(*dfs, ["key"], precedence)
    assert rows_of(merged_df, "key", "value") == [
        (None, "arriving"),
        ("kept", "stored"),
        ("new", "arriving"),
        ("nulled", None),
        ("older", older),
        ("repeated", repeated),
    ]


def test_new_ids_are_unique_above_existing_max_and_independent_of_partitioning(spark):
    incoming_df = spark.range(40_000).select(
        lit("dim_client").alias("dimension"), col("id").cast("string").alias("member")
    )
    existing_df = spark.createDataFrame(
        [("dim_client", "7", 900), ("dim_status", "8", 10**9)],
        "dimension string, member string, member_id long",
    )
    ids = dict(
        rows_of(assign_new_member_ids(incoming_df, existing_df), "member", "member_id")
    )
    assert len(set(ids.values())) == 39_999 and "7" not in ids
    assert 900 < min(ids.values()) and max(ids.values()) < 10**6
    with session_settings(spark, NO_PARTITION_COALESCING_CONF):
        assert ids == dict(
            rows_of(
                assign_new_member_ids(incoming_df.repartition(3), existing_df),
                "member",
                "member_id",
            )
        )


def compute_expected_window_rows(rows):
    rows = sorted(rows, key=lambda row: -row[1])
    values = [value for _, _, value in rows]
    for n, row in enumerate(rows):
        non_null_values = [value for value in values[: n + 1] if value is not None]
        lag_value = [None, *values][n]
        lead_value = [*values, None][n + 1]
        yield (
            *row,
            n + 1,
            sum(non_null_values) if non_null_values else None,
            lag_value,
            lead_value,
        )


@pytest.mark.parametrize("hot_rows", [3, 20, 10_000])
def test_ranks_continue_across_partitions(spark, hot_rows):
    rng = random.Random(1)
    keys = ["hot"] * 20 + ["warm"] * 6 + list("abcdefghijklmnopqrstuvwxyz")
    values = [rng.choice([None, n]) for n in range(200)] + [None] * 100
    rows = [(rng.choice(keys), n, value) for n, value in enumerate(values)]
    df = spark.createDataFrame(rows, "key string, position int, value int")
    ranking_spec = RankingSpec(
        order=[desc("position")],
        rank="rank",
        running_sums={"so_far": "value"},
        preceding={"before": "value"},
        following={"after": "value"},
    )
    rows_by_key = itertools.groupby(sorted(rows), key=lambda row: row[0])
    with session_settings(spark, NO_PARTITION_COALESCING_CONF):
        ranked_by_key = rows_of(rank_groups(df, ["key"], ranking_spec, hot_rows))
        ranked_globally = rows_of(rank_all(df, ranking_spec))
    assert ranked_by_key == sorted(
        row for _, group in rows_by_key for row in compute_expected_window_rows(group)
    )
    assert ranked_globally == sorted(compute_expected_window_rows(rows))


def test_connected_components_of_chains_stars_and_cycles(spark):
    node_ids = random.Random(2).sample(range(10_000), 260)
    chain = node_ids[:200]
    star = node_ids[200:250]
    cycle = node_ids[250:]
    edges = [*itertools.pairwise(chain), *((star[0], leaf) for leaf in star)]
    edges += [*itertools.pairwise([*cycle, cycle[0]])] * 2
    result_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    components = (chain, star, cycle)
    assert rows_of(result_df) == sorted(
        (n, min(c)) for c in components for n in c if n != min(c)
    )


def test_subtree_totals_with_deep_chains_and_cycles(spark):
    rng = random.Random(3)
    parents = {n: n + 1 for n in range(70)} | {70: None}
    parents |= {100 + n: 100 + (n + 1) % 37 for n in range(37)} | {140: 141, 141: 105}
    parents |= {200: 200, 201: 200, 210: 211, 211: 210, 220: None}
    parents |= {300 + n: 300 + (n + 1) % 8 for n in range(8)}
    parents |= {400 + n: 400 + rng.randrange(60) for n in range(60)}
    amounts = {node: rng.randrange(-5, 100) for node in parents}
    expected = dict.fromkeys(parents, 0)
    for start_node in parents:
        node, visited = start_node, set()
        while node is not None and node not in visited:
            visited.add(node)
            expected[node] += amounts[start_node]
            node = parents[node]
    rows = [(node, parent, amounts[node]) for node, parent in parents.items()]
    nodes_df = spark.createDataFrame(rows, "node int, parent int, amount long")
    assert rows_of(
        compute_subtree_totals(nodes_df, ["amount"]), "node", "amount"
    ) == sorted(expected.items())


def test_closing_schedule_must_start_on_first_day_of_month():
    assert Closings(date(2023, 4, 1), date(2026, 4, 1), every=3).count == 13
    with pytest.raises(ValueError):
        Closings(date(2024, 1, 31), date(2025, 1, 1))
