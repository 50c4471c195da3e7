"""Tests for the physical plan properties that let jobs scale to large and skewed datasets."""

import re
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, count, when, xxhash64

from finmart.model import DATE, REVENUE
from finmart.operators.frames import join_null_safe
from finmart.operators.lookup import aggregate_for_skew_join, with_surrogate_key
from finmart.operators.members import extract_distinct_members, assign_new_member_ids
from finmart.plans import reports
from finmart.runtime import map_concurrently, session_settings, get_shared_folder
from tests.helpers import executed_plan, rows_of

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def small(sample_data):
    return str(sample_data / "sf0.001")


def test_report_prunes_columns_and_partially_deduplicates_before_shuffle(spark, small):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = executed_plan(reports.gross_revenue(spark, small))
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan)
    assert not re.search("observacao|source_file|impostos|receita_liquida", read_schema)
    pre_shuffle_plan = plan.rpartition("Exchange")[2]
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle_plan)
    assert plan.count("Exchange") == 2
    assert plan.count("lower(") == 3


@pytest.mark.parametrize(
    "job, sheets",
    [
        (reports.revenue_bridge, 1),
        (reports.revenue_as_of, 1),
        (reports.ytd_vs_prior_year, 1),
        (reports.executive_summary, 2),
        (reports.actual_vs_budget, 4),
        (reports.target_attainment, 4),
    ],
)
def test_reports_scan_each_sheet_once_without_forcing_broadcast(
    spark, small, job, sheets
):
    with session_settings(spark, NO_AUTO_BROADCAST_CONF):
        plan = executed_plan(job(spark, small))
    assert plan.count("FileScan") == sheets
    assert not re.search("Broadcast|Cartesian|Python|Pandas", plan)


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where one client has a third of the rows, with AQE thresholds scaled to fit."""
    skew_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    client_col = when(col("id") % 3 == 0, "0").otherwise(col("id").cast("string"))
    with session_settings(spark, NO_AUTO_BROADCAST_CONF | skew_conf):
        yield spark.range(0, 90_000, numPartitions=8).select(
            client_col.alias("client"), xxhash64("id")
        )


def test_surrogate_key_lookup_uses_skew_join_for_hot_key(spark, skewed):
    clients_df = spark.range(90_000).selectExpr(
        "id AS client_id", "string(id) AS client"
    )
    (client_link,) = [link for link in REVENUE.links if link.name == "client"]
    assert "skew=true" in executed_plan(
        with_surrogate_key(skewed, client_link, lambda _: clients_df)
    )


def test_join_to_group_aggregate_uses_skew_join_for_hot_key(skewed):
    counts_df = aggregate_for_skew_join(skewed, "client", count("*"))
    assert "skew=true" in executed_plan(skewed.join(counts_df, "client"))


def test_composite_key_join_sorts_by_hash_when_key_types_match(spark):
    df = spark.range(3).selectExpr("int(id % 2) AS day", "nullif(id, 0) AS client")
    join_keys = df.columns
    with session_settings(spark, NO_AUTO_BROADCAST_CONF):
        same_types_df = join_null_safe(df, df, join_keys, "left_semi")
        assert re.search(r"Sort \[xxhash64", executed_plan(same_types_df))
        widened_df = df.selectExpr("bigint(day) AS day", "client")
        mixed_types_df = join_null_safe(df, widened_df, join_keys, "left_semi")
        assert (
            rows_of(same_types_df)
            == rows_of(mixed_types_df)
            == [(0, None), (0, 2), (1, 1)]
        )


def test_dates_are_cast_to_string_after_deduplication(spark):
    sales_df = spark.range(9).selectExpr(
        "make_date(2024, 1, int(id % 2) + 1) AS data_competencia"
    )
    members_df = extract_distinct_members({REVENUE.sheet.name: sales_df}, [DATE])
    assert rows_of(members_df) == [
        ("dim_date", "2024-01-01"),
        ("dim_date", "2024-01-02"),
    ]
    assert "as string" not in executed_plan(members_df).rpartition("Exchange")[2]


def test_members_are_deduplicated_before_anti_join(spark):
    sales_df = spark.range(900).selectExpr(
        "make_date(2024, 1, int(id % 2) + 1) AS data_competencia"
    )
    incoming_df = extract_distinct_members({REVENUE.sheet.name: sales_df}, [DATE])
    existing_df = spark.range(1, 2).selectExpr(
        "'dim_date' AS dimension",
        "concat('2024-01-0', id) AS member",
        "id AS member_id",
    )
    new_members_df = assign_new_member_ids(incoming_df, existing_df)
    assert rows_of(new_members_df, "member") == [("2024-01-02",)]
    join_input_plan = executed_plan(new_members_df).partition("LeftAnti")[2]
    assert "Aggregate" in join_input_plan.partition("Generate")[0]


def test_concurrent_jobs_inherit_isolated_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(3, timeout=60)

    def run_job(table_name):
        inherited = sc.getLocalProperty("table")
        sc.setLocalProperty("table", table_name)
        barrier.wait()
        return inherited, sc.getLocalProperty("table")

    sc.setLocalProperty("table", "all")
    assert map_concurrently(spark, run_job, "abc") == [
        ("all", "a"),
        ("all", "b"),
        ("all", "c"),
    ]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    fake_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=fake_sc, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=fake_sc, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
