"""Tests for commits, snapshots and table maintenance."""

import shutil

import pytest
from pyspark.sql.functions import col, lit

from finmart.model import CLIENT
from finmart.warehouse import upkeep
from finmart.warehouse.store import ConcurrentWrite
from tests.helpers import rows_of


def make_monthly_df(spark, *rows):
    return spark.createDataFrame(rows, "value string, period int")


def test_commit_is_atomic_and_old_snapshots_stay_readable(spark, warehouse):
    with warehouse.transaction() as transaction:
        transaction.replace("a", spark.range(1))
        transaction.replace("b", spark.range(2))
        assert transaction.table("b").count() == 2
        assert warehouse.snapshot().table_names == []
    first_snapshot = warehouse.snapshot()
    with warehouse.transaction() as transaction:
        transaction.replace(
            "a", transaction.table("a").select((col("id") + 5).alias("id"))
        )
    assert rows_of(warehouse.snapshot().table("a")) == [(5,)]
    assert (
        rows_of(first_snapshot.table("a"))
        == rows_of(warehouse.snapshot(1).table("a"))
        == [(0,)]
    )
    with pytest.raises(LookupError, match="no table 'c'"):
        first_snapshot.table("c")


def test_failed_transaction_commits_nothing(spark, warehouse):
    with pytest.raises(ZeroDivisionError), warehouse.transaction() as transaction:
        transaction.replace("a", spark.range(1))
        raise ZeroDivisionError
    assert warehouse.latest_version() == 0


def test_latest_version_matches_commit_count(warehouse):
    for commit_count in range(1, 11):
        warehouse.transaction().commit()
        assert warehouse.latest_version() == commit_count


def test_replace_periods_overwrites_only_specified_periods(spark, warehouse):
    with warehouse.transaction() as transaction:
        transaction.replace_periods(
            "t", make_monthly_df(spark, ("a", 0), ("b", 1), ("c", 2)), [0, 1, 2]
        )
    with warehouse.transaction() as transaction:
        transaction.replace_periods(
            "t", make_monthly_df(spark, ("B", 1), ("D", 3)), [1, 2, 3]
        )
        with pytest.raises(ValueError, match="outside"):
            transaction.replace_periods("t", make_monthly_df(spark, ("lost", 9)), [1])
    before = warehouse.snapshot(1)
    after = warehouse.snapshot()
    assert rows_of(after.table("t")) == [("B", 1), ("D", 3), ("a", 0)]
    assert rows_of(after.table("t", [0, 2])) == [("a", 0)]
    assert after.parts("t")["0"] == before.parts("t")["0"]


def test_append_allows_new_columns_but_rejects_type_changes(spark, warehouse):
    transaction = warehouse.transaction()
    transaction.append("t", spark.range(1))
    for note in ("first try", "second try"):
        transaction.append(
            "t", spark.range(1, 2).withColumn("note", lit(note)), part="b1"
        )
    assert rows_of(transaction.table("t")) == [(0, None), (1, "second try")]
    with pytest.raises(ValueError, match="change their type"):
        transaction.append("t", spark.range(1).select(lit("x").alias("id")))
    with pytest.raises(ValueError, match="table names"):
        transaction.append("../t", spark.range(1))


def test_rejects_concurrent_write(spark, warehouse):
    first_txn = warehouse.transaction()
    second_txn = warehouse.transaction()
    first_txn.replace("a", spark.range(1))
    second_txn.replace("b", spark.range(2))
    first_txn.commit()
    with pytest.raises(ConcurrentWrite):
        second_txn.commit()
    assert warehouse.snapshot().table_names == ["a"]


def test_maintenance_preserves_rows_and_lists_only_unused_folders(spark, warehouse):
    for i in range(3):
        with warehouse.transaction() as transaction:
            transaction.append(CLIENT.table, spark.range(i, i + 1))
    assert upkeep.compact(warehouse, max_parts=3) == []
    assert upkeep.compact(warehouse, max_parts=2) == [CLIENT.table]
    open_txn = warehouse.transaction()
    open_txn.append(CLIENT.table, spark.range(3, 4))
    assert upkeep.find_unused_folders(warehouse, keep_versions=2) == []
    unused_folders = upkeep.find_unused_folders(warehouse, keep_versions=1)
    assert len(unused_folders) == 3
    for folder in unused_folders:
        shutil.rmtree(folder.removeprefix("file:"))
    open_txn.commit()
    assert rows_of(warehouse.snapshot().table(CLIENT.table)) == [(0,), (1,), (2,), (3,)]
