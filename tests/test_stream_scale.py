"""Scalability tests: data a micro-batch collects in one process must not grow with stream history."""

import re

from finmart.model import REVENUE
from finmart.operators.members import assign_new_member_ids
from finmart.operators.merge import MergePrecedence
from finmart.sources.landing import stream_files
from finmart.warehouse import keyed
from finmart.warehouse.dimensions import read_members
from finmart.warehouse.load import load_batch
from tests.helpers import executed_plan, sheet


def test_listing_small_files_does_not_launch_one_task_per_file(spark, tmp_path):
    sc, batch_counts = spark.sparkContext, []
    file_count = 40 * sc.defaultParallelism
    (folder := tmp_path / "landing").mkdir()
    for i in range(file_count):
        (folder / f"{i}.txt").write_text("x")
    query = (
        stream_files(spark.newSession(), str(folder), None)
        .writeStream.foreachBatch(
            lambda batch_df, _: batch_counts.append(batch_df.count())
        )
        .option("checkpointLocation", str(tmp_path / "progress"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert batch_counts == [file_count]
    assert max(stage.numTasks for stage in stages if stage) <= file_count // 10


def test_stored_keys_and_members_are_never_broadcast(spark, warehouse, monkeypatch):
    sale_df = sheet(spark, REVENUE.sheet, ("2024-01-05", "Norte", "Acme", "Mensal", 70))
    load_batch(warehouse, {REVENUE.sheet.name: sale_df})
    snapshot = warehouse.snapshot()
    monkeypatch.setattr(keyed, "checkpoint", lambda df: df)
    incoming_df = snapshot.fact(REVENUE)
    keys = REVENUE.stored_grain
    upsert = keyed.prepare_upsert(
        snapshot, REVENUE.table, incoming_df, keys, [202401], MergePrecedence.NEWEST_ROW
    )
    assert "Broadcast" not in executed_plan(upsert.winners)

    incoming_members_df = spark.range(3).selectExpr(
        "'dim_client' AS dimension", "string(id) AS member"
    )
    plan = executed_plan(
        assign_new_member_ids(incoming_members_df, read_members(snapshot))
    )
    assert re.findall(r"(\w+Join) .*LeftAnti", plan) == ["SortMergeJoin"]
