"""Exactly-once writes of streaming micro-batches to a warehouse."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from finmart.model import Sheet
from finmart.sources.landing import stream_reader
from finmart.sources.sheets import get_table_path
from finmart.warehouse.staging import Batch
from finmart.warehouse.store import Transaction, Warehouse


@dataclass(frozen=True)
class Pace:
    """A stream's trigger interval and maximum number of files per micro-batch."""

    interval: str | None = None
    """Trigger interval, e.g. ``"5 minutes"``. If unset, process the available files and stop."""

    files_per_increment: int | None = None


def stream_sheet(
    spark: SparkSession, folder: str, sheet: Sheet, pace: Pace
) -> DataFrame:
    """Stream raw rows from the Parquet files that land in a sheet's table under ``folder``."""
    reader = stream_reader(spark, pace.files_per_increment).schema(sheet.schema)
    return reader.parquet(get_table_path(folder, sheet.name))


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[Transaction, DataFrame, Batch], None],
    pace: Pace,
    *,
    output_mode: str = "append",
    finish: Callable[[Warehouse], object] | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch, with its own transaction and ``Batch``.

    Spark replays a micro-batch if the query stopped before checkpointing it. The micro-batch ID
    is committed with its tables, so replays are detected and skipped. The stream's checkpoint
    is stored in the warehouse to keep it in sync with the committed IDs.

    ``finish`` is a post-commit hook. It is also called before each micro-batch, to complete any
    work left by an interrupted run.
    """
    last_batch_key = f"stream:{name}"

    def write_micro_batch(batch_df: DataFrame, batch_id: int) -> None:
        if finish:
            finish(warehouse)
        transaction = warehouse.transaction()
        if batch_id <= transaction.notes.get(last_batch_key, -1):
            # Force evaluation: Spark only updates its aggregation state if the rows are computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with transaction:
            process_batch(transaction, batch_df, Batch(f"{name}-{batch_id}"))
            transaction.notes[last_batch_key] = batch_id
        if finish:
            finish(warehouse)

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(write_micro_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", warehouse.folder / f"_streams/{name}")
        .trigger(**trigger)
        .start()
    )
