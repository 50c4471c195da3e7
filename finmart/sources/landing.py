"""File discovery for landing folders, where offices deliver their files.

Every non-hidden file in the folder or its subfolders is a delivery. By default its name is its
path, its arrival time is its modification time, and its id is a hash of its path. Copying a file
changes all three, so the file name can encode the id and arrival time as
``<id>__<2025-03-05T15_07_23 or undated>__<anything>``, and an optional ``_names`` Parquet table in
the folder can map each ``file_id`` to its original ``file_name``.

DataFrames reference files by path and length. A file is opened only by the task that decodes it,
so its contents never pass through a shuffle or join.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_extract,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType, BooleanType, TimestampType
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader

from finmart.functions.dates import to_utc_ntz
from finmart.model import LONG, TEXT, TIME, build_schema
from finmart.operators.frames import create_literal_df, union_by_name
from finmart.runtime import checkpoint
from finmart.sources import storage

# Pickle the storage module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(storage)

BYTES_PER_TASK = 32 * 1024 * 1024

_LISTING_COLUMNS = {"path": TEXT, "modificationTime": TimestampType(), "length": LONG}
_FILE_METADATA_PATTERN = r"/(-?\d{1,19})__(\d[\dT_.-]*?|undated)__[^/]*$"
_NAMES = "_names"
_ENTRIES_PER_BATCH = 10_000
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List each file's ``file_id``, ``source_file``, ``received_at``, ``path`` and ``length``.

    The listing runs on the executors, one directory level at a time.
    """
    schema = build_schema({**_LISTING_COLUMNS, "is_folder": BooleanType()})
    arrow_schema = to_arrow_schema(schema)

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = storage.Storage()
        folders = (path for batch in batches for path in batch["path"].to_pylist())
        entries = (entry for path in folders for entry in filesystem.entries(path))
        while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    pending_df = create_literal_df(
        spark, build_schema({"path": TEXT}), [[storage.qualify_path(folder)]]
    )
    level_dfs = []
    while True:
        level_dfs.append(checkpoint(pending_df.mapInArrow(list_entries, schema)))
        subfolders_df = level_dfs[-1].where("is_folder")
        if not (count := subfolders_df.count()):
            return with_delivery_metadata(
                union_by_name(level_dfs).where("NOT is_folder"), folder
            )
        pending_df = subfolders_df.repartition(
            min(count, spark.sparkContext.defaultParallelism)
        )


def stream_files(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None
) -> DataFrame:
    """Stream a listing of new non-empty files (no content) for :func:`with_delivery_metadata`."""
    reader = stream_reader(spark, max_files_per_trigger).option(
        "recursiveFileLookup", True
    )
    schema = build_schema({**_LISTING_COLUMNS, "content": BinaryType()})
    return reader.load(folder, "binaryFile", schema).select(*_LISTING_COLUMNS)


def stream_reader(
    spark: SparkSession, max_files_per_trigger: int | None
) -> DataStreamReader:
    """Create a stream reader for new files of any age; by default Spark skips week-old files.

    Spark would otherwise list each file of a micro-batch in its own task, whose status metadata is
    ten times the size of its result. This caps listing at two tasks per core for the session.
    """
    max_tasks = 2 * spark.sparkContext.defaultParallelism
    spark.conf.set(_LISTING_TASKS, min(max_tasks, int(spark.conf.get(_LISTING_TASKS))))
    reader = spark.readStream.option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader


def with_delivery_metadata(listing_df: DataFrame, folder: str) -> DataFrame:
    """Add the file id, source file name and arrival time to a folder listing."""
    parsed_id = regexp_extract("path", _FILE_METADATA_PATTERN, 1).try_cast(LONG)
    parsed_arrival = translate(
        regexp_extract("path", _FILE_METADATA_PATTERN, 2), "_", ":"
    ).try_cast(TIME)
    modified_at = to_utc_ntz(col("modificationTime"))
    files_df = listing_df.withColumn("file_id", coalesce(parsed_id, xxhash64("path")))
    source_file = col("path")
    names_path = f"{storage.qualify_path(folder)}/{_NAMES}"
    if storage.Storage().exists(names_path):
        reader = listing_df.sparkSession.read.schema("file_id long, file_name string")
        original_names_df = reader.parquet(f"{names_path}/*.parquet").dropDuplicates(
            ["file_id"]
        )
        files_df = files_df.join(original_names_df.hint("merge"), "file_id", "left")
        source_file = coalesce("file_name", source_file)
    return files_df.select(
        "file_id",
        source_file.alias("source_file"),
        when(parsed_id.isNull(), modified_at)
        .otherwise(parsed_arrival)
        .alias("received_at"),
        "path",
        "length",
    )


def get_read_task_count(files_df: DataFrame) -> int:
    """Return the number of read tasks: one per core, or more to limit the bytes per task."""
    total_bytes = files_df.agg(F.sum("length")).first()[0] or 0
    return max(
        total_bytes // BYTES_PER_TASK,
        files_df.sparkSession.sparkContext.defaultParallelism,
    )


def content_digest(path_col: str) -> Column:
    """Compute the SHA-256 of each file in ``path_col``, reading it in chunks."""

    @arrow_udf(TEXT)
    def hash_files(paths: pa.Array) -> pa.Array:
        filesystem, hashes = storage.Storage(), []
        for uri in paths.to_pylist():
            with filesystem.open(uri) as file:
                hashes.append(hashlib.file_digest(file, "sha256").hexdigest())
        return pa.array(hashes, pa.string())

    return hash_files(path_col)


def restore_archive(archive_df: DataFrame, folder: str) -> None:
    """Restore archived deliveries to a landing folder, preserving id, name and arrival time.

    ``archive_df`` has ``file_id``, ``file_name``, ``received_at`` and ``file_bytes``. Executors
    write each file atomically, and task retries are idempotent.
    """
    root = storage.qualify_path(folder)
    archive_df.select("file_id", "file_name").write.parquet(
        f"{root}/{_NAMES}", mode="append"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem = storage.Storage()
        for batch in batches:
            for name, content in zip(batch["name"].to_pylist(), batch["content"]):
                filesystem.write(root, name, content.as_py() or b"")
            yield batch.select(["name"])

    arrival_time = translate(col("received_at").cast("string"), " :", "T_")
    name = concat_ws("__", "file_id", coalesce(arrival_time, lit("undated")), lit(""))
    files_df = archive_df.select(name.alias("name"), col("file_bytes").alias("content"))
    files_df.mapInArrow(write_partition, "name string").write.format("noop").mode(
        "append"
    ).save()
