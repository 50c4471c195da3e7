"""Parquet storage with atomic multi-table commits.

Spark cannot commit several Parquet tables atomically, nor overwrite a table that the same job
reads. Every write therefore goes to a new folder, and a versioned manifest lists the folders in
each table. A commit publishes the next manifest. Nothing is modified in place or deleted, so
uncommitted writes are invisible to readers and earlier snapshots remain readable.

A warehouse supports one writer at a time. A commit fails if another transaction committed first.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit, regexp_extract, regexp_replace
from pyspark.sql.types import DataType, StructType

from finmart.model import PERIOD_COLUMN, TEXT, Dimension, Fact, build_schema
from finmart.operators.frames import create_literal_df
from finmart.operators.merge import replace_by_key
from finmart.warehouse.folder import Folder

# A row's partition folder. Monthly tables are partitioned by write and period.
FOLDER_COLUMN = "_folder"
# A row's table name in multi-table reads and writes.
TABLE_COLUMN = "_table"
# Parent folder for multi-table writes.
SHARED_WRITES = "shared-writes"
# Output is a third smaller than with Spark's default codec, and about as fast at this level.
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


class ConcurrentWrite(RuntimeError):
    """Raised when another job has committed since this transaction began."""


class Warehouse:
    """A warehouse at ``location``, created by its first commit."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, location)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, defaulting to the latest commit."""
        latest = self.latest_version()
        if version is not None and not 0 <= version <= latest:
            raise LookupError(
                f"{self.folder.location} has versions 0 to {latest}, not {version}"
            )
        return Snapshot(self, latest if version is None else version)

    def transaction(self) -> Transaction:
        """Begin a transaction. As a context manager, it commits unless the block raises."""
        return Transaction(self, self.latest_version())

    def latest_version(self) -> int:
        """Return the latest version. Versions are contiguous, so no directory listing is needed."""

        def is_missing(version: int) -> bool:
            return not self.folder.exists(_manifest_name(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)


class Snapshot:
    """A consistent view of all tables at one version, isolated from later commits.

    A table consists of named parts: one per period for monthly tables, otherwise one per write.
    ``notes`` holds small metadata values committed together with the tables.
    """

    def __init__(self, warehouse: Warehouse, version: int) -> None:
        self.spark = warehouse.spark
        self.version = version
        self._folder = warehouse.folder
        manifest = (
            json.loads(self._folder.read_text(_manifest_name(version)))
            if version
            else {}
        )
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self.notes: dict = manifest.get("notes", {})

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def is_monthly(self, name: str) -> bool:
        return self._tables[name]["monthly"]

    def parts(self, name: str) -> dict[str, list[str]]:
        """Return a mapping from each part of a table to its folders."""
        return dict(self._tables[name]["parts"]) if name in self else {}

    def folders(self, name: str, parts: Collection | None = None) -> list[str]:
        """List a table's folders, optionally limited to ``parts``."""
        folders_by_part = self.parts(name)
        selected_parts = (
            folders_by_part if parts is None else dict.fromkeys(map(str, parts))
        )
        return [
            folder
            for part in selected_parts
            for folder in folders_by_part.get(part, ())
        ]

    def table(
        self,
        name: str,
        parts: Collection | None = None,
        empty: StructType | None = None,
    ) -> DataFrame:
        """Read a table with its stored schema, optionally limited to ``parts``.

        A missing table raises ``LookupError`` unless ``empty`` gives a schema for an empty result.
        """
        folders = self.folders(name, parts)
        if folders and not self.is_monthly(name):
            return self._scan(self._schema(name), folders)
        return self.partitions(name, folders, empty).drop(FOLDER_COLUMN)

    def partitions(
        self, name: str, folders: Collection[str], empty: StructType | None = None
    ) -> DataFrame:
        """Read the given partition ``folders`` of a monthly table, adding ``FOLDER_COLUMN``."""
        if name not in self and empty is None:
            raise LookupError(f"{self._folder.location} has no table {name!r}")
        columns = _get_column_types(self._schema(name) if name in self else empty)
        if not folders:
            return create_literal_df(
                self.spark, build_schema({**columns, FOLDER_COLUMN: TEXT})
            )
        schema = build_schema({**columns, "write": TEXT})
        path_segments = [
            concat_ws("=", lit(column), column) for column in ("write", PERIOD_COLUMN)
        ]
        folder = concat_ws("/", lit(name), *path_segments)
        rows = self._scan(schema, folders, basePath=self._folder / name)
        return rows.select(*columns, folder.alias(FOLDER_COLUMN))

    def tables_by_schema(
        self, names: Collection[str]
    ) -> list[tuple[list[str], DataFrame]]:
        """Read unpartitioned tables with one scan per distinct schema, adding ``TABLE_COLUMN``."""
        names_by_schema = defaultdict(list)
        for name in names:
            names_by_schema[self._schema(name).json()].append(name)

        def read_group(group: list[str]) -> DataFrame:
            folders = [folder for name in group for folder in self.folders(name)]
            rows = self._scan(self._schema(group[0]), folders)
            folder = regexp_replace("_metadata.file_path", "(/write=[^/]+)?/[^/]+$", "")
            return rows.withColumn(
                TABLE_COLUMN, regexp_extract(folder, "[/=]([^/=]+)$", 1)
            )

        return [(group, read_group(group)) for group in names_by_schema.values()]

    def dimension(self, dimension: Dimension) -> DataFrame:
        """Read a dimension table. Empty before its first load."""
        return self.table(dimension.table, empty=dimension.schema)

    def fact(self, fact: Fact, periods: Collection[int] | None = None) -> DataFrame:
        """Read a fact table, optionally limited to ``periods``. Empty before its first load."""
        return self.corrected(fact.table, fact.stored_grain, periods, empty=fact.schema)

    def corrected(
        self,
        name: str,
        keys: Sequence[str],
        periods: Collection[int] | None = None,
        empty: StructType | None = None,
    ) -> DataFrame:
        """Read a monthly table with its corrections applied by key (merge-on-read)."""
        rows = self.table(name, periods, empty)
        corrections_name = corrections_table(name)
        if not self.folders(corrections_name, periods):
            return rows
        return replace_by_key(rows, self.table(corrections_name, periods), keys)

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self._tables[name]["schema"])

    def _scan(
        self, schema: StructType, folders: Collection[str], **options: str
    ) -> DataFrame:
        reader = self.spark.read.schema(schema).options(**options)
        return reader.parquet(*[self._folder / folder for folder in folders])


class Transaction(Snapshot):
    """A ``base`` snapshot plus pending writes. Threads may write different tables concurrently."""

    def __init__(self, warehouse: Warehouse, version: int) -> None:
        super().__init__(warehouse, version)
        self.base = Snapshot(warehouse, version)

    def __enter__(self) -> Transaction:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_type is None:
            self.commit()

    def replace(self, name: str, rows: DataFrame, part: str | None = None) -> None:
        """Overwrite the whole table with ``rows``."""
        folder = self._write(_validate_name(name), rows)
        self._record(name, _get_column_types(rows.schema), {part or folder: [folder]})

    def append(self, name: str, rows: DataFrame, part: str | None = None) -> None:
        """Append ``rows``, allowing new columns. Reusing a ``part`` name overwrites that part."""
        columns = self._widened(name, rows)
        folder = self._write(_validate_name(name), rows)
        self._record(name, columns, {**self.parts(name), part or folder: [folder]})

    def drop_part(self, name: str, part: str) -> None:
        """Remove a part from the table's manifest entry."""
        del self._tables[name]["parts"][part]

    def fill_tables(
        self, names: Collection[str], rows: DataFrame, part: str, append: bool
    ) -> None:
        """Overwrite or append to several tables in one write, routing rows by ``TABLE_COLUMN``."""
        data_df = rows.drop(TABLE_COLUMN)
        folder = self._write(SHARED_WRITES, rows, TABLE_COLUMN)
        for name in map(_validate_name, names):
            self._folder.create(table_folder := f"{folder}/{TABLE_COLUMN}={name}")
            columns = (
                self._widened(name, data_df)
                if append
                else _get_column_types(data_df.schema)
            )
            self._record(
                name,
                columns,
                {**(self.parts(name) if append else {}), part: [table_folder]},
            )

    def replace_periods(
        self, name: str, rows: DataFrame, periods: Collection[int]
    ) -> None:
        """Overwrite ``periods`` of a monthly table with ``rows``, leaving the rest unchanged."""
        self.replace_partitions(name, rows, self.folders(name, periods), periods)

    def replace_partitions(
        self,
        name: str,
        rows: DataFrame,
        folders: Collection[str],
        periods: Collection[int],
        *,
        sliced: bool = False,
    ) -> None:
        """Replace ``folders`` of a monthly table with ``rows``, which must fall within ``periods``.

        Set ``sliced`` to skip rebalancing when the rows are already in large per-month partitions.
        """
        columns = self._widened(name, rows)
        # Rebalancing coalesces a small month into one file and splits a large one across tasks.
        rows = rows if sliced else rows.hint("rebalance", PERIOD_COLUMN)
        write_folder = self._write(_validate_name(name), rows, PERIOD_COLUMN)
        period_folders = {
            folder.partition("=")[2]: folder
            for folder in self._folder.names_in(write_folder)
        }
        period_folders.pop("", None)
        if unexpected_periods := period_folders.keys() - set(map(str, periods)):
            raise ValueError(
                f"rows for {name} lie outside the replaced periods: {sorted(unexpected_periods)}"
            )
        replaced_folders = set(folders)
        parts = {
            p: [f for f in paths if f not in replaced_folders]
            for p, paths in self.parts(name).items()
        }
        for period, folder in period_folders.items():
            parts.setdefault(period, []).append(f"{write_folder}/{folder}")
        self._record(
            name,
            columns,
            {p: paths for p, paths in parts.items() if paths},
            monthly=True,
        )

    def commit(self) -> None:
        """Atomically make all writes visible to readers."""
        manifest = json.dumps({"tables": self._tables, "notes": self.notes})
        if not self._folder.publish(_manifest_name(self.base.version + 1), manifest):
            raise ConcurrentWrite(f"another job has written to {self._folder.location}")
        self.version = self.base.version + 1

    def _write(self, parent: str, rows: DataFrame, *partition_by: str) -> str:
        folder = f"{parent}/write={self.version + 1:06d}-{uuid.uuid4().hex[:12]}"
        writer = rows.write.options(**_COMPRESSION_OPTIONS)
        writer.parquet(self._folder / folder, partitionBy=list(partition_by) or None)
        return folder

    def _widened(self, name: str, rows: DataFrame) -> dict[str, DataType]:
        existing_types = _get_column_types(self._schema(name)) if name in self else {}
        incoming_types = _get_column_types(rows.schema)
        if conflicts := [
            c
            for c, dtype in incoming_types.items()
            if existing_types.get(c, dtype) != dtype
        ]:
            raise ValueError(f"columns of {name} would change their type: {conflicts}")
        return {**existing_types, **incoming_types}

    def _record(
        self, name: str, columns: dict, parts: dict, monthly: bool = False
    ) -> None:
        schema = build_schema(columns).jsonValue()
        self._tables[name] = {"schema": schema, "monthly": monthly, "parts": parts}


def corrections_table(table: str) -> str:
    """Return the name of the table whose newer rows override a monthly table's rows by key."""
    return f"{table}_corrections"


def get_write_version(folder_name: str) -> int:
    """Return the earliest version that can reference a write folder."""
    return int(folder_name.removeprefix("write=").partition("-")[0])


def _validate_name(name: str) -> str:
    if not name.replace("_", "").isalnum():
        raise ValueError(
            f"table names consist of letters, digits and underscores: {name!r}"
        )
    return name


def _manifest_name(version: int) -> str:
    return f"_commits/{version:012d}.json"


def _get_column_types(schema: StructType) -> dict[str, DataType]:
    return {field.name: field.dataType for field in schema.toNullable()}
