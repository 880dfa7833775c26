"""A set of Parquet tables in one folder, with atomic multi-table commits.

Every write goes to a new folder, and a small JSON manifest then lists the folders that make up
each table::

    <location>/_versions/0000000007.json
    <location>/visit/write=v7-1f0c9a2e/part-....parquet
    <location>/fact/write=v3-77d0b1c4/streaming_year=2024/part-....parquet

A job that fails before writing the manifest has no visible effect, a table can be rebuilt from
itself, and readers keep a consistent snapshot during writes. This module never overwrites or
deletes files; `Warehouse.unused_folders` lists what a retention job may remove. Only one writer
is supported at a time.

Row-level deletes are merge-on-read: deleted rows are appended to a retraction table, which reads
exclude with an anti join.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from hashlib import sha256
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.concurrency import submit
from martwright.operators.joins import join_on
from martwright.schema import Table
from martwright.sources.files import Folder
from martwright.sources.literals import create_literal_df
from martwright.sources.scratch import create_scratch_folder

CONCURRENT_WRITES = 16
RETRACTED_COLUMN = "_retracted"


class UnfinishedLoad(RuntimeError):
    """Raised when a job finds its tables only partially loaded."""


@dataclass(frozen=True)
class _TableMetadata:
    """The manifest entry for one table."""

    schema: dict[str, Any]
    partition_by: str | None
    folders: list[str] = field(default_factory=list)
    highest_key: int | None = None

    def folders_of(self, partitions: Collection[object] | None) -> list[str]:
        if partitions is None:
            return self.folders
        partition_values = set(map(str, partitions))
        return [
            folder
            for folder in self.folders
            if folder.rpartition("=")[2] in partition_values
        ]


class _PendingWrite(NamedTuple):
    """An in-flight write: the partitions it overwrites and the folders it will add."""

    partitions: Collection[object] | None
    highest_key: int | None
    folders: Future[list[str]]


class Warehouse:
    """A snapshot of the tables at `location`, as of this instance's last refresh or commit.

    `notes` holds small metadata values, such as job progress, that are committed with the data.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self._versions = Folder(spark, f"{self.location}/_versions")
        self.version = 0
        self.notes: dict[str, Any] = {}
        self._tables: dict[str, _TableMetadata] = {}
        self.refresh()

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch space."""
        return cls(spark, create_scratch_folder(spark))

    def refresh(self) -> None:
        """Load the latest version to pick up commits from other writers, such as a stream."""
        latest = self.version
        if latest == 0:
            manifests = (
                name for name in self._versions.names() if name.endswith(".json")
            )
            latest = max(
                (int(name.removesuffix(".json")) for name in manifests), default=0
            )
        while self._versions.has(_version_file_name(latest + 1)):
            latest += 1
        if latest > self.version:
            manifest = json.loads(self._versions.read_text(_version_file_name(latest)))
            self.version, self.notes = manifest["version"], manifest["notes"]
            self._tables = {
                name: _TableMetadata(**entry)
                for name, entry in manifest["tables"].items()
            }

    @property
    def table_names(self) -> list[str]:
        return sorted(
            name for name in self._tables if not name.endswith(RETRACTED_COLUMN)
        )

    def read(
        self, table: Table | str, partitions: Collection[object] | None = None
    ) -> DataFrame:
        """Read a table. If `partitions` is given, all others are pruned before file listing."""
        return self._read(self._tables, _get_table_name(table), partitions)

    def highest_key(self, table: Table) -> int:
        """Return the maximum primary key, or 0. Scans only if the last write did not record it."""
        metadata = self._tables.get(table.name)
        if metadata is None or not metadata.folders:
            return 0
        if metadata.highest_key is not None:
            return metadata.highest_key
        return self.read(table).agg(F.max(table.key_column)).first()[0] or 0

    def create(self, *tables: Table) -> None:
        """Create missing tables and validate the schema and partitioning of existing ones."""
        with self.change() as change:
            change.create(*tables)

    def drop(self, *names: str) -> None:
        """Drop the tables atomically, ignoring any that do not exist."""
        with self.change() as change:
            change.drop(*names)

    def save(self, results: Mapping[str, DataFrame], **notes: Any) -> None:
        """Save each DataFrame as a table named after its key, replacing any existing table."""
        with self.change() as change:
            for name, df in results.items():
                change.save(name, df)
            change.notes.update(notes)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction whose writes run concurrently and commit together on success."""
        with ThreadPoolExecutor(CONCURRENT_WRITES) as pool:
            change = Transaction(self, dict(self._tables), pool)
            yield change
            self._publish(change._finish_all(), change.notes)

    def compact(self, *names: str) -> None:
        """Rewrite tables into fewer files without retracted rows. Query results are unchanged."""
        with self.change() as change:
            for name in names:
                df, metadata = self.read(name), self._tables[name]
                table = Table.from_schema(name, df.schema, metadata.partition_by)
                change.replace(
                    table,
                    rebalance_by_partition(table, df),
                    highest_key=metadata.highest_key,
                )

    def unused_folders(self) -> list[str]:
        """List unreferenced folders left by overwrites, dropped tables or uncommitted writes."""
        unused = []
        for name in Folder(self.spark, self.location).names():
            if not name.startswith("_"):
                active_folders = (
                    self._tables[name].folders if name in self._tables else []
                )
                in_use = {folder.partition("/")[0] for folder in active_folders}
                table_folder = Folder(self.spark, f"{self.location}/{name}")
                writes = {
                    write
                    for write in table_folder.names()
                    if write.startswith("write=")
                }
                unused += [
                    f"{table_folder.location}/{write}"
                    for write in sorted(writes - in_use)
                ]
        return unused

    def _read(
        self,
        tables: Mapping[str, _TableMetadata],
        name: str,
        partitions: Collection[object] | None,
        narrow: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        if name not in tables:
            raise LookupError(f"There is no table {name!r} in {self.location}.")
        df = narrow(self._scan(tables, name, partitions))
        retraction_table = name + RETRACTED_COLUMN
        if retraction_table not in tables or not tables[retraction_table].folders_of(
            partitions
        ):
            return df
        retracted_df = narrow(self._scan(tables, retraction_table, partitions))
        return join_on(df, retracted_df, df.columns, "left_anti", null_safe=True)

    def _scan(
        self,
        tables: Mapping[str, _TableMetadata],
        name: str,
        partitions: Collection[object] | None,
    ) -> DataFrame:
        schema = StructType.fromJson(tables[name].schema)
        base_path = f"{self.location}/{name}"
        paths = [
            f"{base_path}/{folder}" for folder in tables[name].folders_of(partitions)
        ]
        if not paths:
            return create_literal_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*paths).selectExpr(
            *(f"`{column}`" for column in schema.names)
        )

    def _publish(
        self, tables: dict[str, _TableMetadata], notes: dict[str, Any]
    ) -> None:
        if (tables, notes) == (self._tables, self.notes):
            return
        version = self.version + 1
        entries = {name: asdict(metadata) for name, metadata in tables.items()}
        manifest = json.dumps({"version": version, "notes": notes, "tables": entries})
        try:
            self._versions.create_text(_version_file_name(version), manifest)
        except FileExistsError as error:
            raise RuntimeError(
                f"Another job has changed {self.location} meanwhile."
            ) from error
        self.version, self.notes, self._tables = version, notes, tables


class Transaction:
    """A set of writes and notes that are committed atomically. Created by `Warehouse.change`."""

    def __init__(
        self,
        warehouse: Warehouse,
        tables: dict[str, _TableMetadata],
        pool: ThreadPoolExecutor,
    ) -> None:
        self.warehouse = warehouse
        self.notes = dict(warehouse.notes)
        self._tables = tables
        self._pool = pool
        self._running: dict[str, list[_PendingWrite]] = {}

    def create(self, *tables: Table) -> None:
        """Create missing tables and validate the schema and partitioning of existing ones."""
        for table in tables:
            expected = _TableMetadata(table.schema.jsonValue(), table.partition_by)
            actual = self._tables.setdefault(table.name, expected)
            if (actual.schema, actual.partition_by) != (
                expected.schema,
                expected.partition_by,
            ):
                raise ValueError(f"The stored table {table.name!r} has other columns.")

    def drop(self, *names: str) -> None:
        """Drop the tables if they exist."""
        for name in (*names, *(name + RETRACTED_COLUMN for name in names)):
            self._finish(name)
            self._tables.pop(name, None)

    def append(
        self, table: Table, df: DataFrame, highest_key: int | None = None
    ) -> None:
        """Append `df` to the table, keeping only the table's columns."""
        self.replace(table, df, partitions=(), highest_key=highest_key)

    def retract(self, table: Table, df: DataFrame) -> None:
        """Mark rows as deleted without a rewrite. Identical rows must not be appended later."""
        self.append(replace(table, name=table.name + RETRACTED_COLUMN), df)

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[object] | None = None,
        highest_key: int | None = None,
    ) -> None:
        """Truncate the table, or only `partitions`, and write the table's columns from `df`.

        Pass the table's resulting `highest_key`, if known, to avoid a scan on the next lookup.
        """
        missing = set(table.columns) - set(df.columns)
        if missing:
            raise ValueError(
                f"The rows for {table.name!r} lack the columns {sorted(missing)}."
            )
        self.create(table)
        if (retraction_table := table.name + RETRACTED_COLUMN) in self._tables:
            empty_write = self._pool.submit(list)
            self._running.setdefault(retraction_table, []).append(
                _PendingWrite(partitions, None, empty_write)
            )
        future = submit(
            self._pool, self.warehouse.spark, lambda: self._write(table, df)
        )
        self._running.setdefault(table.name, []).append(
            _PendingWrite(partitions, highest_key, future)
        )

    def save(self, name: str, df: DataFrame) -> None:
        """Save `df` with all its columns, replacing any existing table of that name."""
        self.drop(name)
        self.replace(Table.from_schema(name, df.schema), df)

    def read(
        self,
        table: Table | str,
        partitions: Collection[object] | None = None,
        narrow: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the table, including this transaction's writes. Blocks until they finish.

        `narrow` is a filter applied directly to each scan, before the retraction anti join.
        """
        name = _get_table_name(table)
        self._finish(name)
        self._finish(name + RETRACTED_COLUMN)
        return self.warehouse._read(self._tables, name, partitions, narrow)

    def revision(self, *tables: Table) -> str:
        """Return a hash that changes with any write to the tables. Awaits their pending writes."""
        names = [
            table.name + suffix for table in tables for suffix in ("", RETRACTED_COLUMN)
        ]
        for name in names:
            self._finish(name)
        folders = {
            name: self._tables[name].folders for name in names if name in self._tables
        }
        return sha256(json.dumps(folders).encode()).hexdigest()

    def _finish(self, name: str) -> None:
        for partitions, highest_key, future in self._running.pop(name, []):
            metadata = self._tables[name]
            overwritten = set(metadata.folders_of(partitions))
            retained = [
                folder for folder in metadata.folders if folder not in overwritten
            ]
            folders = retained + future.result()
            self._tables[name] = replace(
                metadata, folders=folders, highest_key=highest_key
            )

    def _finish_all(self) -> dict[str, _TableMetadata]:
        for name in list(self._running):
            self._finish(name)
        return self._tables

    def _write(self, table: Table, df: DataFrame) -> list[str]:
        write_folder = f"write=v{self.warehouse.version + 1}-{uuid4().hex[:8]}"
        location = f"{self.warehouse.location}/{table.name}/{write_folder}"
        writer = df.to(table.schema).write
        if table.partition_by is None:
            writer.parquet(location)
            return [write_folder]
        writer.partitionBy(table.partition_by).parquet(location)
        names = Folder(self.warehouse.spark, location).names()
        return [
            f"{write_folder}/{name}"
            for name in names
            if name.startswith(f"{table.partition_by}=")
        ]


def rebalance_by_partition(table: Table, df: DataFrame) -> DataFrame:
    """Rebalance by partition to avoid small files. Spark splits large partitions across tasks."""
    partition_cols = [table.partition_by] if table.partition_by else []
    rebalanced_df = df.select(*table.columns).hint("rebalance", *partition_cols)
    return (
        rebalanced_df.sortWithinPartitions(*partition_cols, table.sort_by)
        if table.sort_by
        else rebalanced_df
    )


def _version_file_name(version: int) -> str:
    return f"{version:010d}.json"


def _get_table_name(table: Table | str) -> str:
    return table if isinstance(table, str) else table.name
