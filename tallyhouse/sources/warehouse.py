"""Parquet tables with atomic multi-table commits, using the write-audit-publish pattern.

A load stages its rows in new folders that are invisible to readers. It then publishes them by
creating a small numbered manifest that lists the folders of every table. A load that is interrupted
or fails validation before that has no effect. Files are never overwritten or deleted, so readers
get snapshot isolation and earlier versions stay readable::

    <location>/versions/00000007.json
    <location>/<table>/load-<id>/part-*.parquet

Only one writer is expected at a time. A commit is rejected if another writer published first.
"""

import copy
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schema import Table
from tallyhouse.sources import files
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.tables import conform_to_schema, read_paths
from tallyhouse.sources.versions import Version, VersionLog

# Hex-encoded ids make up most of the ledger's size, and Spark's default codec cannot compress them.
COMPRESSION = "zstd"


class ConcurrentWriteError(RuntimeError):
    """Another writer published first, so this commit was validated against a stale snapshot."""


class Warehouse(VersionLog):
    """Versioned tables at ``location``, which defaults to a new path in shared scratch storage."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        super().__init__(spark, location or new_scratch_path(spark, "warehouse"))
        self._attached: Version | None = None

    def backlog(self, table: Table, source: Table) -> list[str] | None:
        """Return the folders appended to ``source`` since ``table`` was computed from it.

        Return ``None`` if ``table`` was not computed from it, or if source folders were removed.
        """
        current = self.current()
        processed = current.inputs.get(table.name, {}).get(source.name)
        return (
            None
            if processed is None
            else _get_appended_folders(processed, current.folders.get(source.name, []))
        )

    def is_filled(self, table: Table) -> bool:
        """Return whether the table has been written to since it was created."""
        return bool(self.current().folders.get(table.name))

    def read(self, table: Table, version: Version | None = None) -> DataFrame:
        """Read the table at ``version`` (default: current). A missing table reads as empty."""
        return self.read_folders(
            table, (version or self.current()).folders.get(table.name, [])
        )

    def written_by(self, version: Version, table: Table) -> DataFrame:
        """Return the rows that a single commit wrote to the table."""
        return self.read_folders(table, version.written.get(table.name, []))

    def written_under(self, label: str, table: Table) -> list[str]:
        """Return the table's folders written by commits with the given label."""
        written = (
            version.written.get(table.name, []) for version in self.labelled(label)
        )
        return [folder for folders in written for folder in folders]

    def read_folders(self, table: Table, folders: Sequence[str]) -> DataFrame:
        """Read folders as listed in a manifest: warehouse-relative paths or full URIs."""
        return read_paths(self.spark, self.paths(folders), table)

    def begin(self, label: str) -> "Commit":
        return Commit(self, label)

    def attach(self) -> None:
        """Register the tables and views as temporary views in this Spark session.

        The views are refreshed on every commit made through this object. Attach again to pick up
        another writer's commits, as you would refresh any Parquet table.
        """
        self._show_current(unchanged_too=True)

    def record(self, version: Version) -> None:
        """Make ``version`` current by writing its manifest, which publishes the commit."""
        try:
            super().record(version)
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.location} changed during '{version.label}'"
            ) from error
        if self._attached is not None:
            self._show_current(unchanged_too=False)

    def _show_current(self, unchanged_too: bool) -> None:
        attached = self._attached or Version()
        current = self.current()
        for name in {*attached.folders, *attached.views} - {
            *current.folders,
            *current.views,
        }:
            self.spark.catalog.dropTempView(name)
        for table in current.tables:
            folders = current.folders[table.name]
            is_unchanged = (
                table in attached.tables and attached.folders[table.name] == folders
            )
            if unchanged_too or not is_unchanged:
                self.read(table, current).createOrReplaceTempView(table.name)
        for name, view in current.views.items():
            if unchanged_too or view != attached.views.get(name):
                self.spark.sql(
                    f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {view['sql']}"
                )
        self._attached = current


def _get_appended_folders(previous: list[str], current: list[str]) -> list[str] | None:
    return current[len(previous) :] if current[: len(previous)] == previous else None


class Commit:
    """An atomic set of changes. As a context manager, it publishes unless an exception is raised.

    Different tables may be written from different threads.
    """

    def __init__(self, warehouse: Warehouse, label: str):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        base = copy.deepcopy(warehouse.current())
        self.version = replace(
            base, number=base.number + 1, label=label, written={}, notes={}
        )

    def __enter__(self) -> "Commit":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_value is None:
            self.publish()

    def read(self, table: Table) -> DataFrame:
        """Read the table, including this commit's staged changes."""
        return self.warehouse.read(table, self.version)

    def create(self, table: Table) -> None:
        """Create an empty table, replacing any existing one."""
        self.version.folders[table.name] = []
        self.version.written[table.name] = []
        self.version.inputs.pop(table.name, None)
        self.version.columns[table.name] = {
            column.name: column.type for column in table.fields
        }

    def ensure(self, table: Table) -> None:
        """Create the table if it does not exist."""
        if table.name not in self.version.folders:
            self.create(table)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows, creating the table if needed, and return them as written."""
        return self._write(table, df, partition_by=())

    def replace(
        self, table: Table, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from the table itself.

        A table partitioned with ``partition_by`` cannot be appended to.
        """
        self.create(table)
        return self._write(table, df, partition_by)

    def record_inputs(
        self, table: Table, sources: Sequence[Table], as_of: Version | None = None
    ) -> None:
        """Record that ``table`` is up to date with ``sources`` at this commit, or at ``as_of``."""
        folders = (as_of or self.version).folders
        source_folders = {
            source.name: list(folders.get(source.name, [])) for source in sources
        }
        self.version.inputs[table.name] = source_folders

    def rewrite(self, table: Table, folders: Sequence[str], df: DataFrame) -> None:
        """Replace the given folders with ``df``, listing it before the remaining folders."""
        retained = [
            folder
            for folder in self.version.folders[table.name]
            if folder not in folders
        ]
        self.replace(table, df)
        self.version.folders[table.name] += retained

    def link(self, table: Table, path: str) -> DataFrame:
        """Add existing Parquet files without copying them. They must not be modified afterwards."""
        return self._add(table, files.qualify_path(self.spark, path))

    def define_view(self, name: str, sql: str, reads: Sequence[str]) -> None:
        """Create or replace a view over the tables and views named in ``reads``."""
        self.version.views[name] = {"sql": sql, "reads": list(reads)}

    def drop(self, name: str) -> None:
        """Drop a table or view if it exists, cascading to dependent views."""
        version = self.version
        for entries in (
            version.folders,
            version.written,
            version.columns,
            version.inputs,
        ):
            entries.pop(name, None)
        version.views.pop(name, None)
        for view in [
            view for view, spec in version.views.items() if name in spec["reads"]
        ]:
            self.drop(view)

    def start_afresh(self) -> None:
        """Drop all tables and views, and reset load and stream progress so they can run again."""
        for name in [*self.version.folders, *self.version.views]:
            self.drop(name)
        self.version = replace(self.version, deployment=self.version.number)

    def publish(self) -> Version:
        self.warehouse.record(self.version)
        return self.version

    def _write(
        self, table: Table, df: DataFrame, partition_by: Sequence[str]
    ) -> DataFrame:
        folder = f"{table.name}/{files.unique_name('load')}"
        path = f"{self.warehouse.location}/{folder}"
        conform_to_schema(df, table).write.parquet(
            path, partitionBy=list(partition_by) or None, compression=COMPRESSION
        )
        return self._add(table, folder)

    def _add(self, table: Table, folder: str) -> DataFrame:
        self.ensure(table)
        self.version.folders[table.name].append(folder)
        self.version.written.setdefault(table.name, []).append(folder)
        return self.warehouse.read_folders(table, [folder])


def store_snapshot(
    df: DataFrame,
    table: Table,
    location: str | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the table's snapshot with ``df`` and return the stored rows.

    Later changes to the inputs do not affect it. If the write fails, the previous snapshot is kept.
    """
    with Warehouse(df.sparkSession, location).begin(f"store {table.name}") as commit:
        return commit.replace(table, df, partition_by)
