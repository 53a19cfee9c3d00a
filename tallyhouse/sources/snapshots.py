"""Materialized reports stored in a warehouse, with tracking of the inputs each has processed."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.dates import CALENDAR
from tallyhouse.schema import DATES, LEDGER, Table
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.warehouse import Commit, Warehouse


@dataclass(frozen=True)
class MaterializedReport:
    """A snapshot ``table`` built by ``compute`` from the ledger and ``dimensions``, in that order."""

    table: Table
    dimensions: tuple[Table, ...]
    compute: Callable[..., DataFrame]

    @property
    def sources(self) -> tuple[Table, ...]:
        return (LEDGER, *self.dimensions)

    def store(self, commit: Commit, df: DataFrame | None = None) -> DataFrame:
        """Store the report, computing it from the commit's tables unless ``df`` is provided."""
        if df is None:
            df = self.compute(*map(commit.read, self.sources))
        stored = commit.replace(self.table, df)
        commit.record_inputs(self.table, self.sources)
        return stored

    def publish(
        self, spark: SparkSession, data_dir: str, location: str | None
    ) -> DataFrame:
        """Store the report at ``location``, falling back to ``data_dir`` for missing sources."""
        warehouse = Warehouse(spark, location)
        warehouse_sources = [
            source for source in self.sources if warehouse.is_filled(source)
        ]
        with warehouse.begin(f"store {self.table.name}") as commit:

            def read_source(source: Table) -> DataFrame:
                if source in warehouse_sources:
                    return commit.read(source)
                if source == DATES:
                    return CALENDAR.table(spark)
                return read_table(spark, data_dir, source)

            stored = commit.replace(
                self.table, self.compute(*map(read_source, self.sources))
            )
            commit.record_inputs(self.table, warehouse_sources)
        return stored

    def backlog(self, warehouse: Warehouse) -> list[str] | None:
        """Return the ledger folders appended since the snapshot was stored.

        Return ``None`` if a full refresh is required: there is no snapshot, it was built from
        other tables, a dimension has changed, or the ledger was rewritten.
        """
        if all(
            warehouse.backlog(self.table, dimension) == []
            for dimension in self.dimensions
        ):
            return warehouse.backlog(self.table, LEDGER)
        return None

    def is_current(self, warehouse: Warehouse) -> bool:
        return self.backlog(warehouse) == []
