"""Streaming appends and upserts that avoid rewriting the whole table on every batch."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhouse.schema import Table
from tallyhouse.sources.warehouse import Commit, Warehouse

APPENDS_BEFORE_COMPACTION = 500
UPDATES_BEFORE_COMPACTION = 32
IS_CURRENT = "_age = 1 AND NOT is_deleted"


def append_batch(commit: Commit, table: Table, rows: DataFrame) -> DataFrame:
    """Append rows and return them, first compacting the table if it has too many small parts."""
    if _part_count(commit, table) >= APPENDS_BEFORE_COMPACTION:
        commit.replace(table, commit.read(table))
    return commit.append(table, rows)


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table stored as a changelog and resolved to the latest row per key on read.

    The log is compacted to one row per key once it has ``max_parts`` parts, which bounds the number
    of rows per key. A warehouse view exposes the current rows under the table's name.
    """

    table: Table
    keys: tuple[str, ...]
    max_parts: int = UPDATES_BEFORE_COMPACTION

    @property
    def log(self) -> Table:
        return self.table.extended(
            f"{self.table.name}_log", is_deleted="boolean", part_no="int"
        )

    def read(
        self,
        source: Warehouse | Commit,
        among: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the current rows. ``among`` filters the log to relevant keys before the shuffle."""
        log = source.read(self.log)
        ranked = (among(log) if among else log).selectExpr("*", self._age())
        return ranked.filter(IS_CURRENT).select(self.table.columns)

    def update(self, commit: Commit, changes: DataFrame) -> DataFrame:
        """Upsert changes, at most one per key, and return them. ``is_deleted`` is optional."""
        num_parts = _part_count(commit, self.log)
        if num_parts == 0:
            ranked_sql = f"SELECT *, {self._age()} FROM {self.log.name}"
            sql = f"SELECT {', '.join(self.table.columns)} FROM ({ranked_sql}) WHERE {IS_CURRENT}"
            commit.define_view(self.table.name, sql, reads=[self.log.name])
        elif num_parts >= self.max_parts:
            commit.replace(self.log, _with_part_number(self.read(commit), 0))
            num_parts = 1
        return commit.append(self.log, _with_part_number(changes, num_parts))

    def _age(self) -> str:
        return f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY part_no DESC) _age"


def _part_count(commit: Commit, table: Table) -> int:
    return len(commit.version.folders.get(table.name, []))


def _with_part_number(rows: DataFrame, part_no: int) -> DataFrame:
    if "is_deleted" not in rows.columns:
        rows = rows.withColumn("is_deleted", lit(False))
    return rows.withColumn("part_no", lit(part_no))
