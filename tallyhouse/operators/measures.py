"""Window functions that ``OrderedGroups.scan`` can compute across the splits of a group."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    when,
)


@dataclass(frozen=True)
class WindowFrames:
    """Window specs for rows partitioned by ``keys`` and sorted by ``order``."""

    keys: Sequence[Column | str]
    order: Sequence[Column]

    @property
    def everything(self) -> WindowSpec:
        return Window.partitionBy(*self.keys)

    @property
    def ties(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, *self.order)

    @property
    def ordered(self) -> WindowSpec:
        return self.everything.orderBy(*self.order)

    @property
    def before_row(self) -> WindowSpec:
        return self.ordered.rowsBetween(Window.unboundedPreceding, -1)

    @property
    def through_row(self) -> WindowSpec:
        return self.ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @property
    def through_ties(self) -> WindowSpec:
        return self.ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow)


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed so that it can be computed per split and then merged.

    ``within`` computes the value within one split. ``summary`` aggregates a split, given each row's
    sort key. ``carry`` computes the carry-over from the other splits' summaries, and ``merge``
    combines it with the within-split value.
    """

    within: Callable[[WindowFrames], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowFrames], Column]
    merge: Callable[[Column, Column], Column]


def _add(own: Column, carried: Column) -> Column:
    return own + coalesce(carried, lit(0))


def _sum_before(value: Column, frames: WindowFrames) -> Column:
    return F.sum(value).over(frames.through_ties) - F.sum(value).over(frames.ties)


def _sum_of_preceding_splits(total: Column, pieces: WindowFrames) -> Column:
    return F.sum(total).over(pieces.before_row)


def row_number() -> WindowMeasure:
    """Return the 1-based row number within the group, as a bigint."""
    return WindowMeasure(
        lambda frames: F.row_number().over(frames.ordered).cast("bigint"),
        lambda sort_key: count("*"),
        _sum_of_preceding_splits,
        _add,
    )


def running_sum(value: Column | str) -> WindowMeasure:
    """Sum a non-null value up to and including the current row."""
    return WindowMeasure(
        lambda frames: F.sum(value).over(frames.through_row),
        lambda sort_key: F.sum(value),
        _sum_of_preceding_splits,
        _add,
    )


def sum_through_ties(value: Column | str) -> WindowMeasure:
    """Sum a non-null value up to the current row, including all rows with the same sort key."""
    return WindowMeasure(
        lambda frames: F.sum(value).over(frames.through_ties),
        lambda sort_key: F.sum(value),
        lambda total, pieces: F.sum(total).over(pieces.through_ties) - total,
        _add,
    )


def sum_before_ties(value: Column | str) -> WindowMeasure:
    """Sum a non-null value over rows with a strictly smaller sort key, or return 0 if none."""
    return WindowMeasure(
        lambda frames: _sum_before(value, frames),
        lambda sort_key: F.sum(value),
        _sum_before,
        _add,
    )


def group_sum(value: Column | str) -> WindowMeasure:
    """Sum a non-null value over the whole group."""
    return WindowMeasure(
        lambda frames: F.sum(value).over(frames.everything),
        lambda sort_key: F.sum(value),
        lambda total, pieces: F.sum(total).over(pieces.everything) - total,
        _add,
    )


def lag_value(value: Column | str) -> WindowMeasure:
    """Return the previous row's value, or null in the first row. Wrap nullable values in a struct."""
    return WindowMeasure(
        lambda frames: lag(value).over(frames.ordered),
        lambda sort_key: max_by(value, sort_key),
        lambda last_value, pieces: lag(last_value).over(pieces.ordered),
        coalesce,
    )


def lead_value(value: Column | str) -> WindowMeasure:
    """Return the next row's value, or null in the last row. Wrap nullable values in a struct."""
    return WindowMeasure(
        lambda frames: lead(value).over(frames.ordered),
        lambda sort_key: min_by(value, sort_key),
        lambda first_value, pieces: lead(first_value).over(pieces.ordered),
        coalesce,
    )


def latest(value: Column | str) -> WindowMeasure:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return WindowMeasure(
        lambda frames: last(value, ignorenulls=True).over(frames.through_row),
        lambda sort_key: max_by(value, when(isnotnull(value), sort_key)),
        lambda last_value, pieces: last(last_value, ignorenulls=True).over(
            pieces.before_row
        ),
        coalesce,
    )
