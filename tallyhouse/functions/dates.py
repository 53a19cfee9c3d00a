"""Helpers for business dates and timezone-naive timestamps, independent of session time zone."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    dayofmonth,
    expr,
    floor,
    hour,
    lit,
    minute,
    quarter,
    sequence,
    unix_date,
    weekday,
    year,
)

SATURDAY = 5


def date_key(date_col: Column) -> Column:
    """Convert a date to a YYYYMMDD integer key."""
    return month_key(date_col) * 100 + dayofmonth(date_col)


def month_key(date_col: Column) -> Column:
    """Convert a date to a YYYYMM integer key."""
    return year(date_col) * 100 + F.month(date_col)


def is_weekend(date_col: Column) -> Column:
    return weekday(date_col) >= SATURDAY


def interval(duration: timedelta) -> Column:
    return expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def microseconds(duration: Column) -> Column:
    """Convert an interval, such as the difference of two timestamps, to microseconds."""
    return (duration.cast("decimal(19,6)") * 1_000_000).cast("bigint")


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains ``timestamp``.

    ``width`` must be a whole number of minutes.
    """
    timestamp = col(timestamp) if isinstance(timestamp, str) else timestamp
    epoch_days = unix_date(timestamp.cast("date")).cast("bigint")
    epoch_minutes = (epoch_days * 24 + hour(timestamp)) * 60 + minute(timestamp)
    return floor(epoch_minutes / (width // timedelta(minutes=1)))


@dataclass(frozen=True)
class Calendar:
    """The inclusive date range in which transactions can be booked."""

    first: date
    last: date

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def days(self) -> Column:
        """Return an array of all dates in the calendar."""
        return sequence(lit(self.first), lit(self.last))

    def day_of(self, date_id: str = "date_id") -> Column:
        """Parse a YYYYMMDD column as a date, returning null if invalid or outside the calendar.

        Equivalent to a lookup in ``table``, but avoids the join and never raises on bad values.
        """
        first, last = self.first, self.last
        month_starts = (
            f"sequence(DATE'{first.year}', DATE'{last.year + 1}', INTERVAL 1 MONTH)"
        )
        month = f"{date_id} div 100 % 100"
        day_of_month = f"{date_id} % 100"
        month_ordinal = f"int(({date_id} div 10000 - {first.year}) * 12 + {month})"
        parsed_date = (
            f"date_add(get({month_starts}, {month_ordinal} - 1), {day_of_month} - 1)"
        )
        conditions = [
            f"{date_id} >= {first:%Y%m%d} AND {date_id} <= {last:%Y%m%d}",
            f"{month} >= 1 AND {month} <= 12",
            f"{day_of_month} >= 1 AND {parsed_date} < get({month_starts}, {month_ordinal})",
        ]
        return expr(f"CASE WHEN {' AND '.join(conditions)} THEN {parsed_date} END")

    def booked(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``date_id`` is in the calendar and add the date as ``full_date``."""
        return df.withColumn("full_date", self.day_of()).filter("full_date IS NOT NULL")

    def table(self, spark: SparkSession) -> DataFrame:
        """Build the date dimension: one row per day, with English month and weekday names."""
        full_date = col("full_date")
        dates = spark.range(len(self), numPartitions=1).select(
            date_add(lit(self.first), col("id").cast("int")).alias("full_date")
        )
        return dates.select(
            date_key(full_date).alias("date_id"),
            full_date,
            year(full_date).alias("year"),
            quarter(full_date).alias("quarter"),
            F.month(full_date).alias("month"),
            date_format(full_date, "MMMM").alias("month_name"),
            date_format(full_date, "EEEE").alias("day_of_week"),
            is_weekend(full_date).alias("is_weekend"),
        )


CALENDAR = Calendar(date(2024, 1, 1), date(2026, 12, 31))
