"""Date expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.columns import as_column
from starmart.schema import PLACEHOLDER_DAYS

SECONDS_PER_DAY = 86_400

# Partition value for rows with a null date.
NO_PERIOD = 0


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def nullify_placeholder_date(day: Column | str) -> Column:
    """Replace placeholder dates with null."""
    day = as_column(day)
    return F.when(~day.isin(*map(date.fromisoformat, PLACEHOLDER_DAYS)), day)


def month_number(day: Column | str) -> Column:
    """Return a month index that is continuous across years, for computing month differences."""
    return F.year(day) * 12 + F.month(day) - 1


def period_of(day: Column | str) -> Column:
    """Return a date's partition value: its year and quarter as one integer, such as 20243."""
    return F.coalesce(F.year(day) * 10 + F.quarter(day), F.lit(NO_PERIOD))


def periods_between(start_date: date, end_date: date) -> list[int]:
    """Return the quarterly partitions that overlap an inclusive date range."""
    first, last = (
        day.year * 4 + (day.month - 1) // 3 for day in (start_date, end_date)
    )
    return [quarter // 4 * 10 + quarter % 4 + 1 for quarter in range(first, last + 1)]
