"""Fiscal and calendar date expressions. Timestamps are timezone-naive, so the session time zone has no effect."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, array, datediff, lit, trunc, when


def year_start(year: int | None, *, later: int = 0) -> Column:
    """Return midnight on 1 January of ``year + later``, or null if ``year`` is None."""
    if year is None:
        return lit(None).cast("timestamp_ntz")
    return lit(f"{year + later:04d}-01-01").cast("timestamp_ntz")


def in_year(timestamp: Column, year: int | None) -> Column:
    """Check whether a timestamp falls in a calendar year, using a range filter to allow predicate pushdown."""
    return (timestamp >= year_start(year)) & (timestamp < year_start(year, later=1))


def fiscal_year(start: Column, due: Column) -> Column:
    """Return the year of the earlier of an instalment's start and due dates, or null if the due date is null."""
    return F.year(when(start < due, start).otherwise(due))


def in_fiscal_year(start: Column, due: Column, year: int | None) -> Column:
    """Express ``fiscal_year(start, due) == year`` as range filters to allow predicate pushdown."""
    return in_fiscal_years(start, due, year, year)


def in_fiscal_years(
    start: Column, due: Column, first_year: int | None, last_year: int | None
) -> Column:
    """Like ``in_fiscal_year``, but for an inclusive range of years."""
    range_start = year_start(first_year)
    range_end = year_start(last_year, later=1)
    meets_lower_bound = (due >= range_start) & (start.isNull() | (start >= range_start))
    return meets_lower_bound & ((due < range_end) | (start < range_end))


def month_start(timestamp: Column) -> Column:
    """Return the first day of a timestamp's month."""
    return trunc(timestamp.cast("date"), "month")


def month_starts(year: int) -> Column:
    """Return an array with the first day of each month in ``year``."""
    january = year_start(year).cast("date")
    return array(*(add_months(january, offset) for offset in range(12)))


def day_count(first_day: Column, last_day: Column) -> Column:
    """Return the number of days between two dates, including both endpoints."""
    return datediff(last_day, first_day) + 1
