"""Calendar arithmetic."""

from calendar import monthrange
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_REFERENCE_MONDAY = date(2001, 1, 1)


def month_start(date_col: Column | str) -> Column:
    """Truncate to the first day of the month, a cheaper grouping key than a formatted string."""
    return F.trunc(date_col, "month")


def year_month(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(date_col, "yyyy-MM")


def month_diff(later: Column | str, earlier: Column | str) -> Column:
    """Count the month boundaries between two dates."""
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def month_sequence(start: Column | str, end: Column | str) -> Column:
    """Return an array of month start dates from ``start`` to ``end``, inclusive."""
    offsets = F.sequence(F.lit(0), month_diff(end, start))
    return F.transform(offsets, lambda offset: F.add_months(start, offset))


def subtract_years(day: date, years: int) -> date:
    """Subtract calendar years from a date, clamping 29 February to the 28th in non-leap years."""
    if day.year <= years:
        return date.min
    year = day.year - years
    return date(year, day.month, min(day.day, monthrange(year, day.month)[1]))


def is_in_dates(column: str, dates: Iterable[date]) -> Column:
    """Build an IN predicate on ``dates`` that can be pushed down to the Parquet scan."""
    date_literals = ", ".join(f"DATE'{day.isoformat()}'" for day in sorted(set(dates)))
    return F.expr(f"`{column}` IN ({date_literals})") if date_literals else F.lit(False)


def is_weekend(date_col: Column | str) -> Column:
    """Check whether the date is a Saturday or Sunday."""
    return F.weekday(date_col) >= 5


def weekdays_between(earlier: Column | str, later: Column | str) -> Column:
    """Count the weekdays (Monday to Friday) strictly between two distinct dates."""
    return _count_weekdays_before(later) - _count_weekdays_before(
        F.date_add(earlier, 1)
    )


def _count_weekdays_before(date_col: Column | str) -> Column:
    full_weeks = F.floor(F.datediff(date_col, F.lit(_REFERENCE_MONDAY)) / 7)
    return full_weeks * 5 + F.least(F.weekday(date_col), F.lit(5))
