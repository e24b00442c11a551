"""Date helpers for SAS date values, ISO strings and calendar attributes."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# SAS stores dates as the number of days since this epoch.
SAS_EPOCH = date(1960, 1, 1)

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def to_sas_days(day: date) -> int:
    """Convert a date to the number of days since the SAS epoch."""
    return (day - SAS_EPOCH).days


def sas_date(days: Column) -> Column:
    """Convert a SAS date value to a date, truncating toward zero.

    Returns null for null, NaN, infinity and values outside the years 1 to 9999.
    """
    in_range = in_approx_sas_date_range(days, date.min, date.max)
    return F.when(in_range, F.date_add(F.lit(SAS_EPOCH), days.cast("int")))


def in_approx_sas_date_range(days: Column, start_date: date, end_date: date) -> Column:
    """Match SAS date values that truncate to a date from `start_date` to `end_date`, inclusive.

    Values less than a day outside the range may also match. Unlike a filter on the converted
    date, this supports predicate pushdown.
    """
    return (days > to_sas_days(start_date) - 1) & (days < to_sas_days(end_date) + 1)


def is_one_of_dates(col_name: str, days: Iterable[date]) -> Column:
    """Check whether the column's date is in `days`. Unlike `isin`, this is correct for any year."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in days)
    return F.expr(f"`{col_name}` IN ({literals})" if literals else "false")


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in strict yyyy-mm-dd format, returning null for anything else."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return F.year(date_col) * 12 + F.month(date_col)


def iso_year(date_col: Column | str) -> Column:
    """Return the ISO week-numbering year, e.g. 2015 for 2016-01-01."""
    return F.extract(F.lit("YEAROFWEEK"), date_col)


def calendar_parts(date_col: Column | str) -> dict[str, Column]:
    """Return the time dimension attributes. Weeks are ISO weeks; Sunday is day 1 of 7."""
    return {
        "year": F.year(date_col),
        "month": F.month(date_col),
        "day": F.dayofmonth(date_col),
        "weekofyear": F.weekofyear(date_col),
        "quarter": F.quarter(date_col),
        "dayofweek": F.dayofweek(date_col),
    }
