"""Dates written as month/day/year text, their parts, names and week buckets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.text import strip

# English month and weekday labels, in calendar order; weeks start on Monday.
MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
               "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
WEEKDAY_SHORT = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Month/day/year with one or two digits for month and day and four for the year.
MDY_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
MDY_FORMAT = "M/d/yyyy"


def parse_dates(c: Column | str, shape: str = MDY_SHAPE, fmt: str = MDY_FORMAT) -> Column:
    """Parse date text after stripping edge white space.

    Text of another shape, impossible dates such as 2/30/1997 and NULL give
    NULL instead of an error, so the row survives with a missing date.
    """
    s = strip(c)
    return F.when(s.rlike(shape), F.try_to_date(s, fmt))


def utc_day(time: Column | str) -> Column:
    """The UTC day of a time, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int"))


def date_parts(d: Column) -> dict[str, Column]:
    """Calendar year, month and quarter of a date."""
    return {"year": F.year(d), "month": F.month(d), "quarter": F.quarter(d)}


def date_names(d: Column) -> dict[str, Column]:
    """English month name and short and long weekday names of a date; NULL stays NULL."""
    return {
        "month_name": F.date_format(d, "MMM"),
        "weekday_short": F.date_format(d, "EEE"),
        "weekday_name": F.date_format(d, "EEEE"),
    }


def date_buckets(d: Column) -> dict[str, Column]:
    """The Monday on or before the date, which may fall in the previous year."""
    return {"week_start": F.trunc(d, "week")}


def with_date_columns(df: DataFrame, date_col: str) -> DataFrame:
    """Add year, month, quarter, names and week start derived from ``date_col``."""
    d = F.col(date_col)
    return df.withColumns({**date_parts(d), **date_names(d), **date_buckets(d)})


def ordinal_place(label: Column | str, order: list[str]) -> Column:
    """The label's place in a given order, from 1; NULL for a label that is not listed."""
    place = F.array_position(F.array(*map(F.lit, order)), F.col(label) if isinstance(label, str) else label)
    return F.nullif(place, F.lit(0)).cast("int")
