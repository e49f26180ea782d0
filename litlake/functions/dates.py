"""Date rules of the feeds, as null-safe Spark expressions (bad input gives NULL, never an error)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, accepted only when `month_names=True`.
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_YEAR = r"^[0-9]{4}$"
_DATESTAMP = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})Z?)?$"


def _month_number(month: Column) -> Column:
    lowered = F.lower(F.substring(F.trim(month), 1, 3))
    number = None
    for i, name in enumerate(MONTH_ABBREVIATIONS, start=1):
        cond = lowered == F.lit(name)
        number = F.when(cond, F.lit(str(i))) if number is None else number.when(cond, F.lit(str(i)))
    return number.otherwise(month)


def date_from_parts(year: Column, month: Column, day: Column, month_names: bool = False) -> Column:
    """Join the non-NULL parts with '-' and read the result as a date.

    Missing trailing parts default to 1, so (2020, NULL, NULL) is 2020-01-01. A day with no month
    is read as the month: (2020, NULL, 7) is 2020-07-01. A NULL year, a month name (unless
    ``month_names``) or an impossible date gives NULL.
    """
    if month_names:
        month = _month_number(month)
    return F.concat_ws("-", year, month, day).try_cast("date")


def year_or_date(col: Column) -> Column:
    """'YYYY' as 1 January of that year, a valid 'YYYY-MM-DD' as that date, anything else NULL."""
    return (
        F.when(col.rlike(_YEAR), F.try_to_date(F.concat(col, F.lit("-01-01")), "yyyy-MM-dd"))
        .when(col.rlike(_ISO_DAY), F.try_to_date(col, "yyyy-MM-dd"))
    )


def datestamp_timestamp(col: Column) -> Column:
    """An OAI datestamp as a UTC timestamp.

    Accepts 'YYYY-MM-DD' (midnight) or 'YYYY-MM-DD' then 'T' or a space, 'hh:mm:ss' and an
    optional 'Z'. Anything else, including impossible dates and times, is NULL. The result does
    not depend on the session time zone.
    """
    day = F.regexp_extract(col, _DATESTAMP, 1)
    time = F.regexp_extract(col, _DATESTAMP, 2)
    text = F.concat(day, F.lit(" "), F.when(time == "", F.lit("00:00:00")).otherwise(time), F.lit(" +0000"))
    return F.when(col.rlike(_DATESTAMP), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss Z")))


def utc_midnight(date_col: Column) -> Column:
    """A date as the timestamp of its midnight in UTC, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(date_col).cast("bigint") * F.lit(86400))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
