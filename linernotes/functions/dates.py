"""Birth and death year parsing and UTC time bucketing, independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from linernotes.functions.numbers import floor_div

_DATE_TIME = r"\A(-?[0-9]{4})-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
_EPOCH_WEEKDAY = date(1970, 1, 1).weekday()


def year_of_datetime(text: Column) -> Column:
    """Extract the signed year from a ``[-]YYYY-MM-DDThh:mm:ssZ`` string, or null if malformed."""
    return F.nullif(F.regexp_extract(text, _DATE_TIME, 1), F.lit("")).cast("long")


def decade_of_datetime(text: Column) -> Column:
    """Return the decade, such as ``1950s``, or null for a malformed date or negative year."""
    is_valid = text.rlike(_DATE_TIME) & ~text.startswith("-")
    return F.when(is_valid, F.concat(F.substring(text, 1, 3), F.lit("0s")))


def age_in_years(
    birth_date: Column, death_date: Column, current_year: int | None = None
) -> Column:
    """Return calendar years from birth to death, or to the current year if ``death_date`` is null.

    An unparseable death date yields null, since the person cannot be treated as alive.
    """
    as_of_year = (
        F.year(utc_day(F.now())) if current_year is None else F.lit(current_year)
    )
    end_year = F.when(death_date.isNull(), as_of_year).otherwise(
        year_of_datetime(death_date)
    )
    return end_year - year_of_datetime(birth_date)


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def period_index(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the epoch."""
    return floor_div(F.unix_micros(timestamp), to_microseconds(duration))


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, timedelta(days=1)).cast("int"))


def week_start(day: Column) -> Column:
    """Return the Monday on or before the given date."""
    return F.date_sub(day, F.pmod(F.unix_date(day) + _EPOCH_WEEKDAY, F.lit(7)))
