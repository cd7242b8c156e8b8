"""Convert strings and timestamps to dates, independently of the session time zone and ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast also accepts '2025-1-2', padding and year 0, so validate the format with a regex first.
_ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_TIME_PATTERN = r"[T ](?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]+)?)?"
_DAY_FIRST_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def exact_day(text: Column) -> Column:
    """Parse ``text`` as a strict yyyy-MM-dd date, returning null if it is invalid."""
    return F.when(text.rlike(rf"\A{_ISO_DATE_PATTERN}\z"), text.try_cast("date"))


def day_with_optional_time(text: Column) -> Column:
    """Parse the date from yyyy-MM-dd with an optional valid time and no time zone, returning null if invalid."""
    return F.when(
        text.rlike(rf"\A{_ISO_DATE_PATTERN}(?:{_ISO_TIME_PATTERN})?\z"),
        F.substring(text, 1, 10).try_cast("date"),
    )


def day_first_to_iso(text: Column) -> Column:
    """Reformat d/M/yyyy as yyyy-MM-dd without validating the date. Other strings are unchanged."""
    day, month, year = (
        F.split_part(text, F.lit("/"), F.lit(part)) for part in (1, 2, 3)
    )
    iso = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(text.rlike(_DAY_FIRST_PATTERN), iso).otherwise(text)


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))


def utc_month(instant: Column) -> Column:
    """Return the first day of a timestamp's month in UTC."""
    return F.trunc(utc_day(instant), "month")


def month_label(date_col: Column) -> Column:
    """Format a date as yyyy-MM."""
    return F.substring(date_col.cast("string"), 1, 7)
