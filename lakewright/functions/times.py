"""UTC calendar arithmetic and strict date parsing.

Spark's built-in casts between dates, timestamps and strings depend on the session time zone. These
functions use epoch values instead, so a job produces the same results on any cluster.
"""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakewright.functions.columns import ColumnOrName, as_column

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_MONTH_NAMES = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"
_ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d"
_ISO_LOCAL_TIME = _ISO_DATE + r"T\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_ISO_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of the given day."""
    return datetime.combine(day, time(), timezone.utc)


def floor_time(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``interval`` since the epoch."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(interval // MICROSECOND)))


def utc_date(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(
        (F.unix_seconds(floor_time(timestamp, DAY)) / 86_400).cast("int")
    )


def utc_midnight(day: ColumnOrName) -> Column:
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86_400)


def utc_text(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as 'yyyy-MM-dd HH:mm:ss' in UTC, plus any fractional seconds without trailing zeros."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch).cast(
        "string"
    )


def iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset; null if invalid."""
    text = as_column(text)
    with_offset = F.when(text.rlike(_ISO_LOCAL_TIME + _ISO_OFFSET + r"\z"), text).when(
        text.rlike(_ISO_LOCAL_TIME + r"\z"), F.concat(text, F.lit("Z"))
    )
    with_seconds = F.regexp_replace(with_offset, r"\A(.{16})(?!:)", "$1:00")
    return with_seconds.try_cast("timestamp")


def iso_date(text: ColumnOrName) -> Column:
    """Parse a date in strict yyyy-MM-dd format; null if invalid."""
    return F.regexp_substr(text, F.lit(_ISO_DATE + r"\z")).try_cast("date")


def us_date(text: ColumnOrName) -> Column:
    """Parse a date in strict MM/dd/yyyy format; null if invalid."""
    matched = F.regexp_substr(text, F.lit(r"\A\d\d/\d\d/\d{4}\z"))
    return iso_date(F.regexp_replace(matched, "(..)/(..)/(....)", "$3-$1-$2"))


def us_month(text: ColumnOrName) -> Column:
    """Parse a month in strict MM/yyyy format and return its first day; null if invalid."""
    return us_date(F.replace(text, F.lit("/"), F.lit("/01/")))


def month_in_any_form(text: ColumnOrName) -> Column:
    """Parse a month formatted as 2024-03, 03/2024, 202403 or Mar-2024 and return its first day; null if invalid."""
    text = as_column(text)

    def format_month_start(year: Column, month: Column) -> Column:
        return F.concat_ws("-", year, month, F.lit("01"))

    year_prefix = F.substring(text, 1, 4)
    year_suffix = F.substring(text, -4, 4)
    month_number = F.find_in_set(
        F.lower(F.substring(text, 1, 3)), F.lit(_MONTH_NAMES)
    ).cast("string")
    return iso_date(
        F.when(
            text.rlike(r"\A\d{4}-?\d\d\z"),
            format_month_start(year_prefix, F.substring(text, -2, 2)),
        )
        .when(
            text.rlike(r"\A\d\d/\d{4}\z"),
            format_month_start(year_suffix, F.substring(text, 1, 2)),
        )
        .when(
            text.rlike(r"\A[A-Za-z]{3}-\d{4}\z"),
            format_month_start(year_suffix, F.lpad(month_number, 2, "0")),
        )
    )
