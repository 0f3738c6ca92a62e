"""Default reporting date for queries: the last date covered by the source tables."""

from datetime import date, datetime

from lakewright.functions.times import DAY, start_of_day

REPORTING_DAY = date(2025, 6, 15)


def end_of_day(day: date) -> datetime:
    """Return midnight UTC at the end of ``day``, the as-of timestamp for that day's reports."""
    return start_of_day(day) + DAY
