"""Calendar arithmetic on timestamps without a time zone.

Unlike ``date_trunc``, these functions do not depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of(moment: Column) -> Column:
    """Return the date part of a timestamp."""
    return moment.cast("date")


def year_of(moment: Column) -> Column:
    """Return the year as a long, for consistency with count columns."""
    return F.year(moment).cast("long")


def month_of(moment: Column) -> Column:
    """Return the month number, from 1 to 12."""
    return F.month(moment).cast("long")


def days_between(start: Column, end: Column) -> Column:
    """Count calendar days from ``start`` to ``end``, ignoring the time of day."""
    return F.datediff(day_of(end), day_of(start)).cast("long")


def months_between(start: Column, end: Column) -> Column:
    """Count calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def month_start(moment: Column) -> Column:
    """Return the first day of the month."""
    return F.trunc(day_of(moment), "month")


def hour_start(moment: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return F.timestamp_add("HOUR", F.hour(moment), day_of(moment).cast("timestamp_ntz"))
