"""Helpers for validity intervals and wall-clock timestamps, all independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

END_OF_TIME = date(9999, 12, 31)


def end_date_or_max() -> Column:
    """Return a version's end date, treating null as open-ended."""
    return F.coalesce("data_actual_end_date", F.lit(END_OF_TIME))


def version_end_date(*, open_ended: bool) -> Column:
    """Return a version's end date, replacing null with ``END_OF_TIME`` if ``open_ended`` is set.

    Turnover treats a null end date as open-ended. Balances and the seed do not, so for them such a
    version is never valid.
    """
    return end_date_or_max() if open_ended else F.col("data_actual_end_date")


def is_valid_on(day: date, *, open_ended: bool) -> Column:
    """Check whether ``day`` falls within a version's validity interval, inclusive at both ends."""
    return F.lit(day).between(
        F.col("data_actual_date"), version_end_date(open_ended=open_ended)
    )


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Create a timestamp literal without a time zone."""
    return F.lit(timestamp.isoformat(" ")).cast("timestamp_ntz")


def interval_lit(duration: timedelta) -> Column:
    """Create a day-time interval literal."""
    return F.make_dt_interval(secs=F.lit(duration.total_seconds()))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds between two wall-clock timestamps."""
    return (end - start).cast("decimal(18,6)")


def time_bucket(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains ``timestamp``."""
    return F.call_function(
        "div", timestamp - timestamp_ntz_lit(datetime.min), interval_lit(duration)
    )


def arrival_date() -> Column:
    """Return the calendar date on which a row was loaded."""
    return F.col("loaded_at").cast("date")


def arrival_delay_days() -> Column:
    """Return the days from a posting's business date to its arrival; positive for a late-arriving posting."""
    return F.datediff(arrival_date(), "oper_date")
