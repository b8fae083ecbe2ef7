"""Calendar arithmetic, for columns and for the dates that parameterize a job."""

import calendar
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_to_month(day: Column | str) -> Column:
    """The first day of a date's month."""
    return F.trunc(day, "month")


def calendar_months_between(later: Column | str, earlier: Column | str) -> Column:
    """The number of month borders between two dates."""
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def to_epoch_hour(moment: str) -> Column:
    """The hours from 1970 to a zoneless timestamp, whatever the session's time zone."""
    return F.unix_date(F.col(moment).cast("date")) * 24 + F.hour(moment)


def timestamp_ntz_literal(moment: datetime) -> Column:
    """A zoneless timestamp literal; ``F.lit`` would read it in the machine's time zone."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def is_active_on(day: Column | date) -> Column:
    """Whether a subscription row gives service on a day; ``end_date`` is the first day without."""
    return (F.col("start_date") <= day) & (
        F.col("end_date").isNull() | (F.col("end_date") > day)
    )


def shift_months(day: date, months: int) -> date:
    """The same day some months later or earlier, or that month's last day if it is shorter."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def month_start(day: date, offset: int = 0) -> date:
    """The first day of the month that lies ``offset`` months from ``day``."""
    return shift_months(day.replace(day=1), offset)


def month_end(day: date, offset: int = 0) -> date:
    """The last day of the month that lies ``offset`` months from ``day``."""
    first = month_start(day, offset)
    return first.replace(day=calendar.monthrange(first.year, first.month)[1])


def last_closed_month(as_of: date) -> date:
    """The first day of the latest month that is over at the end of ``as_of``."""
    return month_start(as_of, 0 if as_of == month_end(as_of) else -1)
