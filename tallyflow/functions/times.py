"""Date and time expressions that are independent of the session time zone and ANSI mode."""

import math
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    floor,
    lit,
    month,
    pmod,
    timestamp_seconds,
    trunc,
    unix_micros,
    when,
    year,
)

from tallyflow.functions.columns import ColumnOrName, as_column

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def strict_date(text: ColumnOrName) -> Column:
    """Parse a date in strict yyyy-MM-dd format. Return null for other formats and invalid dates."""
    text = as_column(text)
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def month_start(date: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar months from ``start`` to ``end``."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def to_instant(utc_time: ColumnOrName) -> Column:
    """Convert a UTC ``timestamp_ntz`` to ``timestamp``, the type that watermarks require."""
    return timestamp_seconds(
        (as_column(utc_time) - expr(_EPOCH)).cast("decimal(18, 6)")
    )


def to_utc_time(instant: ColumnOrName) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``."""
    return expr(_EPOCH) + unix_micros(instant) * expr(_MICROSECOND)


def time_bucket(utc_time: ColumnOrName, duration: timedelta) -> Column:
    """Return the timestamp's bucket index, counting buckets of the given duration from the epoch."""
    return floor(
        (as_column(utc_time) - expr(_EPOCH)).cast("long") / duration.total_seconds()
    )


def pane_start(utc_time: ColumnOrName, duration: timedelta, slide: timedelta) -> Column:
    """Floor a timestamp to a multiple of gcd(duration, slide), which preserves its sliding window membership."""
    pane_us = math.gcd(duration // timedelta.resolution, slide // timedelta.resolution)
    return as_column(utc_time) - pmod(
        unix_micros(to_instant(utc_time)), lit(pane_us)
    ) * expr(_MICROSECOND)


def interval_text(duration: timedelta) -> str:
    """Format a duration as an interval string for ``window`` and ``withWatermark``."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def window_bounds(window_col: str = "window") -> list[Column]:
    """Return a time window's bounds as the UTC ``timestamp_ntz`` columns window_start and window_end."""
    return [
        to_utc_time(f"{window_col}.{bound}").alias(f"window_{bound}")
        for bound in ("start", "end")
    ]
