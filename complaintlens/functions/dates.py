"""Date handling for received and sent dates and the 30-day load windows.

Dates arrive as text such as ``2023-09-01T12:00:00-05:00``. The calendar day
is the one written in the text: the offset is ignored rather than applied,
so a complaint received late in the evening in New York stays on its day.
Date-only text, junk and impossible days give NULL.

Load windows are 30-day inclusive ranges anchored at a start date; a window
is named by the epoch day (days since 1970-01-01) of its first day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Default load range and window length of the bulk loader.
DEFAULT_START = "2022-09-01"
DEFAULT_END = "2024-03-01"
WINDOW_DAYS = 30

_TIMESTAMP_PATTERN = "yyyy-MM-dd'T'HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def received_day(c: Column | str) -> Column:
    """Calendar day of a ``yyyy-MM-ddTHH:mm:ss`` text, ignoring any suffix.

    The first 19 characters must form a valid local time; otherwise NULL.
    ``try_to_timestamp`` keeps this inside whole-stage codegen and never
    throws under ANSI mode.
    """
    text = F.substring(_col(c), 1, 19)
    return F.to_date(F.try_to_timestamp(text, F.lit(_TIMESTAMP_PATTERN)))


def epoch_day(c: Column | str) -> Column:
    """Days since 1970-01-01 of a date column, as int."""
    return F.unix_date(_col(c)).cast("int")


def epoch_day_of(day: str) -> int:
    return (dt.date.fromisoformat(day) - dt.date(1970, 1, 1)).days


def batch_start(batch_id: Column | str) -> Column:
    """First day of the window named by ``batch_id``."""
    return F.date_from_unix_date(_col(batch_id))


def implied_batch_id(day: Column | str, anchor: str = DEFAULT_START, days: int = WINDOW_DAYS) -> Column:
    """Id of the window, on the grid anchored at ``anchor``, that holds ``day``.

    The grid extends past both ends of any load range.
    """
    a = epoch_day_of(anchor)
    offset = F.unix_date(_col(day)) - F.lit(a)
    return (F.lit(a) + F.lit(days) * F.floor(offset / F.lit(days))).cast("int")


def in_batch_window(day: Column | str, batch_id: Column | str, days: int = WINDOW_DAYS) -> Column:
    """True when ``day`` lies in the ``days``-day window starting at ``batch_id``."""
    start = batch_start(batch_id)
    return _col(day).between(start, F.date_add(start, days - 1))


def window_plan(start: str = DEFAULT_START, end: str = DEFAULT_END, days: int = WINDOW_DAYS) -> list[tuple[int, dt.date, dt.date]]:
    """The windows of a load range as ``(batch_id, window_start, window_end)``.

    A reversed range has no windows; a malformed date raises ``ValueError``.
    The list has one entry per window (19 for the default range), so it is
    small enough to plan on the driver.
    """
    lo, hi = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    out = []
    s = lo
    while s <= hi:
        e = min(s + dt.timedelta(days=days - 1), hi)
        out.append(((s - dt.date(1970, 1, 1)).days, s, e))
        s = s + dt.timedelta(days=days)
    return out


def date_windows(spark: SparkSession, start: str = DEFAULT_START, end: str = DEFAULT_END, days: int = WINDOW_DAYS) -> DataFrame:
    """Windows of a load range as a DataFrame ``(batch_id, window_start, window_end)``.

    Built with ``sequence`` on the executors; a reversed range yields no rows
    instead of the error ``sequence`` raises.
    """
    dt.date.fromisoformat(start)
    dt.date.fromisoformat(end)
    lo, hi = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    starts = F.when(lo <= hi, F.sequence(lo, hi, F.expr(f"INTERVAL {days} DAYS"))).otherwise(F.array().cast("array<date>"))
    return (
        spark.range(1)
        .select(F.explode(starts).alias("window_start"))
        .select(
            epoch_day("window_start").alias("batch_id"),
            "window_start",
            F.least(F.date_add("window_start", days - 1), hi).alias("window_end"),
        )
    )
