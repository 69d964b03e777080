"""Tumbling windows: epoch-aligned ``[start, end)`` and labelled by their end."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def window_end(time_col: Column | str, window_seconds: int) -> Column:
    """End of the tumbling window holding ``time_col``.

    A time exactly on a boundary opens the next window.  This is Spark's own
    ``window`` function, so the same expression lets a streaming aggregation
    track its watermark and evict closed windows.
    """
    if window_seconds <= 0:
        raise ValueError("window_seconds must be positive")
    col = F.col(time_col) if isinstance(time_col, str) else time_col
    return F.window(col, f"{int(window_seconds)} seconds").end


def hour_start(time_col: Column | str) -> Column:
    col = F.col(time_col) if isinstance(time_col, str) else time_col
    return F.date_trunc("hour", col)


def utc_date(time_col: Column | str) -> Column:
    col = F.col(time_col) if isinstance(time_col, str) else time_col
    return F.to_date(col)


def floor_time(time_col: Column | str, seconds: Column) -> Column:
    """The last multiple of ``seconds`` since the epoch at or before a time."""
    col = F.col(time_col) if isinstance(time_col, str) else time_col
    micros = F.unix_micros(col)
    return F.timestamp_micros(micros - F.pmod(micros, seconds.cast("bigint") * F.lit(1_000_000)))


def window_end_by(time_col: Column | str, seconds: Column) -> Column:
    """End of the epoch-aligned tumbling window whose length is a column.

    Integer microsecond arithmetic, exact for any time; used where one
    query serves several window lengths at once.
    """
    col = F.col(time_col) if isinstance(time_col, str) else time_col
    micros = F.unix_micros(col)
    length = seconds.cast("bigint") * F.lit(1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, length) + length)
