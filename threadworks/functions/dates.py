"""Column functions for UTC dates, epoch seconds and the extract's time text.

Every job pins the session time zone to UTC (``threadworks.session.use_utc``), so
``to_date`` of a timestamp is its UTC date and timestamp text is read as UTC.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
UNKNOWN = "Unknown"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value) -> _dt.date:
    """A date parameter given as ``datetime.date`` or ``YYYY-MM-DD`` text."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def day_bounds(ds) -> tuple[int, int]:
    """First and last whole UTC epoch second of the date ``ds``."""
    d = as_date(ds)
    start = int(_dt.datetime(d.year, d.month, d.day, tzinfo=_dt.timezone.utc).timestamp())
    return start, start + 86399


def date_of(ts) -> Column:
    """UTC date of a timestamp."""
    return F.to_date(_c(ts))


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end``; negative when ``end`` is earlier."""
    return F.unix_seconds(_c(end)) - F.unix_seconds(_c(start))


def epoch_to_ts(epoch) -> Column:
    """Epoch seconds (double) to a timestamp, microseconds kept."""
    return F.timestamp_micros(F.round(_c(epoch) * F.lit(1_000_000)).cast("long"))


def format_epoch(epoch) -> Column:
    """Epoch seconds to ``yyyy-MM-dd HH:mm:ss`` UTC, fraction dropped; null or 0 gives ``Unknown``."""
    e = _c(epoch)
    text = F.date_format(F.timestamp_seconds(F.floor(e)), TIME_FORMAT)
    return F.when(e.isNull() | (e == 0), F.lit(UNKNOWN)).otherwise(text)


def parse_time(text) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to a UTC timestamp; null when it is not such a time."""
    return F.try_to_timestamp(_c(text), F.lit(TIME_FORMAT))


def default_unknown(c) -> Column:
    """A missing name or id becomes ``Unknown``."""
    return F.coalesce(_c(c), F.lit(UNKNOWN))


def known_author(c) -> Column:
    """True for an author id that is neither ``Unknown`` nor null."""
    col = _c(c)
    return col.isNotNull() & (col != F.lit(UNKNOWN))


def day_start(d) -> Column:
    return F.lit(f"{as_date(d).isoformat()} 00:00:00").cast("timestamp")


def ts_in_range(ts, start, end) -> Column:
    """Timestamp whose UTC date lies in ``[start, end]``; a plain range, so Parquet can push it."""
    hi = as_date(end) + _dt.timedelta(days=1)
    return (_c(ts) >= day_start(start)) & (_c(ts) < day_start(hi))


def date_in_range(d, start, end) -> Column:
    return _c(d).between(F.lit(as_date(start)), F.lit(as_date(end)))


def int_div(num: str, den: str) -> Column:
    """``num div den`` truncating like SQL integer division; 0 when ``den`` is 0."""
    return F.expr(f"CASE WHEN {den} = 0 THEN CAST(0 AS BIGINT) ELSE CAST({num} AS BIGINT) div {den} END")
