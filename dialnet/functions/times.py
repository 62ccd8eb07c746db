"""Call-time and cutoff parsing.

Call times are stored as ``yyyyMMddHHmmss`` digits in a bigint: wall clock
without a zone, read as UTC.  Parsing builds the instant from its fields
with an explicit UTC zone, so results do not depend on the session's time
zone.  Invalid dates and times (month 13, 30 February, second 60) give null.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = _dt.timezone.utc
CALL_TIME_PATTERN = r"\A[0-9]{14}\z"
CUTOFF_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _utc_from_text(s: Column, pattern: str, starts: tuple[int, ...], month: Column | None = None,
                   second: Column | None = None) -> Column:
    """Instant from six fixed-position fields of ``s`` once it matches ``pattern``.

    ``starts`` are the 1-based positions of year, month, day, hour, minute
    and second; the year has four digits and the others two.
    """
    def part(i: int) -> Column:
        return F.substring(s, starts[i], 4 if i == 0 else 2).cast("int")
    mon = part(1) if month is None else month
    sec = part(5) if second is None else second
    ts = F.try_make_timestamp(part(0), mon, part(2), part(3), part(4), sec.cast("decimal(8,6)"), F.lit("UTC"))
    return F.when(s.rlike(pattern) & (sec < 60), ts)


_CALL_STARTS = (1, 5, 7, 9, 11, 13)
_CUTOFF_STARTS = (1, 6, 9, 12, 15, 18)


def parse_call_time(col: Column | str) -> Column:
    """14 digits forming a real date and time (UTC), else null."""
    return _utc_from_text(_col(col).cast("string"), CALL_TIME_PATTERN, _CALL_STARTS)


def parse_call_time_folded(col: Column | str) -> Column:
    """Call time read with the month forced to 01 and the seconds to 00.

    This reproduces a day-of-year/millisecond pattern mix-up: the digits
    20170815123045 become 2017-01-15 12:30:00.  Values that are still no
    valid time after folding give null.
    """
    return _utc_from_text(_col(col).cast("string"), CALL_TIME_PATTERN, _CALL_STARTS,
                          month=F.lit(1), second=F.lit(0))


def parse_cutoff(col: Column | str) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss`` text as a UTC instant, else null."""
    return _utc_from_text(_col(col), CUTOFF_PATTERN, _CUTOFF_STARTS)


def utc(value: _dt.datetime | str) -> _dt.datetime:
    """A parameter time as an aware UTC datetime (naive values are UTC)."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    return value if value.tzinfo else value.replace(tzinfo=UTC)
