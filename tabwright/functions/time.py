"""Time parsing and cyclical time signals, as built-in expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400.0
SECONDS_PER_YEAR = 365.2425 * SECONDS_PER_DAY

_DMY_HMS = r"^(\d{2})\.(\d{2})\.(\d{4}) (\d{2}):(\d{2}):(\d{2})$"
_YMD = r"^\d{4}-\d{2}-\d{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_month_year_time(c) -> Column:
    """Strict ``dd.MM.yyyy HH:mm:ss`` → timestamp without zone.

    Built from the fields, so the result never depends on the session time
    zone; text of another shape or an impossible date gives null.
    """
    col = _col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(col, _DMY_HMS, i).cast("int")

    return F.when(
        col.rlike(_DMY_HMS),
        F.try_make_timestamp_ntz(part(3), part(2), part(1), part(4), part(5), part(6)),
    )


def parse_iso_date(c) -> Column:
    """Strict ``yyyy-MM-dd`` → date; any other spelling gives null."""
    col = _col(c)
    return F.when(col.rlike(_YMD), F.try_to_date(col, "yyyy-MM-dd"))


def epoch_seconds(c) -> Column:
    """Seconds since 1970-01-01 00:00, reading a zone-less timestamp as UTC.

    The difference of two zone-less timestamps never consults the session
    time zone.
    """
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", start, _col(c).cast("timestamp_ntz"))
    return micros.cast("double") / 1e6


def cyclical(seconds: Column, period_seconds: float) -> tuple[Column, Column]:
    """Sine and cosine of 2π·t/period."""
    angle = seconds * (2.0 * math.pi / period_seconds)
    return F.sin(angle), F.cos(angle)
