"""Calendar arithmetic on 'yyMMddHH' hour stamps (years 20yy)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def hour_timestamp(hour: str | Column) -> Column:
    """The hour stamp as a TIMESTAMP_NTZ; NULL when it is not a valid stamp."""
    part = lambda start: F.substring(_c(hour), start, 2).try_cast("int")
    stamp = F.try_make_timestamp_ntz(part(1) + 2000, part(3), part(5), part(7), F.lit(0), F.lit(0))
    return F.when(_c(hour).rlike("^[0-9]{8}$"), stamp)


def shift_hours(hour: str | Column, k: int | Column) -> Column:
    """The hour moved by k whole hours in calendar time, as 'yyMMddHH'."""
    kk = k if isinstance(k, Column) else F.lit(k)
    moved = F.timestamp_add("HOUR", kk, hour_timestamp(hour))
    parts = (F.year(moved) % 100, F.month(moved), F.day(moved), F.hour(moved))
    return F.concat(*[F.lpad(p.cast("string"), 2, "0") for p in parts])


def hour_gap(a: str | Column, b: str | Column) -> Column:
    """Absolute number of whole hours between two hour stamps."""
    return F.abs(F.timestamp_diff("HOUR", hour_timestamp(a), hour_timestamp(b)))
