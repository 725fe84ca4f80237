"""Date and time column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_date(text: Column, formats: Sequence[str]) -> Column:
    """The first format that reads ``text`` as a date wins; none gives NULL."""
    return F.coalesce(*[F.try_to_date(text, f) for f in formats])


def format_date(day: Column, pattern: str) -> Column:
    """Render a date or timestamp, e.g. ``yyyyMMdd``, ``yyyy/MM/dd HH:mm`` or unpadded ``d/M/y``."""
    return F.date_format(day, pattern)


def local_date_parts(ts: Column, zone: str, source_zone: str = "UTC") -> tuple[Column, Column, Column]:
    """Year, month and day of ``ts`` on the wall clock of ``zone``.

    A run late in the evening is filed under its local day, not the next UTC
    day.  ``ts`` is a zone-less timestamp read as ``source_zone`` time.
    """
    local = F.convert_timezone(F.lit(source_zone), F.lit(zone), ts.cast("timestamp_ntz"))
    return F.year(local), F.month(local), F.dayofmonth(local)


def decade(year: Column) -> Column:
    """First year of the decade."""
    return (year - F.pmod(year, F.lit(10))).cast("int")


def days_behind_latest(day: Column, latest: Column) -> Column:
    """Days from ``day`` to ``latest`` (e.g. a scalar subquery of the max date)."""
    return F.datediff(latest, day)
