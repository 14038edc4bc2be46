"""Date helpers for job arguments and columns.

Tables are partitioned by date strings, either ``yyyy-MM-dd`` or ``yyyyMMdd``. All arithmetic
here uses calendar days, so time zones and daylight saving never shift a partition.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_ARGUMENT_PATTERN = re.compile(r"[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}")
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def format_iso_day(day: str, offset: int = 0) -> str:
    """Return ``day`` plus ``offset`` days as ``yyyy-MM-dd``. Accepts ``yyyyMMdd`` or ``yyyy-MM-dd``."""
    if not _DAY_ARGUMENT_PATTERN.fullmatch(day):
        raise ValueError(f"Expected a day as yyyyMMdd or yyyy-MM-dd, got {day!r}")
    digits = day.replace("-", "")
    return (
        date(int(digits[:4]), int(digits[4:6]), int(digits[6:]))
        + timedelta(days=offset)
    ).isoformat()


def format_iso_days(day: str, offsets: Iterable[int]) -> list[str]:
    """Return the days at ``offsets`` from ``day`` as ``yyyy-MM-dd``."""
    return [format_iso_day(day, offset) for offset in offsets]


def iso_day_range(first_day: str, last_day: str) -> list[str]:
    """Return every day from ``first_day`` to ``last_day``, inclusive, as ``yyyy-MM-dd``."""
    n_days = (
        date.fromisoformat(format_iso_day(last_day))
        - date.fromisoformat(format_iso_day(first_day))
    ).days + 1
    if n_days < 1:
        raise ValueError(f"The period from {first_day} to {last_day} has no days")
    return format_iso_days(first_day, range(n_days))


def format_compact_day(day: str, offset: int = 0) -> str:
    """Return ``day`` plus ``offset`` days as ``yyyyMMdd``."""
    return format_iso_day(day, offset).replace("-", "")


def format_date(column: Column, offset: int, pattern: str) -> Column:
    """Add ``offset`` days to a date or timestamp and format the date with a Spark ``pattern``, e.g. ``dd.MM.yyyy``."""
    return F.date_format(F.date_add(column.cast("date"), offset), pattern)


def date_literal(day: str) -> Column:
    """Return a job's day argument as a date literal."""
    return F.lit(format_iso_day(day)).cast("date")


def parse_strict_date(column: str) -> Column:
    """Parse strict ``yyyy-MM-dd`` strings, returning null for invalid dates and other formats."""
    text = F.col(column)
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def format_iso_date(column: Column) -> Column:
    """Format a date or timestamp as ``yyyy-MM-dd``."""
    return column.cast("date").cast("string")


def format_compact_date(column: Column) -> Column:
    """Format a date or timestamp as ``yyyyMMdd``."""
    return F.replace(format_iso_date(column), F.lit("-"))


def days_between(start: Column, end: Column) -> Column:
    """Count calendar days from the date of ``start`` to the date of ``end``."""
    return F.datediff(end.try_cast("date"), start.try_cast("date"))
