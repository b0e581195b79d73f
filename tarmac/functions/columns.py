"""Native column expressions: flags, keys, calendar and clock parts.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_completed(cancelled: str = "Cancelled", diverted: str = "Diverted") -> Column:
    """True for a flight neither cancelled nor diverted; a null flag gives null, which a filter drops."""
    return (F.col(cancelled) == 0) & (F.col(diverted) == 0)


def normalize_key(c: str | Column) -> Column:
    """Join key insensitive to case and surrounding spaces."""
    return F.upper(F.trim(col(c)))


def parse_int(c: str | Column) -> Column:
    """Text read as a whole number after trimming spaces; null when it does not parse."""
    return F.trim(col(c)).try_cast("int")


def asset_age(year: str | Column, built: str | Column) -> Column:
    """Age in years: the flight year minus the build year read as an integer; null if unreadable."""
    return (col(year) - parse_int(built)).cast("int")


def hour_of_hhmm(c: str | Column) -> Column:
    """Hour of a clock time written as hhmm: floor(hhmm / 100), so 2400 gives 24."""
    return F.floor(col(c) / F.lit(100)).cast("int")


def is_weekend(day_of_week: str | Column) -> Column:
    """1 for ISO weekdays 6 and 7 (Saturday, Sunday), 0 otherwise, null for null."""
    return col(day_of_week).isin(6, 7).cast("int")


def sanitize_text(c: str | Column, tokens: tuple[str, ...] = ("None",)) -> Column:
    """Trim surrounding spaces; a value equal to a placeholder token (case-sensitive) becomes null."""
    trimmed = F.trim(col(c))
    return F.when(trimmed.isin(*tokens), F.lit(None).cast("string")).otherwise(trimmed)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, null when den is 0 or null (ANSI-safe)."""
    return F.try_divide(num.cast("double"), den.cast("double"))
