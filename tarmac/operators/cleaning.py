"""Row filters, column drops and text clean-up for raw flight records."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.columns import hour_of_hhmm, is_completed, is_weekend, sanitize_text
from tarmac.sources.schema import LEAKAGE_COLUMNS, STATUS_COLUMNS


class ColumnAuditError(AssertionError):
    """Raised when a forbidden column survives a drop or the width is wrong."""


def keep_completed(df: DataFrame, cancelled: str = "Cancelled", diverted: str = "Diverted",
                   drop_flags: bool = False) -> DataFrame:
    """Keep flights with both status flags 0; a null flag drops the row.

    The predicate is a plain comparison, so Parquet scans push it down.
    """
    out = df.filter(is_completed(cancelled, diverted))
    return out.drop(cancelled, diverted) if drop_flags else out


def drop_leakage(df: DataFrame, forbidden: Iterable[str] = LEAKAGE_COLUMNS) -> DataFrame:
    """Remove columns known only after landing."""
    return df.drop(*forbidden)


def prune_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return df.drop(*cols)


def require_non_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null (or NaN) in any listed column."""
    return df.dropna(subset=list(cols))


def audit_columns(df: DataFrame, leakage: Sequence[str] = LEAKAGE_COLUMNS,
                  status: Sequence[str] = STATUS_COLUMNS,
                  expected_kept: int | None = None) -> DataFrame:
    """Classify the frame's columns as 'leakage', 'status' or 'kept', then check the drop.

    The leakage and status columns are dropped from the frame's schema; the
    audit fails when one of them survives, or when the number of remaining
    columns differs from `expected_kept` (by default: all columns minus the
    leakage and status ones).
    """
    columns = df.columns
    rows = []
    for c in columns:
        role = "leakage" if c in leakage else "status" if c in status else "kept"
        rows.append((c, role, role == "kept"))
    remaining = df.drop(*leakage).drop(*status).columns
    survivors = [c for c in remaining if c in leakage or c in status]
    if survivors:
        raise ColumnAuditError(f"forbidden columns survive the drop: {survivors}")
    if expected_kept is None:
        expected_kept = len(columns) - len(leakage) - len(status)
    if len(remaining) != expected_kept:
        raise ColumnAuditError(f"{len(remaining)} columns kept, expected {expected_kept}")
    return df.sparkSession.createDataFrame(rows, "column string, role string, kept boolean")


def sanitize_strings(df: DataFrame, tokens: tuple[str, ...] = ("None",)) -> DataFrame:
    """Trim every string column and turn placeholder tokens into null, in one projection."""
    return df.select(*[
        sanitize_text(f.name, tokens).alias(f.name) if isinstance(f.dataType, T.StringType)
        else F.col(f.name)
        for f in df.schema.fields
    ])


def add_schedule_features(df: DataFrame, dep_time: str = "CRSDepTime",
                          day_of_week: str = "DayOfWeek") -> DataFrame:
    """Add DepHour (scheduled hour, 2400 gives 24) and IsWeekend (ISO 6 or 7)."""
    return df.withColumns({"DepHour": hour_of_hhmm(dep_time), "IsWeekend": is_weekend(day_of_week)})


def gather_repeats(df: DataFrame) -> DataFrame:
    """The same rows, those equal in every column in one partition.

    Grouping by all columns then holds one partition's rows in memory, and
    does not first try to merge rows that seldom repeat in what each task reads.
    """
    # Grouping rewrites floating-point keys, so a shuffle by them would be followed by another.
    keys = [f.name for f in df.schema.fields if not isinstance(f.dataType, (T.FloatType, T.DoubleType))]
    return df.repartition(*keys) if keys else df


def deduplicate(df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Remove rows equal in every column (nulls equal to nulls).

    With `ignore`, rows equal in all other columns collapse to one, keeping
    an arbitrary representative's values of the ignored columns.
    """
    if not ignore:
        return gather_repeats(df).dropDuplicates()
    return df.dropDuplicates([c for c in df.columns if c not in set(ignore)])


def filter_domain(df: DataFrame, label: str = "ArrDelay", non_negative: str = "PlaneAge",
                  allow_null: bool = True) -> DataFrame:
    """Rows with a label and a non-negative `non_negative` column (null allowed when `allow_null`)."""
    ok = F.col(non_negative) >= 0
    if allow_null:
        ok = F.col(non_negative).isNull() | ok
    return df.filter(F.col(label).isNotNull() & ok)


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fix the column set and order."""
    return df.select(*cols)


def lookup_rows(df: DataFrame, equals: dict, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows whose columns equal the given values (a pushed-down equality filter), projected."""
    out = df
    for c, v in equals.items():
        out = out.filter(F.col(c) == F.lit(v))
    return out.select(*cols) if cols else out


def safe_cast(df: DataFrame, schema: T.StructType, tokens: tuple[str, ...] = ("None",)) -> DataFrame:
    """Clean every column as text (trim, placeholder to null) and restore its target type;
    a value that does not parse becomes null. One projection."""
    out = []
    for f in schema.fields:
        text = sanitize_text(F.col(f.name).cast("string"), tokens)
        out.append((text if isinstance(f.dataType, T.StringType) else text.try_cast(f.dataType)).alias(f.name))
    return df.select(*out)


def normalize_categories(df: DataFrame, lower: Sequence[str] = ("PlaneManufacturer",),
                         trim: Sequence[str] = ("UniqueCarrier", "Origin", "Dest")) -> DataFrame:
    """Trim and lower-case the `lower` columns; trim the `trim` columns."""
    changes = {c: F.lower(F.trim(F.col(c))) for c in lower if c in df.columns}
    changes.update({c: F.trim(F.col(c)) for c in trim if c in df.columns})
    return df.withColumns(changes)


def prepare_label(df: DataFrame, label: str = "ArrDelay") -> DataFrame:
    """Label cast to double; rows without a label dropped."""
    return df.withColumn(label, F.col(label).cast("double")).filter(F.col(label).isNotNull())
