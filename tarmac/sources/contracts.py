"""Schema contracts: describe a frame, validate it, and stop on empty input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class SchemaMismatchError(ValueError):
    """Raised when a frame lacks declared columns or carries them with the wrong type."""


class EmptyInputError(RuntimeError):
    """Raised when a stage of a job leaves no rows to work on."""


# Widenings accepted by validation: a found type that safely holds the expected one.
_ACCEPTED_WIDENINGS = {("int", "bigint")}


def describe_schema(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """One row per column: position (from 1), name as stored, Spark simple type name."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, column string, data_type string")


def schema_report(schema: T.StructType, expected: T.StructType) -> list[tuple]:
    """Compare a found schema with the expected one, column by expected column.

    Names match exactly (case matters); extra columns, order and nullability
    are ignored. Status is 'ok', 'missing' or 'mismatch'.
    """
    found = {f.name: f.dataType.simpleString() for f in schema.fields}
    rows = []
    for f in expected.fields:
        want = f.dataType.simpleString()
        got = found.get(f.name)
        if got is None:
            status = "missing"
        elif got == want or (want, got) in _ACCEPTED_WIDENINGS:
            status = "ok"
        else:
            status = "mismatch"
        rows.append((f.name, want, got, status))
    return rows


def validate_schema(spark: SparkSession, schema: T.StructType, expected: T.StructType,
                    raise_on_error: bool = True) -> DataFrame:
    """Report every missing or mistyped column at once; raise one error naming them all."""
    rows = schema_report(schema, expected)
    bad = [r for r in rows if r[3] != "ok"]
    if bad and raise_on_error:
        detail = ", ".join(f"{c} ({s}: expected {e}, found {a})" for c, e, a, s in bad)
        raise SchemaMismatchError(f"schema check failed for {len(bad)} column(s): {detail}")
    return spark.createDataFrame(rows, "column string, expected_type string, actual_type string, status string")


def require_rows(df: DataFrame, stage: str) -> DataFrame:
    """Stop the job when `df` has no row; `isEmpty` reads at most one row."""
    if df.isEmpty():
        raise EmptyInputError(f"no rows left after {stage}")
    return df
