"""CSV and Parquet scans and sinks.

Raw flight files arrive as comma-separated text with a header, optionally
bz2-compressed, with the text `NA` for a missing value. Spark splits plain
files and decompresses bz2 by extension, so several files of either kind
can be read in one scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tarmac.storage import latest_version, new_version


def _as_list(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def scan_csv(spark: SparkSession, paths: str | Sequence[str], null: str = "NA") -> DataFrame:
    """Read CSV files with a header and inferred column types (an extra pass over the data)."""
    return (spark.read.option("header", True).option("inferSchema", True)
            .option("nullValue", null).csv(_as_list(paths)))


def scan_csv_typed(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType,
                   null: str = "NA") -> DataFrame:
    """Read CSV files under a declared schema.

    Each file's header is checked against the schema (`enforceSchema=False`),
    so a file with a missing, renamed or reordered column is rejected rather
    than silently read by position. A cell that does not parse as its
    declared type becomes null and the rest of its row is kept.
    """
    return (spark.read.schema(schema)
            .option("header", True)
            .option("enforceSchema", False)
            .option("nullValue", null)
            .option("mode", "PERMISSIVE")
            .csv(_as_list(paths)))


def csv_header_report(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType) -> list[tuple]:
    """(column, expected_type, found_type, status) of each declared column against the header
    of CSV files, before reading any data: 'missing' when the header lacks the name,
    'misplaced' when it stands at another position, else 'ok' (types are checked when
    cells are parsed). Only the header line is read."""
    header = spark.read.option("header", True).csv(_as_list(paths)).columns
    rows = []
    for i, f in enumerate(schema.fields):
        want = f.dataType.simpleString()
        if f.name not in header:
            rows.append((f.name, want, None, "missing"))
        elif i >= len(header) or header[i] != f.name:
            rows.append((f.name, want, "string", "misplaced"))
        else:
            rows.append((f.name, want, "string", "ok"))
    return rows


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write a new version of the Parquet table at `path` and return its folder.

    Readers of `path` (see `scan_parquet`) then see this version instead of
    earlier ones; nothing is deleted. Spark's commit protocol publishes the
    files only when the job succeeds, so a failed or stopped run leaves no
    committed version behind and readers keep seeing the previous one.
    """
    version = new_version(path)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    return version


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """The newest committed version of a table written by `write_parquet`, or the plain
    Parquet dataset at `path` when it holds no versions."""
    version = latest_version(spark, path)
    return spark.read.parquet(version or path)


def scan_dimensions(spark: SparkSession, paths: dict[str, str], null: str = "NA") -> dict[str, DataFrame]:
    """Named lookup tables from CSV files with a header, all columns as text and `null` as missing."""
    reader = spark.read.option("header", True).option("nullValue", null)
    return {name: reader.csv(path) for name, path in paths.items()}
