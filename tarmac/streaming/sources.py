"""Streaming sources: flight files landing in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tarmac.sources.schema import FLIGHT_SCHEMA


def parquet_file_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                        schema: T.StructType | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of Parquet files matching `pattern` in `folder`, each file read once as it lands.

    Without `schema`, the schema of the files already present is used.
    """
    if schema is None:
        schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def csv_file_stream(spark: SparkSession, folder: str, pattern: str = "*.csv*",
                    schema: T.StructType = FLIGHT_SCHEMA, null: str = "NA",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of CSV files (plain or bz2) matching `pattern`, under a declared schema.

    Each file's header is checked against the schema, so a file lacking a
    declared column stops the stream with an error naming the file instead
    of being misread; cells that do not parse become null.
    """
    reader = (spark.readStream.schema(schema).option("header", True).option("enforceSchema", False)
              .option("nullValue", null).option("mode", "PERMISSIVE").option("pathGlobFilter", pattern))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(folder)
