"""Loading the flight and lookup tables stored as Parquet datasets."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    """Path of table `name` stored as `<base_dir>/<name>.parquet`."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; columns are pruned and filters pushed by Catalyst."""
    return spark.read.parquet(table_path(base_dir, name))


def flights(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "flights")


def holdout_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "holdout_flights")


def planes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "planes")


def airports(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "airports")


def carriers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "carriers")
