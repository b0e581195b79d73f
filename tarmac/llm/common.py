"""Helpers shared by the training-data operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.storage import work_path


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")


def scratch(df: DataFrame, name: str) -> DataFrame:
    """Write df as a new table in the shared work folder and read it back.

    Later steps then start from finished files, whichever executors are lost.
    """
    path = work_path(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: str) -> Column:
    """With the id, what tells a row from others that repeat its id."""
    return F.xxhash64(F.col(text))


def keep_rows(docs: DataFrame, kept: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows of docs that `kept` names by (doc_id, text_key), all columns as they came.

    Rows that repeat both id and text are one document and come out once.
    """
    # One plain column for the id, null or not, so that both steps below need the rows dealt out alike, and only once.
    plain = lambda doc_id: F.coalesce(F.concat(F.lit("="), doc_id.cast("string")), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), plain(F.col(id_col)).alias("own_id"), text_key(text_col).alias("own_key"))
    named = kept.select(plain(F.col("doc_id")).alias("own_id"), F.col("text_key").alias("own_key"))
    each = Window.partitionBy("own_id", "own_key").orderBy("own_id")
    return (rows.join(named, ["own_id", "own_key"], "left_semi")
            .withColumn("copy", F.row_number().over(each)).filter("copy = 1")
            .select("row.*"))
