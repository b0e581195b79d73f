"""Schema validation, typed CSV reads and the column audit."""

import bz2

import pytest
from pyspark.sql import types as T
from tarmac.sources.contracts import EmptyInputError, SchemaMismatchError, require_rows, validate_schema

EXPECTED = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType()),
                         T.StructField("c", T.IntegerType())])


def test_validation_reports_every_problem_at_once(spark):
    found = T.StructType([T.StructField("c", T.LongType()), T.StructField("b", T.IntegerType()),
                          T.StructField("extra", T.StringType())])
    report = {r["column"]: (r["actual_type"], r["status"])
              for r in validate_schema(spark, found, EXPECTED, raise_on_error=False).collect()}
    assert report == {"a": (None, "missing"), "b": ("int", "mismatch"), "c": ("bigint", "ok")}
    with pytest.raises(SchemaMismatchError) as err:
        validate_schema(spark, found, EXPECTED)
    assert "a (missing" in str(err.value) and "b (mismatch" in str(err.value)


def test_validation_is_case_sensitive(spark):
    found = T.StructType([T.StructField("A", T.IntegerType()), T.StructField("b", T.StringType()),
                          T.StructField("c", T.IntegerType())])
    statuses = {r["column"]: r["status"] for r in validate_schema(spark, found, EXPECTED, False).collect()}
    assert statuses["a"] == "missing"


def _write(path, text, compress=False):
    data = text.encode()
    if compress:
        data = bz2.compress(data)
    with open(path, "wb") as fh:
        fh.write(data)


def test_empty_input_stops(spark):
    with pytest.raises(EmptyInputError):
        require_rows(spark.createDataFrame([], "a int"), "a stage")


def test_inferred_csv_and_parquet_round_trip(spark, tmp_path, scratch):
    from tarmac.sources.files import scan_csv, scan_parquet, write_parquet
    _write(tmp_path / "x.csv", "a,b,c\n1,NA,x\n2,2.5,NA\n")
    df = scan_csv(spark, str(tmp_path / "x.csv"))
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["int", "double", "string"]
    assert [tuple(r) for r in df.collect()] == [(1, None, "x"), (2, 2.5, None)]
    write_parquet(df, scratch + "/t", partition_by=["a"])
    write_parquet(df, scratch + "/t", partition_by=["a"])  # replaces, does not append
    back = scan_parquet(spark, scratch + "/t")
    assert back.count() == 2 and back.filter("a = 2").count() == 1
