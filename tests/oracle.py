"""Running a query's SQL in DuckDB over the same Parquet tables, and comparing results."""

import math

import duckdb

TABLES = ("flights", "holdout_flights", "planes", "airports", "carriers")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    return v


def normalized(rows, digits=6):
    return sorted((tuple(_norm(x, digits) for x in r) for r in rows), key=repr)


def assert_same_rows(spark_df, con, sql, digits=6):
    got = normalized([tuple(r) for r in spark_df.collect()], digits)
    want = normalized(con.execute(sql).fetchall(), digits)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if got != want:
        missing = [r for r in want if r not in set(got)][:3]
        extra = [r for r in got if r not in set(want)][:3]
        raise AssertionError(f"rows differ; expected but missing {missing}; unexpected {extra}")
