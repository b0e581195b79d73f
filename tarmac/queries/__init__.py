"""Named queries over the flight tables stored under one folder.

Each query is a function of (spark, base_dir) returning a DataFrame, where
base_dir holds `flights.parquet`, `holdout_flights.parquet`,
`planes.parquet`, `airports.parquet` and `carriers.parquet`. Where plain
SQL can state the result, the query's module also carries that SQL as a
constant named `<QUERY>_SQL`, written against tables registered under
those names; the tests run it in DuckDB and compare.
"""
