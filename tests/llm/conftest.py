import pytest

# Rows made up for the tests: copies, white space, nulls, repeated ids and rows, and a column named like a result's.
ODD_ROWS = [
    (5, "one  two\tthree", "b", 1), (3, "one two three", "a", 2), (9, "One two three", "a", 3),
    (7, None, "c", 4), (8, "", None, 5), (None, "one two three", "a", 6), (11, "x", "b", 7), (11, "x", "b", 7),
    (11, "y", "b", 8), (None, None, None, None), (12, "é ñ 漢字 🙂  tail ", "b", 9), (13, "word " * 30_000, "a", 10),
]
ODD_SCHEMA = "doc_id long, text string, source string, kept long"


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(ODD_ROWS, ODD_SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], ODD_SCHEMA)
