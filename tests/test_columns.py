"""Edge cases of the column expressions and row clean-up."""

from tarmac.functions.columns import asset_age, hour_of_hhmm, is_weekend, normalize_key, sanitize_text
from tarmac.operators.cleaning import keep_completed, sanitize_strings


def test_hour_of_scheduled_time(spark):
    df = spark.createDataFrame([(5,), (959,), (2400,), (None,)], "t int")
    assert [r[0] for r in df.select(hour_of_hhmm("t")).collect()] == [0, 9, 24, None]


def test_weekend_is_iso_saturday_and_sunday(spark):
    df = spark.createDataFrame([(d,) for d in [1, 5, 6, 7, None]], "d int")
    assert [r[0] for r in df.select(is_weekend("d")).collect()] == [0, 0, 1, 1, None]


def test_asset_age_reads_trimmed_integers_only(spark):
    rows = [(2007, "1996"), (2007, " 1996"), (2007, "0000"), (2007, "None"), (2007, None), (2007, "12.7")]
    df = spark.createDataFrame(rows, "y int, b string")
    assert [r[0] for r in df.select(asset_age("y", "b")).collect()] == [11, 11, 2007, None, None, None]


def test_normalized_key_ignores_case_and_padding(spark):
    df = spark.createDataFrame([(" n1",), ("N1 ",), ("n1",), (None,)], "k string")
    assert [r[0] for r in df.select(normalize_key("k")).collect()] == ["N1", "N1", "N1", None]


def test_sanitize_trims_and_nulls_placeholder_case_sensitively(spark):
    df = spark.createDataFrame([(" None ",), ("none",), ("",), (" a b ",), (None,)], "s string")
    assert [r[0] for r in df.select(sanitize_text("s")).collect()] == [None, "none", "", "a b", None]


def test_sanitize_is_idempotent_and_keeps_numbers(spark):
    df = spark.createDataFrame([(" x ", 1), ("None", None), ("y", 3)], "s string, n int")
    once = sanitize_strings(df)
    twice = sanitize_strings(once)
    assert once.collect() == twice.collect()
    assert [tuple(r) for r in once.collect()] == [("x", 1), (None, None), ("y", 3)]


def test_null_status_flag_drops_the_row(spark):
    rows = [(0, 0), (1, 0), (0, 1), (None, 0), (0, None)]
    df = spark.createDataFrame(rows, "Cancelled int, Diverted int")
    assert keep_completed(df).count() == 1
    assert keep_completed(df, drop_flags=True).columns == []


def test_left_lookup_without_broadcast_keeps_null_keys(spark):
    from tarmac.operators.enrich import enrich
    facts = spark.createDataFrame([("N1", 1), (None, 2), ("N9", 3), (None, 4)], "TailNum string, v int")
    dim = spark.createDataFrame([("N1", "1996"), ("N1", "1997")], "tailnum string, PlaneYear string")
    small = sorted((r.v, r.PlaneYear) for r in enrich(facts, dim, "TailNum", "tailnum").collect())
    large = sorted((r.v, r.PlaneYear) for r in
                   enrich(facts, dim, "TailNum", "tailnum", max_broadcast_rows=1).collect())
    assert small == large == [(1, "1996"), (1, "1997"), (2, None), (3, None), (4, None)]


def test_level_threshold_is_strictly_more_than_fifty(spark):
    from tarmac.operators.profile import target_mean_by_level
    rows = [("A", 1.0)] * 50 + [("B", 2.0)] * 51
    df = spark.createDataFrame(rows, "c string, y double")
    assert [r["level"] for r in target_mean_by_level(df, ["c"], "y", 50).collect()] == ["B"]
