"""Randomised properties: text clean-up is idempotent; keyed splits ignore the layout."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tarmac.operators.cleaning import sanitize_strings

texts = st.one_of(st.none(), st.sampled_from(["None", " None", "none", "", " ", "N1", " n1 ", "a b"]),
                  st.text(alphabet=" aNé", max_size=6))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(texts, st.one_of(st.none(), st.integers(-5, 5))), min_size=1, max_size=12))
def test_sanitize_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, "s string, n int")
    once = [tuple(r) for r in sanitize_strings(df).collect()]
    twice = [tuple(r) for r in sanitize_strings(sanitize_strings(df)).collect()]
    assert once == twice
    assert all(s is None or (s == s.strip(" ") and s != "None") for s, _ in once)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 2400)), st.one_of(st.none(), st.integers(1, 7))),
                min_size=1, max_size=20))
def test_schedule_features_match_plain_arithmetic(spark, rows):
    from tarmac.operators.cleaning import add_schedule_features
    df = spark.createDataFrame(rows, "CRSDepTime int, DayOfWeek int")
    got = [(r.DepHour, r.IsWeekend) for r in add_schedule_features(df).collect()]
    want = [(None if t is None else t // 100, None if d is None else int(d >= 6)) for t, d in rows]
    assert got == want
