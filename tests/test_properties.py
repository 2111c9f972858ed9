"""Properties over generated small action logs: partitioning never changes results, buckets add up."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sessionlens.operators.ranking import count_categories, count_session_categories, sum_categories
from sessionlens.operators.sessions import STEP_BUCKETS, length_histogram, summarize_sessions
from sessionlens.schemas import NORMALIZED_ACTIONS

BASE = dt.datetime(2026, 3, 5, 10, 0, 0)

action = st.tuples(
    st.integers(0, 4),                                       # user
    st.sampled_from(["s1", "s2", "s3", "s4"]),               # session
    st.one_of(st.none(), st.integers(0, 4000)),              # seconds after BASE, or no valid time
    st.one_of(st.none(), st.sampled_from(["kw", "kw 2", "键盘"])),
    st.one_of(st.none(), st.integers(0, 5)),                 # clicked category
    st.one_of(st.none(), st.lists(st.integers(0, 5), max_size=3)),  # ordered categories
)
PROPERTY_SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, rows):
    full = [(BASE.date(), u, s, 1, None if t is None else BASE + dt.timedelta(seconds=t), kw, c, None, o, None,
             None, None) for u, s, t, kw, c, o in rows]
    return spark.createDataFrame(full, NORMALIZED_ACTIONS)


def _rows(df):
    return sorted(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


@PROPERTY_SETTINGS
@given(rows=st.lists(action, min_size=1, max_size=30), parts=st.integers(1, 6))
def test_summary_ignores_partitioning(spark, rows, parts):
    actions = _frame(spark, rows)
    shuffled = actions.repartition(parts).orderBy(F.rand(parts))
    assert _rows(summarize_sessions(actions)) == _rows(summarize_sessions(shuffled))


@PROPERTY_SETTINGS
@given(rows=st.lists(action, min_size=1, max_size=30))
def test_step_buckets_sum_to_sessions(spark, rows):
    sessions = summarize_sessions(_frame(spark, rows))
    total = sum(r["session_count"] for r in length_histogram(sessions, "step_length", STEP_BUCKETS).collect())
    assert total == len({r[1] for r in rows})


@PROPERTY_SETTINGS
@given(rows=st.lists(action, min_size=1, max_size=30))
def test_per_session_totals_equal_direct_counts(spark, rows):
    actions = _frame(spark, rows)
    assert _rows(sum_categories(count_session_categories(actions))) == _rows(count_categories(actions))
