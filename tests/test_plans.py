"""Physical plan shape: pushdown, pruning, pre-shuffle top-k limits, bounded broadcasts, no Python."""

import pytest

from sessionlens.operators import cohort, graph, ranking, sampling, sessions, staff
from sessionlens.sources import actions


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_range_reaches_the_scan(spark, sf001):
    text = plan(actions.scan_actions_by_date(spark, sf001, "2026-03-10", "2026-03-16"))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line][0]
    assert "GreaterThanOrEqual(date,2026-03-10)" in pushed and "LessThanOrEqual(date,2026-03-16)" in pushed


def test_projection_prunes_columns(spark, sf001):
    text = plan(sessions.visit_length_histogram(spark, sf001))
    scan = [line for line in text.splitlines() if "ReadSchema" in line][0]
    # Only the columns the visit lengths need; the unused keyword and category sets are pruned too.
    assert "ReadSchema: struct<session_id:string,action_time:string>" in scan


def test_user_tests_are_pushed_into_the_user_scan(spark, sf001):
    text = plan(cohort.filter_sex(spark, sf001, "female"))
    assert "PushedFilters: [IsNotNull(sex), EqualTo(sex,female)" in text


def test_top_sessions_limit_before_shuffle(spark, sf001):
    text = plan(ranking.top_sessions_per_category(spark, sf001))
    assert text.count("WindowGroupLimit") >= 2


def test_sample_limit_before_shuffle(spark, sf001):
    text = plan(sampling.session_random_extract(spark, sf001))
    assert "WindowGroupLimit" in text


def test_top_categories_take_ordered(spark, sf001):
    text = plan(ranking.top_categories(spark, sf001))
    assert "TakeOrderedAndProject" in text


def test_bounded_dimension_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan(staff.band_join(spark, sf001))


@pytest.mark.parametrize("job", [sessions.session_summary, ranking.category_order_counts, cohort.filter_keywords,
                                 ranking.top_categories, sampling.session_random_extract])
def test_no_python_evaluation(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


@pytest.fixture
def guarantees(spark):
    """Two rings in opposite directions with ways over and one way back, a ring that they lead to, and a tail."""
    edges = [e for i in range(12) for e in ((i, (i + 1) % 12), (12 + (i + 1) % 12, 12 + i), (i, 12 + i))]
    edges += [(12, 0), (5, 30), (30, 31), (31, 30), (31, 40)]
    return spark.createDataFrame([(s, t, 1.0) for s, t in edges], "src_code long, dst_code long, amount double")


def test_strong_component_rounds_broadcast_no_table(guarantees, monkeypatch):
    plans = []
    keep = graph._Rounds.keep
    monkeypatch.setattr(graph, "COLOUR_ROUNDS", 1)
    monkeypatch.setattr(graph._Rounds, "keep", lambda self, df: plans.append(plan(df)) or keep(self, df))
    labels = graph.strong_labels(guarantees)
    assert {r["component_id"] for r in labels.collect()} == {0, 30, 40}
    assert len(plans) > 10 and not [p for p in [*plans, plan(labels)] if "Broadcast" in p]


def test_edges_on_cycles_are_found_without_a_broadcast(spark, guarantees):
    labels = spark.createDataFrame([(i, 0) for i in range(24)] + [(30, 30), (31, 30), (40, 40)], "vertex_id long, component_id long")
    found = graph.on_cycles(guarantees, labels)
    assert len(found.collect()) == 39 and "Broadcast" not in plan(found)
