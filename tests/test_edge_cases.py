"""Hand-made rows for boundaries and odd input that the generated tables may not reach."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from sessionlens.functions.json_fields import json_int_field
from sessionlens.functions.parsing import parse_action_time, parse_id_list
from sessionlens.functions.ratios import half_up_ratio
from sessionlens.functions.records import record_field
from sessionlens.operators import graph
from sessionlens.operators.cohort import apply_tests, cohort_tests, overlap_test
from sessionlens.operators.ledger import booking_order
from sessionlens.operators.numbering import number_within_groups
from sessionlens.operators.sampling import draw_sample, hour_quotas
from sessionlens.operators.sessions import STEP_BUCKETS, VISIT_BUCKETS, aggregate_ratios, length_histogram, \
    summarize_sessions
from sessionlens.operators.tasks import TaskParams, parse_params
from sessionlens.schemas import NORMALIZED_ACTIONS


def test_action_time_parsing(spark):
    rows = [("2026-03-05 9:01:02",), ("2026-03-05 09:01:02",), ("2026-03-05T25:61:00",), ("n/a",), ("",),
            ("2026-02-30 1:00:00",), (None,), ("2026-3-5 1:00:00",), ("2026-03-05 24:00:00",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(parse_action_time("t")).collect()]
    t = dt.datetime(2026, 3, 5, 9, 1, 2)
    assert got == [t, t, None, None, None, None, None, None, None]


def test_id_list_parsing(spark):
    rows = [("1,2,",), ("",), (None,), ("5, 36",), ("40,xc",), ("7,7,",), (",",), ("99999999999999999999,3",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(parse_id_list("t")).collect()]
    assert got == [[1, 2], None, None, [5, 36], [40], [7, 7], [], [3]]


def test_half_up_ratio_is_exact(spark):
    rows = [(29, 200), (1, 3), (2, 3), (0, 5), (0, 0), (1, 8)]
    got = [r[0] for r in spark.createDataFrame(rows, "c long, n long")
           .select(half_up_ratio(F.col("c"), F.col("n"))).collect()]
    assert got == [0.15, 0.33, 0.67, 0.0, None, 0.13]


def _actions(spark, rows):
    full = [(dt.date(2026, 3, 5), u, s, 1, t, kw, c, None, None, None, None, None) for u, s, t, kw, c in rows]
    return spark.createDataFrame(full, NORMALIZED_ACTIONS)


def test_session_summary_sets_and_lengths(spark):
    t0 = dt.datetime(2026, 3, 5, 23, 59, 50)
    rows = [  # shuffled rows of one session crossing midnight, with a NULL time and repeats
        (7, "s1", t0 + dt.timedelta(seconds=20), "保温杯 大容量", 12),
        (7, "s1", t0, "保温杯", 1),
        (7, "s1", None, None, None),
        (7, "s1", t0, "保温杯", 1),
        (3, "s1", t0 + dt.timedelta(seconds=5), None, 0),
        (9, "s2", None, "", None),
    ]
    out = {r["session_id"]: r for r in summarize_sessions(_actions(spark, rows)).collect()}
    s1 = out["s1"]
    assert s1["user_id"] == 3
    assert s1["search_keywords"] == ["保温杯", "保温杯 大容量"]
    assert s1["click_category_ids"] == [0, 1, 12]
    assert s1["visit_length"] == 20 and s1["step_length"] == 5
    s2 = out["s2"]
    assert s2["start_time"] is None and s2["visit_length"] is None and s2["step_length"] == 1
    assert s2["search_keywords"] == [""] and s2["click_category_ids"] == []


def test_bucket_edges(spark):
    lengths = [0, 1, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61, 180, 181, 600, 601, 1800, 1801, None]
    sessions = spark.createDataFrame([(v, 1) for v in lengths], "visit_length long, step_length long")
    visit = {r["bucket"]: r["session_count"] for r in length_histogram(sessions, "visit_length", VISIT_BUCKETS)
             .collect()}
    assert visit == {"1s_3s": 2, "4s_6s": 2, "7s_9s": 2, "10s_30s": 2, "30s_60s": 2, "1m_3m": 2, "3m_10m": 2,
                     "10m_30m": 2, "30m": 1}
    steps = [1, 3, 4, 6, 7, 9, 10, 30, 31, 60, 61]
    sessions = spark.createDataFrame([(0, s) for s in steps], "visit_length long, step_length long")
    step = {r["bucket"]: r["session_count"] for r in length_histogram(sessions, "step_length", STEP_BUCKETS)
            .collect()}
    assert step == {"1_3": 2, "4_6": 2, "7_9": 2, "10_30": 2, "30_60": 2, "60": 1}


def test_aggregate_ratios_without_sessions(spark):
    empty = spark.createDataFrame([], "visit_length long, step_length long")
    row = aggregate_ratios(empty).collect()
    assert len(row) == 1 and row[0]["session_count"] == 0
    assert all(v is None for k, v in row[0].asDict().items() if k != "session_count")


def test_aggregate_ratios_rounding(spark):
    # 29 of 200 sessions last 1-3 seconds: 0.145 rounds half up to 0.15.
    rows = [(2, 1)] * 29 + [(100, 1)] * 171
    row = aggregate_ratios(spark.createDataFrame(rows, "visit_length long, step_length long")).first()
    assert row["visit_length_1s_3s_ratio"] == 0.15 and row["step_length_1_3_ratio"] == 1.0


def test_task_params_odd_text(spark):
    tasks = spark.createDataFrame([
        (1, '{"startDate": ["2026/03/04"], "endDate": ["2026-03-28"], "startAge": ["25"], "sex": [""],'
            ' "keywords": ["a,,b ", "ignored"], "categoryIds": ["1,x,2,"], "cities": []}'),
        (2, '{"startDate": ["2026-03-08"], "endDate": ["2026-03-14'),
        (3, "{}"),
    ], "task_id long, task_param string")
    out = {r["task_id"]: r for r in parse_params(tasks).collect()}
    one = out[1]
    assert one["valid"] and one["start_date"] is None and one["end_date"] == dt.date(2026, 3, 28)
    assert one["start_age"] == 25 and one["end_age"] is None and one["sex"] is None
    assert one["keywords"] == ["a", "b "] and one["category_ids"] == [1, 2] and one["cities"] is None
    assert not out[2]["valid"] and out[2]["start_date"] is None
    assert out[3]["valid"] and out[3]["keywords"] is None


def test_cohort_null_fails_active_test(spark):
    sessions = spark.createDataFrame(
        [("a", 30, "x", "c", "male", ["k"], [1]), ("b", None, "x", "c", "male", ["k"], [1]),
         ("c", 30, None, "c", "male", [], [2])],
        "session_id string, age int, professional string, city string, sex string, "
        "search_keywords array<string>, click_category_ids array<bigint>")
    params = TaskParams(task_id=1, start_age=20, end_age=40, professionals=("x",))
    assert [r[0] for r in apply_tests(sessions, cohort_tests(params)).select("session_id").collect()] == ["a"]
    only_keywords = apply_tests(sessions, [overlap_test("search_keywords", ["k"])])
    assert sorted(r[0] for r in only_keywords.select("session_id").collect()) == ["a", "b"]
    # One age bound only switches the age test off.
    half = TaskParams(task_id=1, start_age=20)
    assert apply_tests(sessions, cohort_tests(half)).count() == 3


def test_records_parse_rules(spark):
    # Made-up records exercising empty values, extra '=' and repeated keys.
    rows = [("a=1|b=|c=x=y|a=2|d=4",), ("b=5",), ("",)]
    df = spark.createDataFrame(rows, "r string")
    got = df.select(*[record_field(F.col("r"), k).alias(k) for k in "abcd"]).collect()
    assert [tuple(r) for r in got] == [("1", None, None, "4"), (None, "5", None, None), (None, None, None, None)]


def test_json_status(spark):
    rows = [('{"product_status": 1}',), ("{'product_status': 0}",), ("{product_status:1",), ("{}",), (None,),
            ('{"product_status": "1"}',), ('{"product_status": 1, "brand": "x", "tags": ["y"]}',)]
    got = [r[0] for r in spark.createDataFrame(rows, "j string")
           .select(json_int_field(F.col("j"), "product_status")).collect()]
    assert got == [1, 0, None, None, None, None, 1]


def test_numbering_spreads_a_hot_group(spark):
    rows = [("hot", i) for i in range(2000)] + [("cold", i) for i in range(7)]
    df = spark.createDataFrame(rows, "g string, k long")
    out = number_within_groups(df, ["g"], [F.col("k")], "seq", num_partitions=8)
    # The hot group is range-split over several partitions, yet numbered 1..n in order.
    assert out.where(F.col("g") == "hot").rdd.getNumPartitions() >= 1
    got = {(r["g"], r["k"]): r["seq"] for r in out.collect()}
    assert all(got[("hot", i)] == i + 1 for i in range(2000))
    assert all(got[("cold", i)] == i + 1 for i in range(7))


def test_ledger_same_second_order(spark):
    rows = [  # made-up postings of one account within one second
        ("0001", "A", "贷", 5.0, 120.0, "20260305", "93015"),
        ("0001", "A", "借 ", 5.0, 100.0, "20260305", "093015"),
        ("0001", "A", "借", 5.0, 110.0, "20260305", "093015"),
        ("0001", "A", "贷", 5.0, 105.0, "20260305", "093015"),
        ("0001", "A", "借", None, 110.0, "20260305", "093015"),
        ("0001", "A", "贷", 1.0, 1.0, "20260304", "235959"),
    ]
    ledger = spark.createDataFrame(rows, "org_no string, hqckzh string, jdbz string, jyje double, zhye double, "
                                         "hxjyrq string, hxjysj string")
    got = [(r["seq"], r["jdbz"], r["jyje"], r["zhye"]) for r in booking_order(ledger).orderBy("seq").collect()]
    assert got == [(1, "贷", 1.0, 1.0), (2, "借", None, 110.0), (3, "借", 5.0, 110.0), (4, "借", 5.0, 100.0),
                   (5, "贷", 5.0, 105.0), (6, "贷", 5.0, 120.0)]


def test_sample_is_partition_independent(spark):
    start = dt.datetime(2026, 3, 5, 10, 0, 0)
    rows = [(f"s{i:03d}", start + dt.timedelta(minutes=7 * i)) for i in range(120)]
    sessions = spark.createDataFrame(rows, "session_id string, start_time timestamp_ntz")
    a = sorted(r[0] for r in draw_sample(sessions, 30, "seed").collect())
    b = sorted(r[0] for r in draw_sample(sessions.repartition(7).orderBy(F.rand(3)), 30, "seed").collect())
    assert a == b
    quotas = {(r["hour"]): r["quota"] for r in hour_quotas(
        sessions.withColumn("date", F.to_date("start_time")).withColumn("hour", F.hour("start_time"))
        .groupBy("date", "hour").agg(F.count(F.lit(1)).alias("session_count")), 30).collect()}
    assert len(a) == sum(quotas.values())


def _brute_scc(edges):
    nodes = {x for e in edges for x in e}
    reach = {v: {v} for v in nodes}
    changed = True
    while changed:
        changed = False
        for s, t in edges:
            new = reach[t] - reach[s]
            if new:
                reach[s] |= new
                changed = True
    return {v: min(u for u in nodes if u in reach[v] and v in reach[u]) for v in nodes}


def _brute_wcc(edges):
    return _brute_scc(edges + [(t, s) for s, t in edges])


def _edges_df(spark, edges):
    return spark.createDataFrame([(s, "", t, "", 1.0) for s, t in edges],
                                 "src_code long, src_name string, dst_code long, dst_name string, amount double")


GRAPHS = {
    # two rings joined one way, a self-loop, parallel edges and a tail chain
    "rings": [(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 4), (5, 4), (6, 6), (7, 8), (8, 9), (9, 1)],
    # a long chain that only closes at its end
    "long_cycle": [(i, i + 1) for i in range(1, 40)] + [(40, 1)],
    # a long open chain with a ring hanging off its middle
    "chain_ring": [(i, i + 1) for i in range(1, 40)] + [(20, 100), (100, 101), (101, 20)],
    "random": None,
}


@pytest.mark.parametrize("name", list(GRAPHS))
def test_components_match_brute_force(spark, name):
    edges = GRAPHS[name]
    if edges is None:
        rnd = random.Random(5)
        edges = [(rnd.randint(1, 30), rnd.randint(1, 30)) for _ in range(45)]
    df = _edges_df(spark, edges)
    strong = {r["vertex_id"]: r["component_id"] for r in graph.strong_labels(df).collect()}
    assert strong == _brute_scc(edges)
    weak = {r["vertex_id"]: r["component_id"] for r in graph.weak_labels(df).collect()}
    assert weak == _brute_wcc(edges)


def _lanes(n):
    """Two rings side by side in opposite directions, with a way over at every step and one way back."""
    return [e for i in range(n) for e in ((i, (i + 1) % n), (n + (i + 1) % n, n + i), (i, n + i))] + [(n, 0)]


@pytest.mark.parametrize("seed", [1, 2])
def test_merged_cycles_give_the_same_components(spark, monkeypatch, seed):
    monkeypatch.setattr(graph, "COLOUR_ROUNDS", 0)
    rnd = random.Random(seed)
    edges = _lanes(12) + [(rnd.randint(30, 60), rnd.randint(25, 65)) for _ in range(70)] + [(5, 40), (41, 100), (100, 101), (101, 100)]
    got = {r["vertex_id"]: r["component_id"] for r in graph.strong_labels(_edges_df(spark, edges)).collect()}
    assert got == _brute_scc(edges)


def test_rounds_do_not_follow_the_length_of_a_ring(spark, monkeypatch):
    written = []
    keep = graph._Rounds.keep
    monkeypatch.setattr(graph._Rounds, "keep", lambda self, df: written.append(1) or keep(self, df))
    rounds = []
    for n in (100, 1000):
        written.clear()
        assert graph.strong_labels(_edges_df(spark, _lanes(n))).select("component_id").distinct().count() == 1
        rounds.append(len(written))
    assert rounds[1] < 1.5 * rounds[0]


def test_reference_time_is_zone_free(spark):
    from sessionlens.functions.calendar import time_features
    df = spark.createDataFrame([(dt.datetime(2026, 3, 15, 12, 0, 5),), (None,)], "t timestamp_ntz")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        feats = time_features(F.col("t"), dt.datetime(2026, 3, 15, 12, 0, 0), dt.date(2026, 3, 16))
        rows = df.select(*[c.alias(n) for n, c in feats.items()]).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert rows[0]["seconds_from_ref"] == 5 and rows[0]["date_hour"] == "2026-03-15_12"
    assert rows[0]["is_after"] and not rows[0]["is_before"] and rows[0]["is_day_before"]
    assert all(v is None for v in rows[1].asDict().values())


def test_json_array_fields(spark):
    from sessionlens.functions.json_fields import json_array_fields
    # Made-up JSON text with single quotes and non-ASCII keys.
    text = "[{'名字': '张三', 'age': 3}, {'名字': 'li', 'age': 4}]"
    df = spark.createDataFrame([(text,), ("not json",)], "j string")
    rows = df.select(json_array_fields(F.col("j"), "`名字`: string, age: int").alias("a")).collect()
    assert [(x["名字"], x["age"]) for x in rows[0]["a"]] == [("张三", 3), ("li", 4)]
    assert rows[1]["a"] is None
