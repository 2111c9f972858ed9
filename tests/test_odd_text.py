"""Odd times, lists and JSON texts, in two time zones; all rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sessionlens.context import fresh_dir
from sessionlens.functions.calendar import clock_seconds, time_features
from sessionlens.functions.json_fields import json_int_field
from sessionlens.functions.parsing import parse_action_time, parse_day, parse_id_list
from sessionlens.operators.cohort import cohort_tests, apply_tests
from sessionlens.operators.log_audit import has_bad_piece
from sessionlens.operators.numbering import number_within_groups
from sessionlens.operators.records import encode_sessions
from sessionlens.operators.staff import grade_band
from sessionlens.operators.tasks import TaskParams, parse_params
from sessionlens.schemas import USER_PROFILES
from sessionlens.sources.delimited import read_delimited, write_delimited


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def one(spark, text, column):
    return spark.createDataFrame([(text,)], "t string").select(column(F.col("t")).cast("string").alias("x")).first()["x"]


@pytest.mark.parametrize("text, want", [
    ("2026-03-02 9:05:00", "2026-03-02 09:05:00"), ("2026-03-08 02:30:00", "2026-03-08 02:30:00"),
    ("2026-03-02 10:00:60", None), ("2026-03-02 10:00:00\n", None), ("2026-02-30 10:00:00", None), ("n/a", None)])
def test_action_times(spark, zone, text, want):
    assert one(spark, text, parse_action_time) == want


def test_days_and_lists(spark, zone):
    assert one(spark, "2026-03-02\n", parse_day) is None
    assert one(spark, "5,\t36, 7 ,x8,", parse_id_list) == "[5, 36, 7]"


def test_lengths_ignore_clock_changes(spark, zone):
    row = spark.createDataFrame([("2026-03-08 1:59:50", "2026-03-08 2:00:10")], "a string, b string").select(
        (clock_seconds(parse_action_time("b")) - clock_seconds(parse_action_time("a"))).alias("length"),
        *[c.alias(n) for n, c in time_features(parse_action_time("b"), dt.datetime(2026, 3, 8)).items()]).first()
    assert (row["length"], row["time_text"], row["date_hour"], row["seconds_from_ref"]) == (20, "02:00:10", "2026-03-08_02", 7210)


def test_only_whole_json_objects_count(spark):
    texts = ["{}", '{"sex": ["male"]}', '{"sex": ["male"]} x', "{'sex': ['male']}", "[]", "{}, {}", "7", None]
    rows = parse_params(spark.createDataFrame(list(enumerate(texts)), "task_id long, task_param string")).collect()
    assert [r["valid"] for r in sorted(rows, key=lambda r: r["task_id"])] == [True, True] + [False] * 6
    assert one(spark, "{'product_status': 1}", lambda c: json_int_field(c, "product_status")) == "1"
    for text in ('{"product_status": 1} x', '{"product_status": 1}] x [', '{"product_status": 1},0]', '{"product_status": 1},0] x ['):
        assert one(spark, text, lambda c: json_int_field(c, "product_status")) is None


def test_empty_parameter_list_passes_no_session(spark):
    sessions = spark.createDataFrame([(30, "a", "b", "male", ["x"], [1])], "age int, professional string, city string, sex string, search_keywords array<string>, click_category_ids array<long>")
    assert apply_tests(sessions, cohort_tests(TaskParams(1))).count() == 1
    assert apply_tests(sessions, cohort_tests(TaskParams(1, category_ids=()))).count() == 0


def test_replaced_value_may_hold_the_separator(spark):
    sessions = spark.createDataFrame([("s", ["a|b"], [1], 5, 2, dt.datetime(2026, 3, 2, 9))],
                                     "session_id string, search_keywords array<string>, click_category_ids array<long>, visit_length long, step_length long, start_time timestamp_ntz")
    record = encode_sessions(sessions, "search_keywords", "new").first()["record"]
    assert record == "session_id=s|search_keywords=new|click_category_ids=1|visit_length=5|step_length=2|start_time=2026-03-02 09:00:00"


def test_numbering_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(400_000).select(F.lit("hot").alias("g"), (F.col("id") * 7919 % 400_000).alias("k"), F.when(F.col("id") == 5, float("nan")).otherwise(1.0).alias("other"))
        out = number_within_groups(rows, ["g"], [F.col("k")], num_partitions=8)
        assert out.where("seq <> k + 1").count() == 0 and out.count() == 400_000
        assert out.where(F.isnan("other")).count() == 1
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")


def test_bands_join_by_key(spark):
    staff = spark.createDataFrame([(700.0,), (701.0,), (1200.0,), (1300.0,), (9_000_000.0,), (None,)], "sal double")
    grades = spark.createDataFrame([(1, 700.0, 1200.0), (2, 1201.0, 1e9), (3, -5.0, 0.5)], "grade int, losal double, hisal double")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = grade_band(staff, grades)
        assert "Cartesian" not in joined._jdf.queryExecution().toString()
        assert sorted(tuple(r) for r in joined.collect()) == [(701.0, 1), (1300.0, 2), (9_000_000.0, 2)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_empty_id_lists_are_not_bad_outside_ansi_mode(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    assert [one(spark, text, lambda c: has_bad_piece("t")) for text in ("", "1,x", "1,2")] == ["false", "true", "false"]
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_delimited_text_keeps_carriage_returns(spark):
    users = spark.createDataFrame([(1, "a\rb", None, 5, "\r", "", "x\r\r")], USER_PROFILES)
    path = fresh_dir(spark, "carriage-returns")
    write_delimited(users, path)
    assert read_delimited(spark, path, USER_PROFILES).collect() == users.collect()
