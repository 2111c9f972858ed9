"""Cohort filters over session summaries joined with user attributes.

Each filter is a plain predicate. An absent parameter (None, or an empty
list or text) switches its test off; a NULL session value fails a test that
is on. The predicates are built on the driver from literal parameters, so
Catalyst folds inactive tests away and pushes user-attribute tests below the
join into the user-table scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.operators.sessions import (SESSIONS_WITH_USERS_SQL, join_users, sessions_with_users,
                                            sessions_with_users_sql, summarize_sessions)
from sessionlens.operators.tasks import DEFAULT_TASK_ID, TASK_PARAMS_SQL, TaskParams, load_task_params
from sessionlens.sources.actions import NORMALIZED_ACTIONS_SQL, load_actions
from sessionlens.tables import read_table


def age_test(lo: int | None, hi: int | None) -> Column | None:
    if lo is None or hi is None:
        return None
    return F.col("age").between(F.lit(lo), F.lit(hi))


def value_in_test(column: str, values: Sequence[str] | None) -> Column | None:
    if values is None:
        return None
    return F.col(column).isin(list(values))


def equals_test(column: str, value: str | None) -> Column | None:
    if value is None or value == "":
        return None
    return F.col(column) == F.lit(value)


def overlap_test(column: str, values: Sequence | None) -> Column | None:
    """The session's array shares an element with ``values`` (whole-value match)."""
    if values is None:
        return None
    wanted = list(values)
    return F.coalesce(F.exists(F.col(column), lambda x: x.isin(wanted)), F.lit(False))


def all_of(tests: list[Column | None]) -> Column | None:
    active = [t for t in tests if t is not None]
    if not active:
        return None
    out = active[0]
    for t in active[1:]:
        out = out & t
    return out


def apply_tests(df: DataFrame, tests: list[Column | None]) -> DataFrame:
    predicate = all_of(tests)
    # A NULL predicate value drops the row, so missing data fails active tests.
    return df if predicate is None else df.where(predicate)


def cohort_tests(params: TaskParams) -> list[Column | None]:
    return [
        age_test(params.start_age, params.end_age),
        value_in_test("professional", params.professionals),
        value_in_test("city", params.cities),
        equals_test("sex", params.sex),
        overlap_test("search_keywords", params.keywords),
        overlap_test("click_category_ids", params.category_ids),
    ]


def task_actions(spark: SparkSession, folder: str, params: TaskParams) -> DataFrame:
    """Normalized actions of the task's day partitions (a missing bound is open, but the day must be valid)."""
    return load_actions(spark, folder, params.start_date, params.end_date).where(F.col("date").isNotNull())


def cohort_sessions(spark: SparkSession, folder: str, params: TaskParams,
                    actions: DataFrame | None = None) -> DataFrame:
    """Sessions of the task's range whose user passes every active cohort test."""
    if actions is None:
        actions = task_actions(spark, folder, params)
    sessions = join_users(summarize_sessions(actions), read_table(spark, folder, "user_profiles"))
    return apply_tests(sessions, cohort_tests(params))


def cohort_actions(actions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Actions of the passing sessions, repeats kept (a semi-join on session_id)."""
    return actions.join(sessions.select("session_id"), "session_id", "left_semi").select(actions.columns)


def filter_sessions(spark: SparkSession, folder: str, task_id: int = DEFAULT_TASK_ID) -> DataFrame:
    """A task's sessions that match all of its active cohort filters."""
    return cohort_sessions(spark, folder, load_task_params(spark, folder, task_id))


def filtered_session_actions(spark: SparkSession, folder: str, task_id: int = DEFAULT_TASK_ID) -> DataFrame:
    """Every in-range action of the sessions that pass the task's filters."""
    params = load_task_params(spark, folder, task_id)
    actions = task_actions(spark, folder, params)
    return cohort_actions(actions, cohort_sessions(spark, folder, params, actions))


def filter_age_range(spark: SparkSession, folder: str, lo: int | None = 25, hi: int | None = 40) -> DataFrame:
    """Sessions whose user's age lies in ``[lo, hi]``; a missing bound turns the test off."""
    return apply_tests(sessions_with_users(spark, folder), [age_test(lo, hi)])


def filter_professions(spark: SparkSession, folder: str,
                       professions: Sequence[str] | None = ("engineer", "teacher", "程序员")) -> DataFrame:
    """Sessions whose user's profession is one of the given texts (exact match)."""
    return apply_tests(sessions_with_users(spark, folder), [value_in_test("professional", professions or None)])


def filter_cities(spark: SparkSession, folder: str,
                  cities: Sequence[str] | None = ("Riverton", "Lakeside", "北岭")) -> DataFrame:
    """Sessions whose user's city is one of the given texts (exact match)."""
    return apply_tests(sessions_with_users(spark, folder), [value_in_test("city", cities or None)])


def filter_sex(spark: SparkSession, folder: str, sex: str | None = "female") -> DataFrame:
    """Sessions whose user's sex equals the given text exactly."""
    return apply_tests(sessions_with_users(spark, folder), [equals_test("sex", sex)])


def filter_keywords(spark: SparkSession, folder: str,
                    keywords: Sequence[str] | None = ("保温杯", "laptop stand", "mouse")) -> DataFrame:
    """Sessions that searched for any of the given keywords (whole values)."""
    return apply_tests(sessions_with_users(spark, folder), [overlap_test("search_keywords", keywords or None)])


def filter_clicked_categories(spark: SparkSession, folder: str,
                              category_ids: Sequence[int] | None = (0, 40, 44)) -> DataFrame:
    """Sessions that clicked any of the given categories."""
    return apply_tests(sessions_with_users(spark, folder), [overlap_test("click_category_ids", category_ids or None)])



# DuckDB statements for cross-checking the cohort jobs.
def _list_test_sql(values_sql: str, test_sql: str) -> str:
    return f"({values_sql} IS NULL OR {test_sql})"


def task_actions_sql(task_id: int) -> str:
    """Normalized actions in the date range of ``task_id``."""
    return f"""
SELECT a.* FROM ({NORMALIZED_ACTIONS_SQL}) a,
  (SELECT * FROM ({TASK_PARAMS_SQL}) WHERE task_id = {int(task_id)} AND valid) p
WHERE a.date IS NOT NULL AND (p.start_date IS NULL OR a.date >= p.start_date)
  AND (p.end_date IS NULL OR a.date <= p.end_date)"""


def task_sessions_sql(task_id: int) -> str:
    """filter_sessions for ``task_id``: the task's in-range sessions passing its active tests."""
    return f"""
SELECT s.* FROM ({sessions_with_users_sql(task_actions_sql(task_id))}) s,
  (SELECT * FROM ({TASK_PARAMS_SQL}) WHERE task_id = {int(task_id)} AND valid) p
WHERE (p.start_age IS NULL OR p.end_age IS NULL OR s.age BETWEEN p.start_age AND p.end_age)
  AND {_list_test_sql('p.professionals', 'list_contains(p.professionals, s.professional)')}
  AND {_list_test_sql('p.cities', 'list_contains(p.cities, s.city)')}
  AND (p.sex IS NULL OR s.sex = p.sex)
  AND {_list_test_sql('p.keywords', 'len(list_intersect(s.search_keywords, p.keywords)) > 0')}
  AND {_list_test_sql('p.category_ids', 'len(list_intersect(s.click_category_ids, p.category_ids)) > 0')}
"""


def task_detail_sql(task_id: int) -> str:
    """filtered_session_actions for ``task_id``."""
    return f"""
SELECT * FROM ({task_actions_sql(task_id)})
WHERE session_id IN (SELECT session_id FROM ({task_sessions_sql(task_id)}))
"""


def _filter_sql(condition: str) -> str:
    return f"SELECT * FROM ({SESSIONS_WITH_USERS_SQL}) s WHERE {condition}"


FILTER_SESSIONS_SQL = task_sessions_sql(DEFAULT_TASK_ID)
FILTERED_SESSION_ACTIONS_SQL = task_detail_sql(DEFAULT_TASK_ID)
FILTER_AGE_RANGE_SQL = _filter_sql("s.age BETWEEN 25 AND 40")
FILTER_PROFESSIONS_SQL = _filter_sql("s.professional IN ('engineer', 'teacher', '程序员')")
FILTER_CITIES_SQL = _filter_sql("s.city IN ('Riverton', 'Lakeside', '北岭')")
FILTER_SEX_SQL = _filter_sql("s.sex = 'female'")
FILTER_KEYWORDS_SQL = _filter_sql("len(list_intersect(s.search_keywords, ['保温杯', 'laptop stand', 'mouse'])) > 0")
FILTER_CLICKED_CATEGORIES_SQL = _filter_sql(
    "len(list_intersect(s.click_category_ids, [CAST(0 AS BIGINT), 40, 44])) > 0")
