"""How far each task's cohort gets: searching, clicking, ordering, paying."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.operators.cohort import all_of, cohort_tests
from sessionlens.operators.sessions import USER_ATTRIBUTES
from sessionlens.operators.tasks import TASK_PARAMS_SQL, TaskParams, all_task_params, tasks_of_day
from sessionlens.sources.actions import NORMALIZED_ACTIONS_SQL, load_actions
from sessionlens.tables import read_table

# The columns that tell each kind of action.
KINDS = {
    "search": ["search_keyword"],
    "click": ["click_category_id", "click_product_id"],
    "order": ["order_category_ids", "order_product_ids"],
    "pay": ["pay_category_ids", "pay_product_ids"],
}


def passes(task: TaskParams) -> Column:
    tests = all_of(cohort_tests(task))
    own = F.col("task_id") == F.lit(task.task_id)
    return own if tests is None else own & tests


def task_sessions(actions: DataFrame, users: DataFrame, tasks: list[TaskParams]) -> DataFrame:
    """Cohort sessions of every task, with a flag for each kind of action.

    The log is read once, whatever the number of tasks: it is first summed up
    by session and day, and only these rows are repeated for the tasks whose
    range holds the day. A range can therefore cut a session.
    """
    kinds = [F.max(reduce(or_, [F.col(c).isNotNull() for c in columns])).alias(kind) for kind, columns in KINDS.items()]
    days = actions.groupBy("session_id", "date").agg(
        F.min("user_id").alias("user_id"), F.collect_set("search_keyword").alias("search_keywords"),
        F.collect_set("click_category_id").alias("click_category_ids"), *kinds)
    sessions = days.withColumn("task_id", F.explode(tasks_of_day(tasks))).groupBy("session_id", "task_id").agg(
        F.min("user_id").alias("user_id"), F.flatten(F.collect_list("search_keywords")).alias("search_keywords"),
        F.flatten(F.collect_list("click_category_ids")).alias("click_category_ids"), *[F.max(kind).alias(kind) for kind in KINDS])
    return sessions.join(users.select("user_id", *USER_ATTRIBUTES), "user_id").where(reduce(or_, map(passes, tasks)))


def cohort_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid task, how many of its cohort's sessions search, click, order and pay, and their shares."""
    tasks = all_task_params(spark, folder)
    names = spark.createDataFrame([(t.task_id,) for t in tasks], "task_id long")
    if not tasks:
        tasks = [TaskParams(task_id=-1)]
    sessions = task_sessions(load_actions(spark, folder), read_table(spark, folder, "user_profiles"), tasks)
    counts = sessions.groupBy("task_id").agg(F.count(F.lit(1)).alias("session_count"),
                                             *[F.count_if(F.col(kind)).alias(f"{kind}_sessions") for kind in KINDS])
    columns = ["session_count", *[f"{kind}_sessions" for kind in KINDS]]
    whole = names.join(counts, "task_id", "left").select("task_id", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in columns])
    return whole.select("*", *[F.try_divide(f"{kind}_sessions", "session_count").alias(f"{kind}_share") for kind in KINDS])


# DuckDB statement for cross-checking cohort_funnel.
def _kind_sql(columns: list[str]) -> str:
    return f"bool_or({' OR '.join(f'{c} IS NOT NULL' for c in columns)})"


COHORT_FUNNEL_SQL = f"""
WITH p AS (SELECT * FROM ({TASK_PARAMS_SQL}) WHERE valid),
s AS (
  SELECT p.task_id, a.session_id, min(a.user_id) AS user_id, list(DISTINCT search_keyword) AS words,
    list(DISTINCT click_category_id) AS clicked, {', '.join(f'{_kind_sql(c)} AS {k}_seen' for k, c in KINDS.items())}
  FROM ({NORMALIZED_ACTIONS_SQL}) a JOIN p ON a.date >= coalesce(p.start_date, a.date) AND a.date <= coalesce(p.end_date, a.date)
  GROUP BY p.task_id, a.session_id),
c AS (
  SELECT s.* FROM s JOIN user_profiles u ON s.user_id = u.user_id JOIN p ON s.task_id = p.task_id
  WHERE (p.start_age IS NULL OR p.end_age IS NULL OR u.age BETWEEN p.start_age AND p.end_age)
    AND (p.professionals IS NULL OR list_contains(p.professionals, u.professional))
    AND (p.cities IS NULL OR list_contains(p.cities, u.city)) AND (p.sex IS NULL OR u.sex = p.sex)
    AND (p.keywords IS NULL OR list_has_any(s.words, p.keywords))
    AND (p.category_ids IS NULL OR list_has_any(s.clicked, p.category_ids))),
n AS (
  SELECT p.task_id, count(c.task_id) AS session_count, {', '.join(f'count(*) FILTER (WHERE {k}_seen) AS {k}_sessions' for k in KINDS)}
  FROM p LEFT JOIN c ON p.task_id = c.task_id GROUP BY p.task_id)
SELECT *, {', '.join(f'{k}_sessions / nullif(session_count, 0) AS {k}_share' for k in KINDS)} FROM n
"""
