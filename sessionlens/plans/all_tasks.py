"""Every valid analysis task at once, with the same results as one run for each.

The log is first summed up by session and day, and only these sums are repeated
for the tasks whose date range holds the day. The number of reads of the log
therefore doesn't depend on the number of tasks.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlens.context import fresh_dir
from sessionlens.functions.calendar import clock_seconds
from sessionlens.operators.funnel import passes
from sessionlens.operators.ranking import ACTION_DETAIL_COLUMNS, TOP_CATEGORIES, TOP_SESSIONS, count_session_categories
from sessionlens.operators.sampling import DEFAULT_SEED, SAMPLE_SIZE, draw_sample
from sessionlens.operators.sessions import USER_ATTRIBUTES, aggregate_ratios
from sessionlens.operators.tasks import TaskParams, all_task_params, tasks_of_day
from sessionlens.sources.actions import load_actions
from sessionlens.sources.result_store import append_run, new_run_id, publish_run, read_published
from sessionlens.tables import read_table


def cohorts(actions: DataFrame, users: DataFrame, tasks: list[TaskParams]) -> DataFrame:
    """Every task's cohort sessions, summed up over the days in its range."""
    days = actions.groupBy("session_id", "date").agg(
        F.min("user_id").alias("user_id"), F.collect_set("search_keyword").alias("search_keywords"),
        F.collect_set("click_category_id").alias("click_category_ids"), F.min("action_time").alias("start_time"),
        F.max("action_time").alias("end_time"), F.count(F.lit(1)).alias("step_length"))
    sessions = days.withColumn("task_id", F.explode(tasks_of_day(tasks))).groupBy("task_id", "session_id").agg(
        F.min("user_id").alias("user_id"),
        *[F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("search_keywords", "click_category_ids")],
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"), F.sum("step_length").alias("step_length"))
    sessions = sessions.withColumn("visit_length", clock_seconds(F.col("end_time")) - clock_seconds(F.col("start_time")))
    return sessions.join(users.select("user_id", *USER_ATTRIBUTES), "user_id").where(reduce(or_, map(passes, tasks)))


def best(rows: DataFrame, k: int, group: list[str], *order) -> DataFrame:
    """The first ``k`` rows of each group, with their rank."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= k)


def store_all_tasks(spark: SparkSession, folder: str, tasks: list[TaskParams], store: str,
                    n: int = SAMPLE_SIZE, seed: str = DEFAULT_SEED) -> dict[str, DataFrame]:
    """Store the five result tables of all ``tasks`` as one run and return them as read back.

    The cohorts and all that is bounded by the number of tasks are written
    once to the shared folder and reread, for use in several results.
    """
    def kept(df: DataFrame, label: str) -> DataFrame:
        path = fresh_dir(spark, label)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    actions = load_actions(spark, folder).where(F.col("date").isNotNull())
    sessions = kept(cohorts(actions, read_table(spark, folder, "user_profiles"), tasks), "cohorts")
    names = spark.createDataFrame([(t.task_id,) for t in tasks], "task_id long")
    shares = names.join(aggregate_ratios(sessions, "task_id"), "task_id", "left").fillna(0, ["session_count"])
    extract = kept(draw_sample(sessions, n, seed, "task_id").select("task_id", "session_id", "start_time", "search_keywords", "click_category_ids"), "samples")

    kinds = ["click_count", "order_count", "pay_count"]
    by_day = count_session_categories(actions, "date").withColumn("task_id", F.explode(tasks_of_day(tasks)))
    counts = kept(by_day.join(sessions.select("task_id", "session_id"), ["task_id", "session_id"], "left_semi")
                  .groupBy("task_id", "category_id", "session_id").agg(*[F.sum(c).alias(c) for c in kinds]), "session-categories")
    totals = counts.groupBy("task_id", "category_id").agg(*[F.sum(c).alias(c) for c in kinds])
    categories = kept(best(totals, TOP_CATEGORIES, ["task_id"], *map(F.desc, kinds), "category_id").drop("rank"), "top-categories")
    # Ten categories for each task.
    clicks = counts.where("click_count > 0").join(F.broadcast(categories.select("task_id", "category_id")), ["task_id", "category_id"], "left_semi")
    top = kept(best(clicks, TOP_SESSIONS, ["task_id", "category_id"], F.desc("click_count"), "session_id")
               .select("task_id", "category_id", "session_id", "click_count"), "top-sessions")

    # At most n sampled and a hundred top sessions for each task; one in both has its actions listed twice.
    listed = extract.select("task_id", "session_id", F.lit("sample").alias("why")).union(top.select("task_id", "session_id", F.lit("top"))).distinct()
    detail = actions.join(F.broadcast(listed), "session_id").where(F.array_contains(tasks_of_day(tasks), F.col("task_id")))
    results = {"session_aggr_stat": shares, "session_random_extract": extract, "top_ten_category": categories,
               "top_ten_session": top, "session_detail": detail.select("task_id", *ACTION_DETAIL_COLUMNS)}
    run_id = new_run_id()
    for table, df in results.items():
        append_run(df, store, table, run_id)
    publish_run(spark, store, [t.task_id for t in tasks], run_id)
    return {table: read_published(spark, store, table, df.schema).join(F.broadcast(names), "task_id", "left_semi") for table, df in results.items()}


def run_all_tasks(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Run every valid task and report, for each, its sessions, samples, top categories and stored rows."""
    tasks = all_task_params(spark, folder)
    if not tasks:
        return spark.createDataFrame([], "task_id long, session_count long, sampled_session_count long, top_category_ids array<long>, "
                                         "top_session_count long, detail_count long")
    stored = store_all_tasks(spark, folder, tasks, store or fresh_dir(spark, "task-results"))

    def rows(table: str, name: str) -> DataFrame:
        return stored[table].groupBy("task_id").agg(F.count(F.lit(1)).alias(name))

    # Rank order, by the same keys as the ranking; the negated counts sort the highest first.
    ranked = F.array_sort(F.collect_list(F.struct(-F.col("click_count"), -F.col("order_count"), -F.col("pay_count"), "category_id")))
    categories = stored["top_ten_category"].groupBy("task_id").agg(ranked.getField("category_id").alias("top_category_ids"))
    out = stored["session_aggr_stat"].select("task_id", "session_count")
    for part in (rows("session_random_extract", "sampled_session_count"), categories,
                 rows("top_ten_session", "top_session_count"), rows("session_detail", "detail_count")):
        out = out.join(part, "task_id", "left")
    return (out.fillna(0, ["sampled_session_count", "top_session_count", "detail_count"])
            .withColumn("top_category_ids", F.coalesce("top_category_ids", F.array().cast("array<long>"))))
