"""One analysis task end to end: its cohort, five result tables and their storage.

The task's cohort sessions and in-range cohort actions are computed once and
persisted; the five results are derived from them:

    actions -> sessions -> filter      -> session_aggr_stat
                         -> per hour    -> quotas -> session_random_extract
    cohort actions -> category counts   -> top_ten_category
                   -> clicks per top category and session -> top_ten_session
    sample and top sessions -> their actions -> session_detail
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sessionlens.context import fresh_dir
from sessionlens.operators.cohort import task_detail_sql, task_sessions_sql
from sessionlens.operators.ranking import (ACTION_DETAIL_COLUMNS, TaskDetail, tag, task_detail,
                                           task_top_categories_sql, task_top_session_detail_sql,
                                           task_top_sessions_sql)
from sessionlens.operators.sampling import DEFAULT_SEED, SAMPLE_SIZE, draw_sample, sample_sql, task_sample_sql
from sessionlens.operators.sessions import aggregate_ratios, aggregate_ratios_sql
from sessionlens.operators.tasks import DEFAULT_TASK_ID, load_task_params
from sessionlens.sources.result_store import append_run, new_run_id, publish_run, read_published

RESULT_TABLES = ["session_aggr_stat", "session_random_extract", "top_ten_category", "top_ten_session",
                 "session_detail"]


def aggr_stat(detail: TaskDetail) -> DataFrame:
    return tag(aggregate_ratios(detail.sessions), detail.params.task_id)


def random_extract(detail: TaskDetail, n: int = SAMPLE_SIZE, seed: str = DEFAULT_SEED) -> DataFrame:
    sample = draw_sample(detail.sessions, n, seed)
    return tag(sample.select("session_id", "start_time", "search_keywords", "click_category_ids"),
               detail.params.task_id)


def sessions_detail(detail: TaskDetail, sample: DataFrame) -> DataFrame:
    """Actions of the sampled sessions, then actions of the top sessions (each half once)."""
    # Both id sets are bounded: at most n sampled and 10 x 10 ranked sessions.
    return tag(detail.actions_of(sample).unionByName(detail.top_session_detail()), detail.params.task_id)


def task_results(detail: TaskDetail, extract: DataFrame) -> dict[str, DataFrame]:
    """The five result tables of a task, given its drawn sample."""
    task_id = detail.params.task_id
    return {
        "session_aggr_stat": aggr_stat(detail),
        "session_random_extract": extract,
        "top_ten_category": tag(detail.top_categories(), task_id),
        "top_ten_session": tag(detail.top_sessions(), task_id),
        "session_detail": sessions_detail(detail, extract),
    }


def session_aggr_stat(spark: SparkSession, folder: str, task_id: int = DEFAULT_TASK_ID) -> DataFrame:
    """Share of the task's cohort sessions in each visit-length and step-length bucket."""
    return aggr_stat(task_detail(spark, folder, task_id))


def session_detail(spark: SparkSession, folder: str, task_id: int = DEFAULT_TASK_ID,
                   n: int = SAMPLE_SIZE, seed: str = DEFAULT_SEED) -> DataFrame:
    """All actions of the task's sampled sessions and of its top sessions."""
    detail = task_detail(spark, folder, task_id)
    return sessions_detail(detail, random_extract(detail, n, seed))


def store_task(spark: SparkSession, folder: str, task_id: int, store: str,
               n: int = SAMPLE_SIZE, seed: str = DEFAULT_SEED) -> dict[str, StructType]:
    """Compute the task's five result tables, store them as one published run.

    The task is read and validated before anything is written, so an unknown
    task or invalid parameters fail the job with the store unchanged. The
    cohort sessions, cohort actions and the sample feed several outputs and
    are persisted (spilling to disk) for the run.
    """
    params = load_task_params(spark, folder, task_id)
    detail = TaskDetail(spark, folder, params)
    detail.sessions = detail.sessions.persist(StorageLevel.MEMORY_AND_DISK)
    detail.session_categories = detail.session_categories.persist(StorageLevel.MEMORY_AND_DISK)
    extract = random_extract(detail, n, seed).persist(StorageLevel.MEMORY_AND_DISK)
    run_id = new_run_id()
    try:
        results = task_results(detail, extract)
        for table, df in results.items():
            append_run(df, store, table, run_id)
        publish_run(spark, store, [task_id], run_id)
    finally:
        for df in (extract, detail.session_categories, detail.sessions):
            df.unpersist()
    return {table: df.schema for table, df in results.items()}


def run_task(spark: SparkSession, folder: str, task_id: int, store: str,
             n: int = SAMPLE_SIZE, seed: str = DEFAULT_SEED) -> DataFrame:
    """Store the task's result tables and return the rows stored per table."""
    schemas = store_task(spark, folder, task_id, store, n, seed)
    return stored_counts(spark, store, [task_id], schemas)


def stored_counts(spark: SparkSession, store: str, task_ids: Sequence[int], schemas) -> DataFrame:
    """Rows of each result table stored for each task (0 when none)."""
    grid = spark.createDataFrame([(int(t), table) for t in dict.fromkeys(task_ids) for table in RESULT_TABLES],
                                 "task_id long, result_table string")
    counts = None
    for table in RESULT_TABLES:
        c = (read_published(spark, store, table, schemas[table]).groupBy("task_id").count()
             .select("task_id", F.lit(table).alias("result_table"), F.col("count").alias("row_count")))
        counts = c if counts is None else counts.unionByName(c)
    return (grid.join(counts, ["task_id", "result_table"], "left")
            .select("task_id", "result_table", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))


def run_session_task(spark: SparkSession, folder: str, task_id: int = DEFAULT_TASK_ID,
                     store: str | None = None) -> DataFrame:
    """Run one analysis task end to end and report the rows written per result table."""
    return run_task(spark, folder, task_id, store or fresh_dir(spark, "task-results"))


def write_task_results(spark: SparkSession, folder: str, task_ids: Sequence[int] = (6, 11, 6, 3),
                       store: str | None = None) -> DataFrame:
    """Run the tasks in order into one store and report what is stored per task and table."""
    store = store or fresh_dir(spark, "task-results")
    schemas = None
    for task_id in task_ids:
        schemas = store_task(spark, folder, task_id, store)
    return stored_counts(spark, store, list(task_ids), schemas)


# DuckDB statements for cross-checking the task results.
def task_aggr_stat_sql(task_id: int) -> str:
    return f"SELECT CAST({int(task_id)} AS BIGINT) AS task_id, * FROM ({aggregate_ratios_sql(task_sessions_sql(task_id))})"


def task_session_detail_sql(task_id: int) -> str:
    cols = ", ".join(ACTION_DETAIL_COLUMNS)
    sampled = f"""
SELECT CAST({int(task_id)} AS BIGINT) AS task_id, {cols} FROM ({task_detail_sql(task_id)})
WHERE session_id IN (SELECT session_id FROM ({sample_sql(task_sessions_sql(task_id))}))"""
    return f"{sampled} UNION ALL {task_top_session_detail_sql(task_id)}"


SESSION_AGGR_STAT_SQL = task_aggr_stat_sql(DEFAULT_TASK_ID)
SESSION_DETAIL_SQL = task_session_detail_sql(DEFAULT_TASK_ID)


def task_result_counts_sql(task_ids: Sequence[int]) -> str:
    """Rows per result table for each distinct task in ``task_ids``."""
    parts = []
    for t in dict.fromkeys(int(t) for t in task_ids):
        tables = {
            "session_aggr_stat": task_aggr_stat_sql(t),
            "session_random_extract": task_sample_sql(t),
            "top_ten_category": task_top_categories_sql(t),
            "top_ten_session": task_top_sessions_sql(t),
            "session_detail": task_session_detail_sql(t),
        }
        parts += [f"SELECT CAST({t} AS BIGINT) AS task_id, '{name}' AS result_table, "
                  f"CAST(count(*) AS BIGINT) AS row_count FROM ({sql})" for name, sql in tables.items()]
    return " UNION ALL ".join(parts)


RUN_SESSION_TASK_SQL = task_result_counts_sql([DEFAULT_TASK_ID])
WRITE_TASK_RESULTS_SQL = task_result_counts_sql([6, 11, 6, 3])
