"""Page conversion and product reports for every task that asks for one.

People set report tasks up by hand, so there are few. Their date ranges become
literals of one pass over the log, whatever the number of tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from sessionlens.functions.json_fields import json_object
from sessionlens.functions.parsing import parse_id_list
from sessionlens.operators.page_flow import next_pages
from sessionlens.operators.products import product_status
from sessionlens.operators.tasks import date_sql, first_sql, first_value, int_list_sql, parse_params, tasks_of_day
from sessionlens.sources.actions import NORMALIZED_ACTIONS_SQL, load_actions
from sessionlens.tables import read_table

TOP_PRODUCTS = 10


def tasks_of_type(tasks: DataFrame, task_type: str) -> list[Row]:
    """task_id, start_date, end_date and page_flow of the valid tasks of one type."""
    chosen = tasks.where(F.col("task_type") == F.lit(task_type))
    flow = parse_id_list(first_value(json_object(F.col("task_param"), "map<string,string>"), "targetPageFlow"))
    return (parse_params(chosen).where("valid").select("task_id", "start_date", "end_date")
            .join(chosen.select("task_id", flow.alias("page_flow")), "task_id").dropDuplicates(["task_id"]).collect())


def page_conversion(actions: DataFrame, tasks: list[Row]) -> DataFrame:
    """How often visitors take each step of every task's page flow.

    A task sees only the actions in its range, which may cut a session; so each
    task has its own sessions, of narrow rows.
    """
    flows = [(t["task_id"], i + 1, *pair) for t in tasks for i, pair in enumerate(zip((t["page_flow"] or [])[:-1], (t["page_flow"] or [])[1:]))]
    steps = actions.sparkSession.createDataFrame(flows, "task_id long, step int, from_page_id long, to_page_id long")
    flowing = {task_id for task_id, *_ in flows}
    seen = actions.select("session_id", "action_time", "page_id", F.explode(tasks_of_day([t for t in tasks if t["task_id"] in flowing])).alias("task_id"))
    moves = (next_pages(seen, "task_id", "session_id").groupBy("task_id", "from_page_id", F.col("next.page_id").alias("next_page_id"))
             .agg(F.count(F.lit(1)).alias("n")))
    counts = steps.join(moves, ["task_id", "from_page_id"], "left").groupBy(*steps.columns).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("visit_count"),
        F.coalesce(F.sum(F.when(F.col("next_page_id") == F.col("to_page_id"), F.col("n"))), F.lit(0)).alias("transition_count"))
    return counts.select("task_id", "step", "from_page_id", "to_page_id", "visit_count", "transition_count",
                         F.try_divide("transition_count", "visit_count").alias("convert_rate"))


def run_page_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """For every page task, visits and conversions of each step of its target page flow."""
    return page_conversion(load_actions(spark, folder), tasks_of_type(read_table(spark, folder, "report_tasks"), "page"))


def top_products(actions: DataFrame, users: DataFrame, products: DataFrame, tasks: list[Row]) -> DataFrame:
    """The most clicked products of each city for every task.

    Clicks are counted by day, user and product before they meet the users, and
    by day, city and product before they are repeated for the tasks.
    """
    clicks = actions.where(F.col("click_product_id").isNotNull()).groupBy("date", "user_id", "click_product_id").agg(F.count(F.lit(1)).alias("n"))
    daily = (clicks.join(users.where("city <> ''").select("user_id", "city"), "user_id")
             .groupBy("date", "city", F.col("click_product_id").alias("product_id")).agg(F.sum("n").alias("n")))
    counts = (daily.select(F.explode(tasks_of_day(tasks)).alias("task_id"), "city", "product_id", "n")
              .groupBy("task_id", "city", "product_id").agg(F.sum("n").alias("click_count")))
    best_first = Window.partitionBy("task_id", "city").orderBy(F.desc("click_count"), "product_id")
    ranked = counts.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= TOP_PRODUCTS)
    named = products.select("product_id", "product_name").join(product_status(products), "product_id")
    return ranked.join(named, "product_id", "left").select(
        "task_id", "city", "rank", "product_id", "click_count", "product_name", "product_status")


def run_product_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """For every product task, the ten most clicked products of each city, with name and sales status."""
    tables = [read_table(spark, folder, name) for name in ("user_profiles", "product_catalog", "report_tasks")]
    return top_products(load_actions(spark, folder), *tables[:2], tasks_of_type(tables[2], "product"))


# DuckDB statements for cross-checking both reports.
def _tasks_sql(task_type: str) -> str:
    return f"""
  SELECT task_id, {date_sql(first_sql('startDate'))} AS start_date, {date_sql(first_sql('endDate'))} AS end_date,
    {int_list_sql(first_sql('targetPageFlow'))} AS flow
  FROM (SELECT *, json_type(CASE WHEN json_valid(task_param) THEN task_param END) = 'OBJECT' AS valid FROM report_tasks)
  WHERE valid AND task_type = '{task_type}'"""


_IN_RANGE_SQL = "a.date >= coalesce(t.start_date, a.date) AND a.date <= coalesce(t.end_date, a.date)"

RUN_PAGE_TASKS_SQL = f"""
WITH t AS ({_tasks_sql('page')}),
s AS (SELECT task_id, CAST(i AS INTEGER) AS step, flow[i] AS from_page_id, flow[i + 1] AS to_page_id
      FROM (SELECT task_id, flow, unnest(range(1, len(flow))) AS i FROM t)),
m AS (SELECT t.task_id, page_id, lead(page_id) OVER (PARTITION BY t.task_id, session_id ORDER BY action_time, page_id) AS next
      FROM ({NORMALIZED_ACTIONS_SQL}) a JOIN t ON {_IN_RANGE_SQL} WHERE action_time IS NOT NULL)
SELECT s.task_id, step, from_page_id, to_page_id, count(m.task_id) AS visit_count, count(*) FILTER (WHERE next = to_page_id) AS transition_count,
  count(*) FILTER (WHERE next = to_page_id) / nullif(count(m.task_id), 0) AS convert_rate
FROM s LEFT JOIN m ON s.task_id = m.task_id AND from_page_id = page_id GROUP BY s.task_id, step, from_page_id, to_page_id
"""

RUN_PRODUCT_TASKS_SQL = f"""
WITH t AS ({_tasks_sql('product')}),
c AS (SELECT t.task_id, city, click_product_id AS product_id, count(*) AS click_count
      FROM ({NORMALIZED_ACTIONS_SQL}) a JOIN t ON {_IN_RANGE_SQL} JOIN user_profiles u ON a.user_id = u.user_id
      WHERE click_product_id IS NOT NULL AND city <> '' GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY task_id, city ORDER BY click_count DESC, product_id) AS INTEGER) AS rank FROM c),
p AS (SELECT product_id, product_name, replace(extend_info, '''', '"') AS js FROM product_catalog)
SELECT task_id, city, rank, r.product_id, click_count, product_name,
  CASE WHEN json_valid(js) AND json_type(js, '$.product_status') IN ('UBIGINT', 'BIGINT')
       THEN try_cast(json_extract(js, '$.product_status') AS INTEGER) END AS product_status
FROM r LEFT JOIN p ON r.product_id = p.product_id WHERE rank <= {TOP_PRODUCTS}
"""
