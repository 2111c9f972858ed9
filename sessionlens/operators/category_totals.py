"""Clicks, orders and payments by day, city and category, with every subtotal."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.sources.actions import NORMALIZED_ACTIONS_SQL, load_actions
from sessionlens.tables import read_table

LEVELS = ["date", "city", "category_id"]
MARKS = ["all_dates", "all_cities", "all_categories"]
KINDS = ["click_count", "order_count", "pay_count"]


def category_totals(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Counts of every kind and of different users for each choice of day, city and category, over normalized actions.

    A column summed over is NULL and its mark true, which tells it from an
    unknown city. Occurrences are first counted by day, user and category, and
    only these rows meet the users' cities and are repeated for the levels. A
    user then has one row a group before users are counted, so no task holds a
    group's users, not even those of the grand total.
    """
    lists = F.array(F.array("click_category_id"), "order_category_ids", "pay_category_ids")
    found = (actions.where(F.col("date").isNotNull()).select("date", "user_id", F.posexplode(lists).alias("kind", "ids"))
             .select("date", "user_id", "kind", F.explode("ids").alias("category_id")).where(F.col("category_id").isNotNull()))
    daily = found.groupBy("date", "user_id", "category_id").agg(*[F.count_if(F.col("kind") == i).alias(name) for i, name in enumerate(KINDS)])
    placed = daily.join(users.select("user_id", "city"), "user_id", "left")
    marks = [F.grouping(c).cast("boolean").alias(mark) for c, mark in zip(LEVELS, MARKS, strict=True)]
    sets = [list(kept) for n in range(len(LEVELS) + 1) for kept in combinations(LEVELS, n)]
    by_user = placed.groupingSets([[F.col(c) for c in (*kept, "user_id")] for kept in sets], *LEVELS, "user_id").agg(*marks, *[F.sum(c).alias(c) for c in KINDS])
    return (by_user.groupBy(*MARKS, *LEVELS).agg(*[F.sum(c).alias(c) for c in KINDS], F.count("user_id").alias("user_count")))


def category_report_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by day, city and category with all subtotals and the grand total."""
    return category_totals(load_actions(spark, folder), read_table(spark, folder, "user_profiles"))


# DuckDB statement for cross-checking category_report_totals.
CATEGORY_REPORT_TOTALS_SQL = f"""
WITH a AS (SELECT * FROM ({NORMALIZED_ACTIONS_SQL}) WHERE date IS NOT NULL),
o AS (SELECT date, user_id, 0 AS kind, click_category_id AS category_id FROM a WHERE click_category_id IS NOT NULL
      UNION ALL SELECT date, user_id, 1, unnest(order_category_ids) FROM a UNION ALL SELECT date, user_id, 2, unnest(pay_category_ids) FROM a),
c AS (SELECT o.*, city FROM o LEFT JOIN user_profiles u ON o.user_id = u.user_id)
SELECT grouping(date) = 1 AS all_dates, grouping(city) = 1 AS all_cities, grouping(category_id) = 1 AS all_categories, date, city, category_id,
  count(*) FILTER (WHERE kind = 0) AS click_count, count(*) FILTER (WHERE kind = 1) AS order_count, count(*) FILTER (WHERE kind = 2) AS pay_count,
  count(DISTINCT user_id) AS user_count
FROM c GROUP BY CUBE (date, city, category_id) HAVING count(*) > 0
"""
