"""Daily data quality of the action log."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.functions.parsing import parse_action_time, parse_day, parse_id_list, strip_space
from sessionlens.sources.actions import ACTION_COLUMNS, ACTION_TIME_SQL, ID_LIST_COLUMNS, day_sql
from sessionlens.tables import read_table


def has_bad_piece(column: str) -> Column:
    """The id list holds a piece that is neither empty nor an id."""
    filled = F.filter(F.transform(F.split(column, ","), strip_space), lambda piece: piece != "")
    # Empty text has no list; its size must not be asked for, as it is -1 outside of ANSI mode.
    return F.coalesce(F.when(F.col(column) != "", F.size(filled) > F.size(parse_id_list(column))), F.lit(False))


def audit(raw: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """One row per stored ``date`` text: its rows and how many of them have each fault.

    Equal rows are merged first, partly before the shuffle, and from then on
    stand for their number. Only the columns that tell faults go on from there.
    """
    day, time = parse_day("date"), parse_action_time("action_time")
    merged = raw.groupBy(*ACTION_COLUMNS).agg(F.count(F.lit(1)).alias("n")).select(
        "date", "user_id", "click_product_id", "n", time.isNull().alias("bad_time"),
        F.coalesce(time.cast("date") < day, F.lit(False)).alias("late"),
        reduce(or_, map(has_bad_piece, ID_LIST_COLUMNS)).alias("bad_list"))
    faults = merged.groupBy("date", "user_id", "click_product_id").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") - 1).alias("repeated"),
        *[F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(c) for c in ("bad_time", "late", "bad_list")])
    known = (faults.join(users.select("user_id", F.lit(True).alias("user")).distinct(), "user_id", "left")
             .join(products.select(F.col("product_id").alias("click_product_id"), F.lit(True).alias("product")).distinct(),
                   "click_product_id", "left"))

    def rows_where(test: Column) -> Column:
        return F.sum(F.when(test, F.col("n")).otherwise(0))

    return known.groupBy("date").agg(
        F.sum("n").alias("action_count"), F.sum("repeated").alias("repeated_rows"), F.sum("bad_time").alias("bad_times"),
        F.sum("late").alias("late_rows"), rows_where(F.col("user").isNull()).alias("unknown_users"),
        rows_where(F.col("click_product_id").isNotNull() & F.col("product").isNull()).alias("unknown_products"),
        F.sum("bad_list").alias("bad_lists"))


def action_log_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per day of the action log: repeats, bad times, late rows, unknown users and products, bad id lists."""
    return audit(*[read_table(spark, folder, name) for name in ("visit_actions", "user_profiles", "product_catalog")])


# DuckDB statement for cross-checking action_log_audit.
_BAD_LIST_SQL = " OR ".join(
    f"coalesce(len(list_filter(string_split({c}, ','), lambda p: trim(p) <> '' AND (NOT regexp_full_match(trim(p), '[+-]?[0-9]+')"
    f" OR try_cast(trim(p) AS BIGINT) IS NULL))) > 0, false)" for c in ID_LIST_COLUMNS)
ACTION_LOG_AUDIT_SQL = f"""
WITH counts AS (
  SELECT date, count(*) AS action_count, count(*) FILTER (WHERE {ACTION_TIME_SQL} IS NULL) AS bad_times,
    count(*) FILTER (WHERE CAST({ACTION_TIME_SQL} AS DATE) < {day_sql('date')}) AS late_rows,
    count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM user_profiles)) AS unknown_users,
    count(*) FILTER (WHERE click_product_id NOT IN (SELECT product_id FROM product_catalog)) AS unknown_products,
    count(*) FILTER (WHERE {_BAD_LIST_SQL}) AS bad_lists
  FROM visit_actions GROUP BY date),
different AS (SELECT date, count(*) AS n FROM (SELECT DISTINCT * FROM visit_actions) GROUP BY date)
SELECT c.date, action_count, action_count - n AS repeated_rows, bad_times, late_rows, unknown_users, unknown_products, bad_lists
FROM counts c JOIN different d ON c.date = d.date
"""
