"""Distinct visitors of each page over any days, from small stored summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.context import fresh_dir
from sessionlens.sources.actions import load_actions

DAYS = [1, 7, 28]
# A sketch of 2 ** 14 registers is off by 0.8 percent as a rule, and takes up to 16 KB.
LOG_REGISTERS = 14


def daily_sketches(actions: DataFrame) -> DataFrame:
    """page_id, date and a HyperLogLog sketch of the users seen, over normalized actions.

    Tasks sketch their own rows first, so a page with any number of visitors
    moves one small sketch a task.
    """
    return (actions.where(F.col("date").isNotNull()).groupBy("page_id", "date")
            .agg(F.hll_sketch_agg("user_id", F.lit(LOG_REGISTERS)).alias("visitors")))


def visitors_until(sketches: DataFrame, days: list[int] = DAYS) -> DataFrame:
    """For every page and every day with visitors on any page: the estimated visitors of the last 1, 7 and 28 days.

    Only the stored sketches are read. Each is handed on to the days it counts
    for, and sketches of one page are merged, so who comes twice counts once.
    """
    dates = sketches.select(F.col("date").alias("day")).distinct()
    pages = sketches.select("page_id").distinct()
    reach = sketches.withColumn("day", F.explode(F.sequence("date", F.date_add("date", max(days) - 1)))).join(dates, "day", "left_semi")
    age = F.datediff("day", "date")
    seen = reach.groupBy("page_id", "day").agg(*[
        F.hll_sketch_estimate(F.hll_union_agg(F.when(age < n, F.col("visitors")))).cast("double").alias(f"visitors_{n}d") for n in days])
    # Days are calendar days, so this makes few rows a page.
    every = pages.withColumn("day", F.explode(F.lit([r["day"] for r in dates.collect()]).cast("array<date>")))
    filled = every.join(seen.withColumnRenamed("page_id", "_page"), every["page_id"].eqNullSafe(F.col("_page")) & (every["day"] == seen["day"]), "left")
    return filled.select("page_id", every["day"].alias("date"), *[F.coalesce(f"visitors_{n}d", F.lit(0.0)).alias(f"visitors_{n}d") for n in days])


def visitor_sketches(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Store one summary per page and day, and estimate visitors over 1, 7 and 28 days from the summaries."""
    path = store or fresh_dir(spark, "visitor-sketches")
    daily_sketches(load_actions(spark, folder)).write.parquet(path)
    return visitors_until(spark.read.parquet(path))


# DuckDB statement with the exact numbers that visitor_sketches estimates.
EXACT_VISITORS_SQL = """
WITH v AS (SELECT DISTINCT page_id, user_id, try_strptime(date, '%Y-%m-%d')::DATE AS d FROM visit_actions WHERE date IS NOT NULL),
k AS (SELECT * FROM (SELECT DISTINCT page_id FROM v), (SELECT DISTINCT d AS day FROM v WHERE d IS NOT NULL))
SELECT k.page_id, k.day AS date, count(DISTINCT user_id) FILTER (WHERE d = day) AS visitors_1d,
  count(DISTINCT user_id) FILTER (WHERE d > day - 7) AS visitors_7d, count(DISTINCT user_id) AS visitors_28d
FROM k LEFT JOIN v ON v.page_id = k.page_id AND d <= day AND d > day - 28 GROUP BY k.page_id, k.day
"""
