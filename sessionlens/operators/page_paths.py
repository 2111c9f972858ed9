"""Routes through the site that many sessions share."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.operators.numbering import number_within_groups
from sessionlens.sources.actions import NORMALIZED_ACTIONS_SQL, load_actions
from sessionlens.tables import written

# Least share of all sessions that must hold a path.
MIN_SHARE = 0.01


def frequent_paths(actions: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """All lists of two or more pages visited in a row by at least two sessions and ``min_share`` of all.

    Both ends of a frequent path are frequent paths themselves, one page
    shorter. So each round joins the places of the paths found last with those
    one step further on, counts sessions, and keeps the places of what is
    frequent. Places are joined by session and step, which spreads a very long
    session over all tasks.
    """
    timed = actions.where(F.col("action_time").isNotNull()).select("session_id", "action_time", "page_id")
    steps = number_within_groups(timed, ["session_id"], [F.col("action_time"), F.col("page_id")], "step")
    places = written(steps.select("session_id", "step", F.array("page_id").alias("path")), "page-steps")
    sessions = places.select("session_id").distinct().count()
    found = []
    while True:
        after = places.select("session_id", (F.col("step") - 1).alias("step"), F.element_at("path", -1).alias("page"))
        longer = places.join(after, ["session_id", "step"]).select("session_id", "step", F.concat("path", F.array("page")).alias("path"))
        longer = written(longer, "longer-paths")
        counts = longer.select("path", "session_id").distinct().groupBy("path").agg(F.count(F.lit(1)).alias("session_count"))
        share = F.col("session_count") / F.lit(max(sessions, 1))
        frequent = written(counts.withColumn("share", share).where((F.col("session_count") >= 2) & (F.col("share") >= min_share)), "frequent-paths")
        found.append(frequent)
        if frequent.isEmpty():
            return reduce(DataFrame.unionByName, found)
        places = longer.join(frequent.select("path"), "path", "left_semi")


def frequent_page_paths(spark: SparkSession, folder: str) -> DataFrame:
    """The page sequences that at least one session in a hundred holds."""
    return frequent_paths(load_actions(spark, folder))


# DuckDB statement for cross-checking frequent_page_paths: every stretch of every session.
FREQUENT_PAGE_PATHS_SQL = f"""
WITH s AS (
  SELECT session_id, list(page_id ORDER BY action_time, page_id NULLS FIRST) AS pages
  FROM ({NORMALIZED_ACTIONS_SQL}) WHERE action_time IS NOT NULL GROUP BY session_id),
f AS (SELECT session_id, pages, unnest(range(1, len(pages))) AS first FROM s),
p AS (SELECT session_id, pages, first, unnest(range(first + 1, len(pages) + 1)) AS last FROM f)
SELECT pages[first:last] AS path, count(DISTINCT session_id) AS session_count, count(DISTINCT session_id) / (SELECT count(*) FROM s) AS share
FROM p GROUP BY path HAVING count(DISTINCT session_id) >= 2 AND count(DISTINCT session_id) / (SELECT count(*) FROM s) >= {MIN_SHARE}
"""
