"""How visitors move from page to page within their sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlens.sources.actions import NORMALIZED_ACTIONS_SQL, load_actions
from sessionlens.tables import written


def next_pages(actions: DataFrame, *visit: str) -> DataFrame:
    """Each timed action's page and the page after it in the same ``visit``.

    ``next`` is a struct, which tells a visit's last action (NULL) from a step
    to an unknown page. The rows are dealt by ranges of visit and time, so a
    very long visit runs through several partitions. Only a partition's last row
    can have its successor elsewhere: it is the first row of the next partition.
    """
    rows = actions.where(F.col("action_time").isNotNull()).select(*visit, "action_time", "page_id")
    # Range bounds are sampled and may fall elsewhere a second time, so all that follows reads one written table.
    parts = written(rows.repartitionByRange(*rows.columns).withColumn("_part", F.spark_partition_id()), "visits-in-order")
    ends = parts.groupBy("_part").agg(F.min(F.struct(*rows.columns)).alias("first"), F.max(F.struct(*visit)).alias("last"))
    following = F.lead("first").over(Window.partitionBy(F.lit(0)).orderBy("_part"))
    ends = ends.withColumn("following", following).where(F.struct(*[F.col("following")[c].alias(c) for c in visit]) == F.col("last"))
    ends = ends.select(F.col("_part").alias("_of"), "last", F.struct(F.col("following.page_id").alias("page_id")).alias("_across"))
    in_order = Window.partitionBy("_part", *visit).orderBy("action_time", "page_id")
    # At most one row a partition, so these go to every task.
    return (parts.withColumn("_next", F.lead(F.struct("page_id")).over(in_order))
            .join(F.broadcast(ends), (F.col("_part") == F.col("_of")) & (F.struct(*visit) == F.col("last")), "left")
            .select(*visit, F.col("page_id").alias("from_page_id"), F.coalesce("_next", "_across").alias("next")))


def transitions(actions: DataFrame) -> DataFrame:
    """Count the steps from each page to the next, over normalized actions.

    Steps are counted by session before they are moved, so at most one row per
    page pair and session leaves each task.
    """
    steps = (next_pages(actions, "session_id").where(F.col("next").isNotNull())
             .groupBy("session_id", "from_page_id", F.col("next.page_id").alias("to_page_id")).agg(F.count(F.lit(1)).alias("steps")))
    flow = steps.groupBy("from_page_id", "to_page_id").agg(F.sum("steps").alias("transition_count"),
                                                         F.count("session_id").alias("session_count"))
    leaving = F.sum("transition_count").over(Window.partitionBy("from_page_id"))
    return flow.withColumn("transition_rate", F.col("transition_count") / leaving)


def page_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Transitions between every pair of pages: how many, in how many sessions, and their share of the page's exits."""
    return transitions(load_actions(spark, folder))


# DuckDB statement for cross-checking page_flow.
PAGE_FLOW_SQL = f"""
WITH steps AS (
  SELECT session_id, page_id AS from_page_id, lead(page_id) OVER w AS to_page_id, lead(1) OVER w AS more
  FROM ({NORMALIZED_ACTIONS_SQL}) WHERE action_time IS NOT NULL
  WINDOW w AS (PARTITION BY session_id ORDER BY action_time, page_id NULLS FIRST))
SELECT from_page_id, to_page_id, count(*) AS transition_count, count(DISTINCT session_id) AS session_count,
  count(*) / sum(count(*)) OVER (PARTITION BY from_page_id) AS transition_rate
FROM steps WHERE more IS NOT NULL GROUP BY from_page_id, to_page_id
"""
