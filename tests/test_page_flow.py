"""Steps from page to page when a visit runs through many partitions; the visits are made up here."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from sessionlens.operators.page_flow import next_pages


def test_long_visits_run_through_partitions(spark):
    r = random.Random(9)
    start = dt.datetime(2026, 3, 2)
    rows = [("long" if r.random() < 0.6 else f"s{r.randint(0, 30)}", start + dt.timedelta(seconds=r.randint(0, 900)), r.choice([None, 1, 2, 3, 4])) for _ in range(4000)]
    rows += [("long", None, 5), (None, start, 1), (None, start, 2)]
    actions = spark.createDataFrame(rows, "session_id string, action_time timestamp_ntz, page_id long")
    want = Counter()
    for visit in {row[0] for row in rows}:
        pages = [p for _, _, p in sorted((t, p is not None, p or 0) for s, t, p in rows if s == visit and t)]
        known = [row[1] for row in sorted((t, p is not None, p or 0) for s, t, p in rows if s == visit and t)]
        pages = [p if k else None for p, k in zip(pages, known)]
        want.update((visit, a, b) for a, b in zip(pages, [*[(p,) for p in pages[1:]], None]))
    moves = next_pages(actions, "session_id")
    assert Counter((m["session_id"], m["from_page_id"], m["next"] and tuple(m["next"])) for m in moves.collect()) == want
    assert next_pages(actions.where(F.lit(False)), "session_id").count() == 0


def test_a_long_visit_is_dealt_to_many_tasks(spark):
    actions = spark.range(50_000).select(F.lit("one").alias("session_id"), F.timestamp_seconds("id").cast("timestamp_ntz").alias("action_time"), (F.col("id") % 7).alias("page_id"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    moves = next_pages(actions, "session_id")
    per_task = [row["count"] for row in moves.groupBy(F.spark_partition_id()).count().collect()]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert moves.where("next is null").count() == 1 and max(per_task) < 30_000
