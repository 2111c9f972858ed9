"""Hourly search counts per keyword, kept up to date from a stream of the action log.

Each micro-batch is counted by itself and its counts are added to the store,
so no state is held between batches and rows may come in any order. Batches
are numbered; a restart after a failure repeats the last one with the same
rows and number. The store therefore keeps a ledger beside the counts: an entry
says which batches a set of counts covers and is written after them. Counts
without an entry are ignored, and of several entries for the same batches one
is read. Every MERGE batches, and again every MERGE * MERGE and so on, their
counts are merged into one set, so a reader adds up few sets however long the
stream has run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.context import fresh_dir
from sessionlens.functions.parsing import blank_to_null, parse_action_time
from sessionlens.schemas import VISIT_ACTIONS
from sessionlens.sources.actions import NORMALIZED_ACTIONS_SQL

COUNTS = "hour_start timestamp_ntz, search_keyword string, search_count long, written string"
LEDGER = "first long, last long, written string"
MERGE = 32


def hourly_searches(raw: DataFrame) -> DataFrame:
    """Searches per hour and exact keyword among raw actions; those without a valid time are left out."""
    time, keyword = parse_action_time("action_time"), blank_to_null("search_keyword")
    searches = raw.select(time.alias("time"), keyword.alias("search_keyword")).where("time is not null and search_keyword is not null")
    # Put together from its parts, the hour doesn't depend on the session's time zone.
    hour = F.make_timestamp_ntz(F.year("time"), F.month("time"), F.day("time"), F.hour("time"), F.lit(0), F.lit(0))
    return searches.groupBy(hour.alias("hour_start"), "search_keyword").agg(F.count(F.lit(1)).alias("search_count"))


def _add(counts: DataFrame, store: str, first: int, last: int) -> None:
    """Store the counts of some batches, then their entry in the ledger."""
    name = uuid.uuid4().hex
    counts.withColumn("written", F.lit(name)).write.mode("append").partitionBy("written").parquet(f"{store}/counts")
    entry = counts.sparkSession.createDataFrame([(first, last, name)], LEDGER)
    entry.coalesce(1).write.mode("append").parquet(f"{store}/ledger")


def read_trends(spark: SparkSession, store: str, first: int = 0, last: int | None = None) -> DataFrame:
    """hour_start, search_keyword and search_count over all batches, or those from ``first`` to ``last``.

    The widest sets of counts are read: each starts where the one before ended.
    """
    entries = spark.read.schema(LEDGER).parquet(f"{store}/ledger").collect()
    chosen, at = [], first
    while fitting := [e for e in entries if e["first"] == at and (last is None or e["last"] <= last)]:
        widest = max(fitting, key=lambda e: (e["last"], e["written"]))
        chosen.append(widest["written"])
        at = widest["last"] + 1
    counts = spark.read.schema(COUNTS).parquet(f"{store}/counts").where(F.col("written").isin(chosen))
    return counts.groupBy("hour_start", "search_keyword").agg(F.sum("search_count").alias("search_count"))


def update_trends(spark: SparkSession, log: str, store: str, checkpoint: str, max_files_per_batch: int = 1000, merge: int = MERGE) -> None:
    """Count the searches of all files of ``log`` that no earlier run with this checkpoint has counted, and wait until done."""
    def add(batch: DataFrame, number: int) -> None:
        _add(hourly_searches(batch), store, number, number)
        size = merge
        while (number + 1) % size == 0:
            _add(read_trends(batch.sparkSession, store, number + 1 - size, number), store, number + 1 - size, number)
            size *= merge

    stream = spark.readStream.schema(VISIT_ACTIONS).option("maxFilesPerTrigger", max_files_per_batch).parquet(log)
    stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def streaming_search_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly search counts per keyword after the whole action log has been read as a stream."""
    base = fresh_dir(spark, "search-trends")
    # The log may be one file or a folder of files; a stream reads a single file only by a pattern.
    update_trends(spark, f"{folder.rstrip('/')}/visit_actions.parquet*", f"{base}/store", f"{base}/checkpoint")
    return read_trends(spark, f"{base}/store")


# DuckDB statement for cross-checking streaming_search_trends.
SEARCH_TRENDS_SQL = f"""
SELECT date_trunc('hour', action_time) AS hour_start, search_keyword, count(*) AS search_count
FROM ({NORMALIZED_ACTIONS_SQL}) WHERE action_time IS NOT NULL AND search_keyword IS NOT NULL GROUP BY ALL
"""
