"""Incremental ingest of new action text files with Structured Streaming.

The batch ingest (``sessionlens.sources.delimited``) reloads a folder as a
whole; this job picks up only files it has not seen. Each run processes the
files present when it starts (``availableNow``) and stops; the checkpoint
remembers which files were committed, and the Parquet file sink commits a
batch's files exactly once, so a restarted run neither loses nor repeats
rows. Good rows go to a date-partitioned table, rows with an unparseable
time to a quarantine table, each through its own sink and checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.schemas import NORMALIZED_ACTIONS, VISIT_ACTIONS
from sessionlens.sources.actions import ACTION_COLUMNS, normalized_columns
from sessionlens.sources.delimited import LINE_SEPARATOR, parse_lines


def ingest_new_files(spark: SparkSession, text_dir: str, table_dir: str, quarantine_dir: str,
                     checkpoint_dir: str, max_files_per_batch: int = 1000) -> None:
    """Load every not-yet-seen text file of ``text_dir`` and wait until done."""
    lines = spark.readStream.option("maxFilesPerTrigger", max_files_per_batch).option("lineSep", LINE_SEPARATOR).text(text_dir)
    raw = parse_lines(lines, VISIT_ACTIONS)
    rows = raw.select(*[F.col(c).alias(f"raw_{c}") for c in ACTION_COLUMNS], *normalized_columns())
    good = rows.where(F.col("action_time").isNotNull()).select(*ACTION_COLUMNS)
    bad = rows.where(F.col("action_time").isNull()).select(*[F.col(f"raw_{c}").alias(c) for c in ACTION_COLUMNS])
    queries = [
        good.writeStream.format("parquet").partitionBy("date").option("path", table_dir)
        .option("checkpointLocation", f"{checkpoint_dir}/table").trigger(availableNow=True).start(),
        bad.writeStream.format("parquet").option("path", quarantine_dir)
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine").trigger(availableNow=True).start(),
    ]
    for q in queries:
        q.awaitTermination()


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ingested action table, read through the sink's commit log."""
    return spark.read.schema(NORMALIZED_ACTIONS).parquet(table_dir).select(*ACTION_COLUMNS)
