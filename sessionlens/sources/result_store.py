"""A folder of result tables keyed by task id, where a rerun replaces only its own task.

Each run appends its rows under a fresh ``run_id`` and then publishes the run
by replacing its task's single row in the ``task_runs`` table (dynamic
partition overwrite, so no other task is touched). Readers keep only rows of
the published run, so a run that stops halfway is never visible, a restart
gives the same stored result, and an empty result correctly hides the rows of
an earlier run. Earlier runs' files stay in place; nothing is deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

RUNS_TABLE = "task_runs"


def new_run_id() -> str:
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def append_run(df: DataFrame, store: str, table: str, run_id: str) -> None:
    """Append a task's rows (with a ``task_id`` column) under ``run_id``."""
    (df.withColumn("run_id", F.lit(run_id))
     .write.mode("append").partitionBy("task_id", "run_id").parquet(f"{store}/{table}"))


def publish_run(spark: SparkSession, store: str, task_ids: Sequence[int], run_id: str) -> None:
    """Make ``run_id`` the visible run of these tasks; other tasks keep theirs."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = spark.createDataFrame([(int(t), run_id, now) for t in task_ids], "task_id long, run_id string, published_at timestamp_ntz")
    (rows.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("task_id").parquet(f"{store}/{RUNS_TABLE}"))


def read_published(spark: SparkSession, store: str, table: str, schema: StructType) -> DataFrame:
    """The rows of ``table`` (declared ``schema``, with ``task_id``) of each task's published run."""
    runs = spark.read.parquet(f"{store}/{RUNS_TABLE}").select("task_id", "run_id")
    stored = StructType(schema.fields + [StructField("run_id", StringType())])
    rows = spark.read.schema(stored).parquet(f"{store}/{table}")
    return rows.join(runs, ["task_id", "run_id"], "left_semi").drop("run_id")
