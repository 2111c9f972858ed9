"""Reading and appending database tables through Spark's JDBC source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionlens.schemas import ANALYSIS_TASKS


def read_task(spark: SparkSession, url: str, task_id: int, table: str = "task",
              properties: dict[str, str] | None = None) -> DataFrame:
    """One task row by id; the predicate is sent to the database, not applied after the read."""
    query = f"(SELECT * FROM {table} WHERE task_id = {int(task_id)}) t"
    df = spark.read.jdbc(url, query, properties=properties or {})
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in ANALYSIS_TASKS.fields])


def read_table_partitioned(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                           partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """A large table read in ``partitions`` parallel range queries on a numeric column."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def append_rows(df: DataFrame, url: str, table: str, batch_size: int = 1000,
                properties: dict[str, str] | None = None) -> None:
    """Append ``df`` to ``table`` in batched inserts, one connection per partition."""
    (df.write.option("batchsize", str(batch_size))
     .jdbc(url, table, mode="append", properties=properties or {}))
