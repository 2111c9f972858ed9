"""Loading the input tables from a folder of Parquet files, and keeping intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionlens.context import fresh_dir
from sessionlens.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema.

    Declaring the schema skips inference and lets Catalyst prune columns and
    push filters into the Parquet scan for every downstream job.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later uses read the same rows without computing them again, and a lost
    executor repeats nothing that came before.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
