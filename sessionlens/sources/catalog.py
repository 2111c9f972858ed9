"""Reading registered tables by name and publishing results as views for SQL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

ACTION_VIEW_COLUMNS = ["session_id", "user_id", "action_time"]


def register_parquet(spark: SparkSession, path: str, name: str) -> None:
    """Expose a Parquet folder in the session catalog under ``name``."""
    spark.read.parquet(path).createOrReplaceTempView(name)


def project_to_view(spark: SparkSession, table: str, columns: Sequence[str], view: str) -> DataFrame:
    """Read ``table`` by name, keep ``columns``, publish as ``view`` and read the view back by SQL."""
    spark.table(table).select(*columns).createOrReplaceTempView(view)
    return spark.sql(f"SELECT * FROM `{view}`")


def scan_catalog_table(spark: SparkSession, folder: str, table: str = "visit_actions",
                       view: str = "visit_action_times") -> DataFrame:
    """The action log read from the catalog by name, projected, and served from a temporary view."""
    register_parquet(spark, f"{folder.rstrip('/')}/visit_actions.parquet", table)
    return project_to_view(spark, table, ACTION_VIEW_COLUMNS, view)


SCAN_CATALOG_TABLE_SQL = "SELECT session_id, user_id, action_time FROM visit_actions"
