"""Wide rows to key-value cells, and a globally sorted cell export for bulk loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlens.context import fresh_dir
from sessionlens.tables import read_table

CELL_FAMILY = "cf1"
CELL_KEY = ["row_key", "family", "qualifier"]


def to_cells(df: DataFrame, id_column: str = "id", family: str = CELL_FAMILY) -> DataFrame:
    """One (row_key, family, qualifier, value) cell per non-NULL column value.

    The row key is the id's decimal digits reversed, which spreads sequential
    ids over the key space; every value, the id included, is written as text.
    """
    columns = df.columns
    as_text = df.select(F.reverse(F.col(id_column).cast("string")).alias("row_key"),
                        *[F.col(c).cast("string").alias(c) for c in columns])
    cells = as_text.unpivot("row_key", columns, "qualifier", "value")
    return (cells.where(F.col("value").isNotNull())
            .select("row_key", F.lit(family).alias("family"), "qualifier", "value"))


def wide_to_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every account summary row as one cell per non-NULL column."""
    return to_cells(read_table(spark, folder, "account_wide"))


def write_sorted_cells(cells: DataFrame, path: str, num_files: int | None = None) -> None:
    """Write cells so that the files, read in name order, are sorted by key.

    Range partitioning assigns contiguous key ranges to partitions in order,
    and partition i is written as file ``part-0000i``; each file is sorted
    within. Spark's string order is UTF-8 byte order, as a bulk loader expects.
    """
    n = num_files or int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (cells.repartitionByRange(n, *CELL_KEY).sortWithinPartitions(*CELL_KEY)
     .write.mode("errorifexists").parquet(path))


def read_cells_in_file_order(spark: SparkSession, path: str) -> DataFrame:
    """Read exported cells with ``position`` = rank in (file name, row in file) order.

    Each row's index inside its file comes from the Parquet reader; the files'
    starting positions come from per-file counts (one row per file).
    """
    raw = spark.read.parquet(path).select(
        *CELL_KEY, "value",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_row"))
    per_file = raw.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_file.select("_file", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_start"))
    # One row per written file: a bound set by the export's partition count.
    located = raw.join(F.broadcast(starts), "_file")
    return located.select(*CELL_KEY, "value", (F.col("_start") + F.col("_row") + 1).alias("position"))


def sorted_cell_export(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Export the account cells as globally sorted files and read them back in order."""
    path = out_path or fresh_dir(spark, "cell-export")
    write_sorted_cells(wide_to_cells(spark, folder), path)
    return read_cells_in_file_order(spark, path)


# DuckDB statements for cross-checking the cell jobs.
_WIDE = ["id", "unified_code", "org_no", "zhmc", "hqckzh", "yxjgmc"]
WIDE_TO_CELLS_SQL = " UNION ALL ".join(
    f"SELECT reverse(CAST(id AS VARCHAR)) AS row_key, '{CELL_FAMILY}' AS family, '{c}' AS qualifier, "
    f"CAST({c} AS VARCHAR) AS value FROM account_wide WHERE {c} IS NOT NULL" for c in _WIDE)
SORTED_CELL_EXPORT_SQL = (f"SELECT *, row_number() OVER (ORDER BY row_key, family, qualifier) AS position "
                          f"FROM ({WIDE_TO_CELLS_SQL})")
