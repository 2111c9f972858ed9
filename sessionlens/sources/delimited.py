"""Header-less delimited text: one line per row, U+0001 between fields, ``null`` for NULL.

The format has no quoting, so it is read and written through Spark's
``text`` source with ``split``/``concat_ws`` rather than the CSV source,
whose unquoted mode cannot keep empty text apart from NULL. Everything stays
in JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionlens.context import fresh_dir
from sessionlens.functions.parsing import parse_action_time
from sessionlens.schemas import NORMALIZED_ACTIONS, USER_PROFILES, VISIT_ACTIONS
from sessionlens.sources.actions import ACTION_COLUMNS, normalized_columns
from sessionlens.tables import read_table

FIELD_SEPARATOR = "\x01"
NULL_MARKER = "null"
# Named when reading: by default a carriage return inside a text would end its line too.
LINE_SEPARATOR = "\n"


def write_delimited(df: DataFrame, path: str) -> None:
    """Write ``df`` as delimited text lines, fields in column order."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit(NULL_MARKER)) for c in df.columns]
    df.select(F.concat_ws(FIELD_SEPARATOR, *fields).alias("value")).write.mode("errorifexists").option("lineSep", LINE_SEPARATOR).text(path)


def parse_lines(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Split text lines (column ``value``) into the fields of ``schema``."""
    pieces = F.split(F.col("value"), FIELD_SEPARATOR, -1)
    columns = []
    for i, field in enumerate(schema.fields):
        text = F.try_element_at(pieces, F.lit(i + 1))
        value = F.when(text != F.lit(NULL_MARKER), text)
        if not isinstance(field.dataType, T.StringType):
            value = value.try_cast(field.dataType)
        columns.append(value.alias(field.name))
    return lines.select(*columns)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read delimited text lines with a declared schema (a value that does not fit is NULL)."""
    return parse_lines(spark.read.option("lineSep", LINE_SEPARATOR).text(path), schema)


def delimited_text_roundtrip(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Write the user table as delimited text and read it back with its declared schema."""
    path = out_path or fresh_dir(spark, "users-text")
    write_delimited(read_table(spark, folder, "user_profiles"), path)
    return read_delimited(spark, path, USER_PROFILES)


def ingest_delimited_actions(spark: SparkSession, text_path: str, table_path: str,
                             quarantine_path: str) -> DataFrame:
    """Load raw action text files into a typed action table partitioned by date.

    Rows whose action time does not parse go to a quarantine table with their
    raw text, so they can be fixed and replayed; the rest are normalized and
    written partitioned by day. Rows are brought together by day first, large
    days in several parts, so the number of files follows the data. A second
    read of the text, which parses only the times, finds the quarantined rows.
    Returns the action table read back.
    """
    raw = read_delimited(spark, text_path, VISIT_ACTIONS)
    good = raw.select(*normalized_columns()).where(F.col("action_time").isNotNull())
    good.hint("rebalance", "date").write.mode("errorifexists").partitionBy("date").parquet(table_path)
    raw.where(parse_action_time("action_time").isNull()).write.mode("errorifexists").parquet(quarantine_path)
    return spark.read.schema(NORMALIZED_ACTIONS).parquet(table_path).select(*ACTION_COLUMNS)
