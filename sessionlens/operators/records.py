"""Session summaries as pipe-joined ``key=value`` text records, and back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.functions.records import encode_record, record_field
from sessionlens.operators.sessions import SESSION_SUMMARY_SQL, session_summary

RECORD_FIELDS = ["session_id", "search_keywords", "click_category_ids", "visit_length", "step_length",
                 "start_time"]


def encode_sessions(sessions: DataFrame, key: str | None = None, value: str | None = None) -> DataFrame:
    """One ``session_id=..|search_keywords=..|...`` record per session.

    Arrays are comma-joined in their sorted order, the start time is
    ``yyyy-MM-dd HH:mm:ss``, NULL and empty arrays give an empty value. With
    ``key`` set, the first field of that name gets ``value``; an unknown key
    changes nothing.
    """
    def joined(c: str):
        return F.array_join(F.transform(F.col(c), lambda x: x.cast("string")), ",")

    fields = [
        ("session_id", F.col("session_id")),
        ("search_keywords", joined("search_keywords")),
        ("click_category_ids", joined("click_category_ids")),
        ("visit_length", F.col("visit_length")),
        ("step_length", F.col("step_length")),
        ("start_time", F.col("start_time").cast("string")),
    ]
    if key is not None:
        # Before the fields are joined: a value may hold the separator itself.
        fields = [(name, F.lit(value) if name == key else column) for name, column in fields]
    return sessions.select("session_id", encode_record(fields).alias("record"))


def decode_records(records: DataFrame) -> DataFrame:
    """Typed columns out of ``record`` text; absent or empty fields read as NULL."""
    r = F.col("record")
    return records.select(
        record_field(r, "session_id").alias("session_id"),
        record_field(r, "search_keywords").alias("search_keywords"),
        record_field(r, "click_category_ids").alias("click_category_ids"),
        record_field(r, "visit_length").try_cast("bigint").alias("visit_length"),
        record_field(r, "step_length").try_cast("bigint").alias("step_length"),
        record_field(r, "start_time").alias("start_time"),
    )


def rewrite_kv_records(spark: SparkSession, folder: str, key: str | None = None,
                       value: str | None = None) -> DataFrame:
    """Every session summary encoded as a key=value record (optionally one field replaced)."""
    return encode_sessions(session_summary(spark, folder), key, value)


def parse_kv_records(records: DataFrame) -> DataFrame:
    """Key=value records read back into typed columns."""
    return decode_records(records)


REWRITE_KV_RECORDS_SQL = f"""
SELECT session_id,
  'session_id=' || session_id || '|search_keywords=' || array_to_string(search_keywords, ',')
  || '|click_category_ids=' || array_to_string(list_transform(click_category_ids, lambda x: CAST(x AS VARCHAR)), ',')
  || '|visit_length=' || coalesce(CAST(visit_length AS VARCHAR), '')
  || '|step_length=' || CAST(step_length AS VARCHAR)
  || '|start_time=' || coalesce(strftime(start_time, '%Y-%m-%d %H:%M:%S'), '') AS record
FROM ({SESSION_SUMMARY_SQL})
"""
