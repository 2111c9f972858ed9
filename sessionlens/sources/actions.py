"""Reading the raw action log: date-range scans, normalization and time features."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.functions.calendar import time_features
from sessionlens.functions.parsing import blank_to_null, parse_action_time, parse_day, parse_id_list
from sessionlens.tables import read_table

ID_LIST_COLUMNS = ["order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids"]
ACTION_COLUMNS = ["date", "user_id", "session_id", "page_id", "action_time", "search_keyword",
                  "click_category_id", "click_product_id", *ID_LIST_COLUMNS]
DATE_FORMAT = "yyyy-MM-dd"


def _as_day(value: str | dt.date | None):
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def date_range_predicate(day_column, start: str | dt.date | None, end: str | dt.date | None):
    """Inclusive range on a date column; a missing bound is open."""
    start, end = _as_day(start), _as_day(end)
    predicate = day_column.isNotNull()
    if start is not None:
        predicate = predicate & (day_column >= F.lit(start))
    if end is not None:
        predicate = predicate & (day_column <= F.lit(end))
    return predicate


def filter_raw_by_date(raw: DataFrame, start: str | dt.date | None, end: str | dt.date | None) -> DataFrame:
    """Raw actions whose ``date`` text is a valid day inside the range.

    The comparison is on the text of the day partition, which sorts like the
    date for valid ``yyyy-MM-dd`` values, so Parquet can skip row groups and a
    date-partitioned layout prunes whole folders.
    """
    start, end = _as_day(start), _as_day(end)
    text = F.col("date")
    predicate = parse_day(text).isNotNull()
    if start is not None:
        predicate = (text >= F.lit(start.strftime("%Y-%m-%d"))) & predicate
    if end is not None:
        predicate = (text <= F.lit(end.strftime("%Y-%m-%d"))) & predicate
    return raw.where(predicate)


def normalized_columns() -> list:
    """Expressions turning raw action columns into typed ones, in table order."""
    return [
        parse_day("date").alias("date"),
        F.col("user_id"),
        F.col("session_id"),
        F.col("page_id"),
        parse_action_time("action_time").alias("action_time"),
        blank_to_null("search_keyword").alias("search_keyword"),
        F.col("click_category_id"),
        F.col("click_product_id"),
        *[parse_id_list(c).alias(c) for c in ID_LIST_COLUMNS],
    ]


def normalize(raw: DataFrame) -> DataFrame:
    """Typed action rows: dates, timestamps, NULL for blank keywords, id lists as arrays."""
    return raw.select(*normalized_columns())


def load_actions(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    """Normalized actions of the day partitions in the range (all days by default)."""
    raw = read_table(spark, folder, "visit_actions")
    if start_date is not None or end_date is not None:
        raw = filter_raw_by_date(raw, start_date, end_date)
    return normalize(raw)


def scan_actions_by_date(spark: SparkSession, folder: str,
                         start_date: str | None = "2026-03-10",
                         end_date: str | None = "2026-03-16") -> DataFrame:
    """Raw actions (values as stored) whose day partition lies in an inclusive range.

    The test is on ``date`` only: a late row counts under the day it landed
    in, and a session that crosses a bound is cut.
    """
    return filter_raw_by_date(read_table(spark, folder, "visit_actions"), start_date, end_date)


def normalize_actions(spark: SparkSession, folder: str) -> DataFrame:
    """The whole action log as typed rows, repeats kept."""
    return normalize(read_table(spark, folder, "visit_actions"))


def action_time_features(spark: SparkSession, folder: str,
                         reference: dt.datetime = dt.datetime(2026, 3, 15, 12, 0, 0),
                         as_of: dt.date | None = None) -> DataFrame:
    """Per action: date and time text, an hour key, seconds from ``reference`` and day flags."""
    actions = normalize_actions(spark, folder).select("session_id", "action_time")
    features = time_features(F.col("action_time"), reference, as_of)
    return actions.select("session_id", "action_time", *[c.alias(name) for name, c in features.items()])


# DuckDB statement computing normalize_actions over the raw ``visit_actions`` view.
def _id_list_sql(column: str) -> str:
    return (f"CASE WHEN nullif({column}, '') IS NOT NULL THEN list_filter(list_transform(list_filter("
            f"list_transform(string_split({column}, ','), lambda p: trim(p)), lambda p: regexp_full_match(p, '[+-]?[0-9]+')),"
            f" lambda p: try_cast(p AS BIGINT)), lambda v: v IS NOT NULL) END")


def day_sql(column: str) -> str:
    return (f"CASE WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({column}, '%Y-%m-%d') AS DATE) END")


ACTION_TIME_SQL = """CASE WHEN regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}')
       THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END"""

NORMALIZED_ACTIONS_SQL = f"""
SELECT {day_sql('date')} AS date, user_id, session_id, page_id,
  {ACTION_TIME_SQL} AS action_time,
  nullif(search_keyword, '') AS search_keyword, click_category_id, click_product_id,
  {_id_list_sql('order_category_ids')} AS order_category_ids,
  {_id_list_sql('order_product_ids')} AS order_product_ids,
  {_id_list_sql('pay_category_ids')} AS pay_category_ids,
  {_id_list_sql('pay_product_ids')} AS pay_product_ids
FROM visit_actions
"""


def scan_actions_by_date_sql(start_date: str | None = "2026-03-10", end_date: str | None = "2026-03-16") -> str:
    """DuckDB statement for scan_actions_by_date with the given bounds."""
    bounds = [f"{day_sql('date')} IS NOT NULL"]
    if start_date is not None:
        bounds.append(f"{day_sql('date')} >= DATE '{start_date}'")
    if end_date is not None:
        bounds.append(f"{day_sql('date')} <= DATE '{end_date}'")
    return f"SELECT * FROM visit_actions WHERE {' AND '.join(bounds)}"


SCAN_ACTIONS_BY_DATE_SQL = scan_actions_by_date_sql()

ACTION_TIME_FEATURES_SQL = f"""
WITH a AS ({NORMALIZED_ACTIONS_SQL})
SELECT session_id, action_time,
  strftime(action_time, '%Y-%m-%d') AS date_text,
  strftime(action_time, '%H:%M:%S') AS time_text,
  strftime(action_time, '%Y-%m-%d_%H') AS date_hour,
  date_diff('second', TIMESTAMP '2026-03-15 12:00:00', action_time) AS seconds_from_ref,
  action_time < TIMESTAMP '2026-03-15 12:00:00' AS is_before,
  action_time > TIMESTAMP '2026-03-15 12:00:00' AS is_after,
  CAST(action_time AS DATE) = current_date AS is_as_of_day,
  CAST(action_time AS DATE) = current_date - 1 AS is_day_before
FROM a
"""
