"""Per-session summaries, the user join and the visit/step length statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.functions.calendar import clock_seconds
from sessionlens.functions.ratios import half_up_ratio
from sessionlens.sources.actions import NORMALIZED_ACTIONS_SQL, load_actions
from sessionlens.tables import read_table

SESSION_COLUMNS = ["session_id", "user_id", "search_keywords", "click_category_ids",
                   "start_time", "end_time", "visit_length", "step_length"]
USER_ATTRIBUTES = ["age", "professional", "city", "sex"]

# Visit-length buckets in seconds, bounds inclusive; None means no upper bound.
VISIT_BUCKETS = [
    ("1s_3s", 1, 3), ("4s_6s", 4, 6), ("7s_9s", 7, 9), ("10s_30s", 10, 30), ("30s_60s", 31, 60),
    ("1m_3m", 61, 180), ("3m_10m", 181, 600), ("10m_30m", 601, 1800), ("30m", 1801, None),
]
# Step-length buckets in actions, bounds inclusive; None means no upper bound.
STEP_BUCKETS = [
    ("1_3", 1, 3), ("4_6", 4, 6), ("7_9", 7, 9), ("10_30", 10, 30), ("30_60", 31, 60), ("60", 61, None),
]


def summarize_sessions(actions: DataFrame) -> DataFrame:
    """One row per session_id from normalized actions.

    A single hash aggregation: counts, min/max and the distinct sets are all
    combined map-side before the shuffle, so a session with a huge number of
    actions still sends only one partial row per input partition.
    """
    agg = actions.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.array_sort(F.collect_set("search_keyword")).alias("search_keywords"),
        F.array_sort(F.collect_set("click_category_id")).alias("click_category_ids"),
        F.min("action_time").alias("start_time"),
        F.max("action_time").alias("end_time"),
        F.count(F.lit(1)).alias("step_length"),
    )
    return agg.select(
        "session_id", "user_id", "search_keywords", "click_category_ids", "start_time", "end_time",
        (clock_seconds(F.col("end_time")) - clock_seconds(F.col("start_time"))).alias("visit_length"),
        "step_length",
    )


def join_users(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Add the user's age, profession, city and sex; sessions of unknown users drop out.

    A plain equi-join: AQE turns it into a broadcast join when the measured
    user side is small, and splits a hot user's partition (a crawler) when it
    is not.
    """
    profile = users.select("user_id", *USER_ATTRIBUTES)
    return sessions.join(profile, "user_id", "inner").select(*SESSION_COLUMNS, *USER_ATTRIBUTES)


def in_range(c: Column, lo: int, hi: int | None) -> Column:
    return (c >= lo) if hi is None else c.between(lo, hi)


def length_histogram(sessions: DataFrame, column: str, buckets) -> DataFrame:
    """Sessions per inclusive length bucket, every bucket present.

    One global aggregate of conditional counts (a single partial row per
    partition), unpivoted afterwards; no shuffle of session rows.
    """
    counts = sessions.agg(*[F.count_if(in_range(F.col(column), lo, hi)).alias(name)
                            for name, lo, hi in buckets])
    stack = ", ".join(f"'{name}', {lo}L, {('CAST(NULL AS BIGINT)' if hi is None else f'{hi}L')}, `{name}`"
                      for name, lo, hi in buckets)
    return counts.selectExpr(
        f"stack({len(buckets)}, {stack}) as (bucket, min_length, max_length, session_count)")


def aggregate_ratios(sessions: DataFrame, *by: str) -> DataFrame:
    """One row (for each ``by``): session count and each bucket's share, rounded half up to two places.

    Zero-length sessions count in the divisor; with no sessions and no ``by`` the
    row still exists with count 0 and NULL ratios.
    """
    n = F.count(F.lit(1))
    visit = [half_up_ratio(F.count_if(in_range(F.col("visit_length"), lo, hi)), n)
             .alias(f"visit_length_{name}_ratio") for name, lo, hi in VISIT_BUCKETS]
    step = [half_up_ratio(F.count_if(in_range(F.col("step_length"), lo, hi)), n)
            .alias(f"step_length_{name}_ratio") for name, lo, hi in STEP_BUCKETS]
    return sessions.groupBy(*by).agg(n.alias("session_count"), *visit, *step)


def session_summary(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    """One summary row per session over the actions in the date range (all by default)."""
    return summarize_sessions(load_actions(spark, folder, start_date, end_date))


def sessions_with_users(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    """Session summaries with the user's age, profession, city and sex."""
    sessions = session_summary(spark, folder, start_date, end_date)
    return join_users(sessions, read_table(spark, folder, "user_profiles"))


def visit_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions in each of the nine visit-length ranges (length 0 or NULL in none)."""
    return length_histogram(session_summary(spark, folder), "visit_length", VISIT_BUCKETS)


def step_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions in each of the six step-count ranges."""
    return length_histogram(session_summary(spark, folder), "step_length", STEP_BUCKETS)


# DuckDB statements over the raw views, for cross-checking the jobs above.
def session_summary_sql(actions_sql: str) -> str:
    """Session summaries of the normalized actions produced by ``actions_sql``."""
    return f"""
SELECT session_id, min(user_id) AS user_id,
  list_sort(list_distinct(list(search_keyword))) AS search_keywords,
  list_sort(list_distinct(list(click_category_id))) AS click_category_ids,
  min(action_time) AS start_time, max(action_time) AS end_time,
  date_diff('second', min(action_time), max(action_time)) AS visit_length,
  count(*) AS step_length
FROM ({actions_sql}) a GROUP BY session_id
"""


def sessions_with_users_sql(actions_sql: str) -> str:
    return f"""
SELECT s.*, u.age, u.professional, u.city, u.sex
FROM ({session_summary_sql(actions_sql)}) s JOIN user_profiles u ON s.user_id = u.user_id
"""


def _histogram_sql(column: str, buckets) -> str:
    rows = ", ".join(f"('{name}', {lo}, {'NULL' if hi is None else hi}, {i})"
                     for i, (name, lo, hi) in enumerate(buckets))
    return f"""
WITH s AS ({session_summary_sql(NORMALIZED_ACTIONS_SQL)}),
b(bucket, min_length, max_length, pos) AS (VALUES {rows})
SELECT b.bucket, CAST(b.min_length AS BIGINT) AS min_length, CAST(b.max_length AS BIGINT) AS max_length,
  CAST((SELECT count(*) FROM s WHERE s.{column} >= b.min_length
        AND (b.max_length IS NULL OR s.{column} <= b.max_length)) AS BIGINT) AS session_count
FROM b ORDER BY b.pos
"""


VISIT_LENGTH_HISTOGRAM_SQL = _histogram_sql("visit_length", VISIT_BUCKETS)
STEP_LENGTH_HISTOGRAM_SQL = _histogram_sql("step_length", STEP_BUCKETS)


SESSION_SUMMARY_SQL = session_summary_sql(NORMALIZED_ACTIONS_SQL)
SESSIONS_WITH_USERS_SQL = sessions_with_users_sql(NORMALIZED_ACTIONS_SQL)


def aggregate_ratios_sql(sessions_sql: str) -> str:
    """One row of bucket shares over the sessions of ``sessions_sql``, rounded half up exactly."""
    def ratio(cond: str) -> str:
        return (f"CASE WHEN count(*) > 0 THEN CAST((200 * count(*) FILTER (WHERE {cond}) + count(*)) "
                f"// (2 * count(*)) AS DOUBLE) / 100 END")

    def cond(column: str, lo: int, hi: int | None) -> str:
        return f"{column} >= {lo}" if hi is None else f"{column} BETWEEN {lo} AND {hi}"

    visit = [f"{ratio(cond('visit_length', lo, hi))} AS visit_length_{name}_ratio" for name, lo, hi in VISIT_BUCKETS]
    step = [f"{ratio(cond('step_length', lo, hi))} AS step_length_{name}_ratio" for name, lo, hi in STEP_BUCKETS]
    return f"SELECT count(*) AS session_count, {', '.join(visit + step)} FROM ({sessions_sql}) s"
