"""Time-stratified, reproducible session sampling.

A sample of ``n`` sessions is spread evenly over the days that have sessions
and, within a day, over its hours in proportion to their session counts.
Which sessions are drawn is decided by a seeded hash of the session id, so
the same seed gives the same sample however the input is partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlens.operators.cohort import task_detail_sql, task_sessions_sql
from sessionlens.operators.ranking import ACTION_DETAIL_COLUMNS, tag, task_detail
from sessionlens.operators.sessions import SESSION_SUMMARY_SQL, session_summary
from sessionlens.operators.tasks import DEFAULT_TASK_ID

SAMPLE_SIZE = 100
DEFAULT_SEED = "sessionlens"


def start_hour_keys(sessions: DataFrame) -> DataFrame:
    """Sessions with a start time, keyed by the date and hour it falls in."""
    return (sessions.where(F.col("start_time").isNotNull())
            .withColumn("date", F.to_date("start_time"))
            .withColumn("hour", F.hour("start_time")))


def count_per_hour(sessions: DataFrame, *by: str) -> DataFrame:
    """Sessions per (date, hour) of their start time, and per ``by``."""
    return (start_hour_keys(sessions).groupBy(*by, "date", "hour")
            .agg(F.count(F.lit(1)).alias("session_count")))


def hour_quotas(per_hour: DataFrame, n: int = SAMPLE_SIZE, *by: str) -> DataFrame:
    """How many sessions a sample of ``n`` takes from each (date, hour).

    ``per_day = n div days`` and ``quota = min(c, (c * per_day) div t)`` in
    integer arithmetic; leftovers are not redistributed. The input holds at
    most 24 rows per calendar day, so the whole-table window is bounded by
    the calendar, not by the data volume. Each ``by`` has a sample of its own.
    """
    by_date = Window.partitionBy(*by, "date")
    everything = Window.partitionBy(*by)
    with_totals = per_hour.withColumn("day_count", F.sum("session_count").over(by_date))
    days = F.size(F.collect_set("date").over(everything))
    per_day = F.call_function("div", F.lit(n), days)
    quota = F.least(F.col("session_count"),
                    F.call_function("div", F.col("session_count") * per_day, F.col("day_count")))
    return with_totals.select(*by, "date", "hour", "session_count", "day_count", quota.alias("quota"))


def draw_key(seed: str):
    """Seeded, partition-independent ordering key of a session."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col("session_id")))


def draw_sample(sessions: DataFrame, n: int = SAMPLE_SIZE, seed: str = DEFAULT_SEED, *by: str) -> DataFrame:
    """Exactly each hour's quota of sessions, uniformly without replacement.

    Quotas are at most ``n`` per hour, and the ``rn <= n`` literal bound
    lets Spark pre-limit every (date, hour) group before the shuffle
    (WindowGroupLimit), so a hot hour never ships more than ``n`` rows per
    partition. The quota table has at most 24 rows per day and is broadcast.
    """
    keyed = start_hour_keys(sessions)
    quotas = F.broadcast(hour_quotas(count_per_hour(sessions, *by), n, *by).select(*by, "date", "hour", "quota"))
    w = Window.partitionBy(*by, "date", "hour").orderBy(draw_key(seed), F.col("session_id"))
    ranked = keyed.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= n)
    return (ranked.join(quotas, [*by, "date", "hour"], "inner")
            .where(F.col("rn") <= F.col("quota"))
            .select(*sessions.columns))


def sessions_per_hour(spark: SparkSession, folder: str, start_date=None, end_date=None) -> DataFrame:
    """Number of sessions starting in each date and hour."""
    return count_per_hour(session_summary(spark, folder, start_date, end_date))


def hourly_sample_quota(spark: SparkSession, folder: str, n: int = SAMPLE_SIZE,
                        start_date: str | None = None, end_date: str | None = None) -> DataFrame:
    """Per (date, hour): sessions, sessions that day, and the hour's share of a sample of ``n``."""
    return hour_quotas(count_per_hour(session_summary(spark, folder, start_date, end_date)), n)


def session_random_extract(spark: SparkSession, folder: str, task_id: int = DEFAULT_TASK_ID,
                           n: int = SAMPLE_SIZE, seed: str = DEFAULT_SEED) -> DataFrame:
    """Reproducible time-stratified sample of about ``n`` of the task's cohort sessions."""
    detail = task_detail(spark, folder, task_id)
    sample = draw_sample(detail.sessions, n, seed)
    return tag(sample.select("session_id", "start_time", "search_keywords", "click_category_ids"), task_id)


def sampled_session_detail(spark: SparkSession, folder: str, task_id: int = DEFAULT_TASK_ID,
                           n: int = SAMPLE_SIZE, seed: str = DEFAULT_SEED) -> DataFrame:
    """All in-range cohort actions of the sessions in the task's sample."""
    detail = task_detail(spark, folder, task_id)
    # The sample has at most n rows: a proven bound, so the ids are broadcast.
    return tag(detail.actions_of(draw_sample(detail.sessions, n, seed)), task_id)


# DuckDB statements for cross-checking the sampling jobs.
def per_hour_sql(sessions_sql: str) -> str:
    return f"""
SELECT CAST(start_time AS DATE) AS date, CAST(hour(start_time) AS INTEGER) AS hour, count(*) AS session_count
FROM ({sessions_sql}) WHERE start_time IS NOT NULL GROUP BY 1, 2
"""


def quotas_sql(sessions_sql: str, n: int = SAMPLE_SIZE) -> str:
    return f"""
WITH h AS ({per_hour_sql(sessions_sql)}),
t AS (SELECT *, sum(session_count) OVER (PARTITION BY date) AS day_count FROM h),
d AS (SELECT {int(n)} // count(DISTINCT date) AS per_day FROM h)
SELECT date, hour, session_count, CAST(day_count AS BIGINT) AS day_count,
  CAST(least(session_count, (session_count * per_day) // day_count) AS BIGINT) AS quota
FROM t, d
"""


def sample_sql(sessions_sql: str, n: int = SAMPLE_SIZE, seed: str = DEFAULT_SEED) -> str:
    return f"""
WITH s AS (SELECT *, CAST(start_time AS DATE) AS date, CAST(hour(start_time) AS INTEGER) AS hour
           FROM ({sessions_sql}) WHERE start_time IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY date, hour ORDER BY md5('{seed}:' || session_id), session_id) AS rn
      FROM s),
q AS ({quotas_sql(sessions_sql, n)})
SELECT r.* EXCLUDE (date, hour, rn) FROM r JOIN q USING (date, hour) WHERE r.rn <= q.quota
"""


def task_sample_sql(task_id: int, n: int = SAMPLE_SIZE, seed: str = DEFAULT_SEED) -> str:
    return f"""
SELECT CAST({int(task_id)} AS BIGINT) AS task_id, session_id, start_time, search_keywords, click_category_ids
FROM ({sample_sql(task_sessions_sql(task_id), n, seed)})
"""


def task_sampled_detail_sql(task_id: int, n: int = SAMPLE_SIZE, seed: str = DEFAULT_SEED) -> str:
    return f"""
SELECT CAST({int(task_id)} AS BIGINT) AS task_id, {', '.join(ACTION_DETAIL_COLUMNS)}
FROM ({task_detail_sql(task_id)})
WHERE session_id IN (SELECT session_id FROM ({task_sample_sql(task_id, n, seed)}))
"""


SESSIONS_PER_HOUR_SQL = per_hour_sql(SESSION_SUMMARY_SQL)
HOURLY_SAMPLE_QUOTA_SQL = quotas_sql(SESSION_SUMMARY_SQL)
SESSION_RANDOM_EXTRACT_SQL = task_sample_sql(DEFAULT_TASK_ID)
SAMPLED_SESSION_DETAIL_SQL = task_sampled_detail_sql(DEFAULT_TASK_ID)
