"""Category counts, the top-category ranking and the top sessions per category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlens.operators.cohort import cohort_actions, cohort_sessions, task_actions, task_detail_sql
from sessionlens.operators.tasks import DEFAULT_TASK_ID, TaskParams, load_task_params
from sessionlens.sources.actions import NORMALIZED_ACTIONS_SQL, normalize_actions

TOP_CATEGORIES = 10
TOP_SESSIONS = 10
ACTION_DETAIL_COLUMNS = ["user_id", "session_id", "page_id", "action_time", "search_keyword",
                         "click_category_id", "click_product_id", "order_category_ids",
                         "order_product_ids", "pay_category_ids", "pay_product_ids"]


def category_events(actions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One (category_id, kind) row per click, and per element of the order and pay lists.

    A single generator over each action replaces the three separate scans
    and the three outer joins of a naive plan. ``keep`` names action columns
    carried along.
    """
    click = F.when(F.col("click_category_id").isNotNull(),
                   F.array(F.struct(F.col("click_category_id").alias("category_id"), F.lit("click").alias("kind"))))
    orders = F.transform(F.col("order_category_ids"),
                         lambda c: F.struct(c.alias("category_id"), F.lit("order").alias("kind")))
    pays = F.transform(F.col("pay_category_ids"),
                       lambda c: F.struct(c.alias("category_id"), F.lit("pay").alias("kind")))
    empty = F.array().cast("array<struct<category_id:bigint,kind:string>>")
    events = F.concat(F.coalesce(click, empty), F.coalesce(orders, empty), F.coalesce(pays, empty))
    return actions.select(*keep, F.inline(events)).where(F.col("category_id").isNotNull())


def _kind_counts_agg():
    return [F.count_if(F.col("kind") == "click").alias("click_count"),
            F.count_if(F.col("kind") == "order").alias("order_count"),
            F.count_if(F.col("kind") == "pay").alias("pay_count")]


def count_categories(actions: DataFrame) -> DataFrame:
    """Click, order and payment counts per category touched at least once; missing counts are 0."""
    return category_events(actions).groupBy("category_id").agg(*_kind_counts_agg())


def count_session_categories(actions: DataFrame, *by: str) -> DataFrame:
    """Click, order and payment counts per (session, category) and ``by``, combined map-side."""
    return category_events(actions, ("session_id", *by)).groupBy("session_id", *by, "category_id").agg(*_kind_counts_agg())


def sum_categories(session_categories: DataFrame) -> DataFrame:
    """Per-category totals of per-session counts."""
    return session_categories.groupBy("category_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("click_count", "order_count", "pay_count")])


def rank_categories(counts: DataFrame, k: int = TOP_CATEGORIES) -> DataFrame:
    """First ``k`` by clicks, orders, payments (all descending), then category id.

    ``orderBy`` + ``limit`` plans as a TakeOrderedAndProject: each partition
    keeps its own top ``k`` and only those rows meet in one task.
    """
    return counts.orderBy(F.desc("click_count"), F.desc("order_count"), F.desc("pay_count"),
                          F.asc("category_id")).limit(k)


def session_clicks(detail: DataFrame, categories: DataFrame | None = None) -> DataFrame:
    """Click rows per (category, session), optionally only for the given categories."""
    clicks = detail.where(F.col("click_category_id").isNotNull())
    if categories is not None:
        clicks = clicks.join(F.broadcast(categories.select(F.col("category_id").alias("click_category_id"))),
                             "click_category_id", "left_semi")
    return (clicks.groupBy(F.col("click_category_id").alias("category_id"), "session_id")
            .agg(F.count(F.lit(1)).alias("click_count")))


def top_sessions(clicks: DataFrame, k: int = TOP_SESSIONS) -> DataFrame:
    """Per category, the ``k`` sessions with most clicks (ties by session id).

    The literal bound lets Spark insert a WindowGroupLimit before and after
    the shuffle, so a category clicked by millions of sessions ships only
    ``k`` rows per partition.
    """
    w = Window.partitionBy("category_id").orderBy(F.desc("click_count"), F.asc("session_id"))
    return clicks.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= k).drop("rn")


def tag(df: DataFrame, task_id: int) -> DataFrame:
    return df.select(F.lit(task_id).cast("bigint").alias("task_id"), *df.columns)


class TaskDetail:
    """A task's in-range actions, cohort sessions and cohort category counts, built once per task.

    Category work never shuffles raw actions: actions are first reduced to
    per-(session, category) counts (combined map-side), those rows are kept
    for cohort sessions, and totals are sums of them. Raw actions are read
    again only for bounded id sets (top and sampled sessions), through
    broadcast semi-joins that need no shuffle.
    """

    def __init__(self, spark: SparkSession, folder: str, params: TaskParams):
        self.params = params
        self.actions = task_actions(spark, folder, params)
        self.sessions = cohort_sessions(spark, folder, params, self.actions)
        self.session_categories = count_session_categories(self.actions).join(
            self.sessions.select("session_id"), "session_id", "left_semi")

    @property
    def detail(self) -> DataFrame:
        """Every in-range action of the cohort sessions."""
        return cohort_actions(self.actions, self.sessions)

    def category_counts(self) -> DataFrame:
        return sum_categories(self.session_categories)

    def top_categories(self) -> DataFrame:
        return rank_categories(self.category_counts())

    def top_category_clicks(self) -> DataFrame:
        # At most TOP_CATEGORIES ids: a proven bound, so broadcast.
        top = F.broadcast(self.top_categories().select("category_id"))
        clicked = self.session_categories.where(F.col("click_count") > 0).join(top, "category_id", "left_semi")
        return clicked.select("category_id", "session_id", "click_count")

    def top_sessions(self) -> DataFrame:
        return top_sessions(self.top_category_clicks())

    def actions_of(self, session_ids: DataFrame) -> DataFrame:
        """In-range actions of a bounded set of cohort sessions (broadcast, no shuffle of actions)."""
        return self.actions.join(F.broadcast(session_ids.select("session_id").distinct()), "session_id",
                                 "left_semi").select(*ACTION_DETAIL_COLUMNS)

    def top_session_detail(self) -> DataFrame:
        # At most TOP_CATEGORIES * TOP_SESSIONS ids.
        return self.actions_of(self.top_sessions())


def task_detail(spark: SparkSession, folder: str, task_id: int) -> TaskDetail:
    return TaskDetail(spark, folder, load_task_params(spark, folder, task_id))


def category_counts(spark: SparkSession, folder: str, task_id: int = DEFAULT_TASK_ID) -> DataFrame:
    """Click, order and payment counts of every category the task's cohort touched."""
    return tag(task_detail(spark, folder, task_id).category_counts(), task_id)


def top_categories(spark: SparkSession, folder: str, task_id: int = DEFAULT_TASK_ID) -> DataFrame:
    """The ten hottest categories of the task's cohort and date range."""
    return tag(task_detail(spark, folder, task_id).top_categories(), task_id)


def top_category_session_clicks(spark: SparkSession, folder: str, task_id: int = DEFAULT_TASK_ID) -> DataFrame:
    """Per-session click counts on the task's top categories, all sessions."""
    return tag(task_detail(spark, folder, task_id).top_category_clicks(), task_id)


def top_sessions_per_category(spark: SparkSession, folder: str, task_id: int = DEFAULT_TASK_ID) -> DataFrame:
    """For each of the task's top categories, the ten sessions that clicked it most."""
    return tag(task_detail(spark, folder, task_id).top_sessions(), task_id)


def top_session_detail(spark: SparkSession, folder: str, task_id: int = DEFAULT_TASK_ID) -> DataFrame:
    """All in-range actions of the sessions ranked under the task's top categories."""
    return tag(task_detail(spark, folder, task_id).top_session_detail(), task_id)


def visited_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Every category id clicked, ordered or paid for at least once."""
    return category_events(normalize_actions(spark, folder)).select("category_id").distinct()


def _kind_counts(spark: SparkSession, folder: str, kind: str, name: str) -> DataFrame:
    events = category_events(normalize_actions(spark, folder)).where(F.col("kind") == kind)
    return events.groupBy("category_id").agg(F.count(F.lit(1)).alias(name))


def category_click_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Click rows per category over the whole action log."""
    return _kind_counts(spark, folder, "click", "click_count")


def category_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each category in order lists (an id twice in a list counts twice)."""
    return _kind_counts(spark, folder, "order", "order_count")


def category_pay_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each category in payment lists (an id twice in a list counts twice)."""
    return _kind_counts(spark, folder, "pay", "pay_count")


def session_category_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per (category, session) over the whole action log."""
    return session_clicks(normalize_actions(spark, folder))


# DuckDB statements for cross-checking the ranking jobs.
def category_events_sql(actions_sql: str) -> str:
    return f"""
SELECT click_category_id AS category_id, 'click' AS kind FROM ({actions_sql}) WHERE click_category_id IS NOT NULL
UNION ALL SELECT unnest(order_category_ids), 'order' FROM ({actions_sql}) WHERE order_category_ids IS NOT NULL
UNION ALL SELECT unnest(pay_category_ids), 'pay' FROM ({actions_sql}) WHERE pay_category_ids IS NOT NULL
"""


def category_counts_sql(actions_sql: str) -> str:
    return f"""
SELECT category_id,
  count(*) FILTER (WHERE kind = 'click') AS click_count,
  count(*) FILTER (WHERE kind = 'order') AS order_count,
  count(*) FILTER (WHERE kind = 'pay') AS pay_count
FROM ({category_events_sql(actions_sql)}) e WHERE category_id IS NOT NULL GROUP BY category_id
"""


def task_category_counts_sql(task_id: int) -> str:
    return f"SELECT CAST({int(task_id)} AS BIGINT) AS task_id, * FROM ({category_counts_sql(task_detail_sql(task_id))})"


def task_top_categories_sql(task_id: int) -> str:
    return f"""
SELECT * FROM ({task_category_counts_sql(task_id)})
ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id LIMIT {TOP_CATEGORIES}
"""


def task_top_category_clicks_sql(task_id: int) -> str:
    return f"""
SELECT CAST({int(task_id)} AS BIGINT) AS task_id, click_category_id AS category_id, session_id,
  count(*) AS click_count
FROM ({task_detail_sql(task_id)})
WHERE click_category_id IN (SELECT category_id FROM ({task_top_categories_sql(task_id)}))
GROUP BY click_category_id, session_id
"""


def task_top_sessions_sql(task_id: int) -> str:
    return f"""
SELECT task_id, category_id, session_id, click_count FROM (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id) AS rn
  FROM ({task_top_category_clicks_sql(task_id)})) WHERE rn <= {TOP_SESSIONS}
"""


def task_top_session_detail_sql(task_id: int) -> str:
    cols = ", ".join(ACTION_DETAIL_COLUMNS)
    return f"""
SELECT CAST({int(task_id)} AS BIGINT) AS task_id, {cols} FROM ({task_detail_sql(task_id)})
WHERE session_id IN (SELECT session_id FROM ({task_top_sessions_sql(task_id)}))
"""


CATEGORY_COUNTS_SQL = task_category_counts_sql(DEFAULT_TASK_ID)
TOP_CATEGORIES_SQL = task_top_categories_sql(DEFAULT_TASK_ID)
TOP_CATEGORY_SESSION_CLICKS_SQL = task_top_category_clicks_sql(DEFAULT_TASK_ID)
TOP_SESSIONS_PER_CATEGORY_SQL = task_top_sessions_sql(DEFAULT_TASK_ID)
TOP_SESSION_DETAIL_SQL = task_top_session_detail_sql(DEFAULT_TASK_ID)
VISITED_CATEGORIES_SQL = (f"SELECT DISTINCT category_id FROM ({category_events_sql(NORMALIZED_ACTIONS_SQL)}) "
                          f"WHERE category_id IS NOT NULL")


def _kind_count_sql(kind: str, name: str) -> str:
    return (f"SELECT category_id, count(*) AS {name} FROM ({category_events_sql(NORMALIZED_ACTIONS_SQL)}) "
            f"WHERE kind = '{kind}' AND category_id IS NOT NULL GROUP BY category_id")


CATEGORY_CLICK_COUNTS_SQL = _kind_count_sql("click", "click_count")
CATEGORY_ORDER_COUNTS_SQL = _kind_count_sql("order", "order_count")
CATEGORY_PAY_COUNTS_SQL = _kind_count_sql("pay", "pay_count")
SESSION_CATEGORY_CLICKS_SQL = f"""
SELECT click_category_id AS category_id, session_id, count(*) AS click_count
FROM ({NORMALIZED_ACTIONS_SQL}) WHERE click_category_id IS NOT NULL GROUP BY 1, 2
"""
