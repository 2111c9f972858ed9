"""Products that are ordered together, as recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlens.sources.actions import NORMALIZED_ACTIONS_SQL, load_actions
from sessionlens.tables import written

RELATED = 10
# A basket's products are paired in cells of two slices of at most so many products.
SLICE = 256


def baskets(actions: DataFrame) -> DataFrame:
    """The distinct products ordered in each session, in ascending order.

    Repeats are dropped before the shuffle, so a basket is never larger than the
    range of products.
    """
    ordered = actions.select("session_id", F.explode("order_product_ids").alias("product_id"))
    return ordered.groupBy("session_id").agg(F.array_sort(F.collect_set("product_id")).alias("products"))


def shared_baskets(filled: DataFrame, slice_size: int = SLICE) -> DataFrame:
    """product_id, other_id (the larger one) and the number of baskets that hold both.

    A basket of n products has n * n / 2 pairs. Large baskets are therefore cut
    into slices, and each two slices make a cell that can go to any task; small
    ones are one cell and stay where they are.
    """
    last = F.ceil(F.size("products") / slice_size) - 1
    cells = (filled.withColumn("last", last).withColumn("low", F.explode(F.sequence(F.lit(0), "last")))
             .withColumn("high", F.explode(F.sequence("low", "last"))))
    one, other = (F.slice("products", F.col(c).cast("int") * slice_size + 1, slice_size) for c in ("low", "high"))
    cells = cells.select("session_id", "last", "low", "high", one.alias("one"), other.alias("other"))
    dealt = cells.where("last = 0").unionByName(cells.where("last > 0").repartition("session_id", "low", "high"))
    pairs = (dealt.select(F.explode("one").alias("product_id"), "other")
             .select("product_id", F.explode(F.filter("other", lambda x: x > F.col("product_id"))).alias("other_id")))
    return pairs.groupBy("product_id", "other_id").agg(F.count(F.lit(1)).alias("session_count"))


def related_products(actions: DataFrame, most: int = RELATED) -> DataFrame:
    """The products that share most baskets with each product, over normalized actions.

    Ties go to the smaller id. ``share`` is the part of the product's baskets
    that hold the other one too.
    """
    filled = written(baskets(actions), "baskets")
    shared = shared_baskets(filled)
    both = shared.select("product_id", F.col("other_id").alias("related_product_id"), "session_count").unionByName(
        shared.select(F.col("other_id").alias("product_id"), F.col("product_id").alias("related_product_id"), "session_count"))
    best_first = Window.partitionBy("product_id").orderBy(F.desc("session_count"), "related_product_id")
    ranked = both.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= most)
    totals = filled.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(F.count(F.lit(1)).alias("total"))
    return ranked.join(totals, "product_id").select(
        "product_id", "rank", "related_product_id", "session_count", (F.col("session_count") / F.col("total")).alias("share"))


def products_ordered_together(spark: SparkSession, folder: str) -> DataFrame:
    """For each product, the ten others most often ordered in the same sessions."""
    return related_products(load_actions(spark, folder))


# DuckDB statement for cross-checking products_ordered_together.
PRODUCTS_ORDERED_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT session_id, unnest(order_product_ids) AS product_id FROM ({NORMALIZED_ACTIONS_SQL})),
p AS (SELECT x.product_id, y.product_id AS related_product_id, count(*) AS session_count
      FROM b x JOIN b y ON x.session_id = y.session_id AND x.product_id <> y.product_id GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY session_count DESC, related_product_id) AS INTEGER) AS rank FROM p)
SELECT r.product_id, rank, related_product_id, session_count, session_count / n AS share
FROM r JOIN (SELECT product_id, count(*) AS n FROM b GROUP BY product_id) t ON r.product_id = t.product_id WHERE rank <= {RELATED}
"""
