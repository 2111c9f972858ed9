"""Connected components of links between records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.tables import saved

# A record with very many links is split over so many parts in every join.
PARTS = 16


def _attach(edges: DataFrame) -> DataFrame:
    """Link all neighbours of every ``a`` to the least among them and ``a`` itself."""
    spread = edges.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(PARTS)).cast("int"))
    # The least of each part first, so that a hub's links never meet in one task.
    least = (spread.groupBy("a", "part").agg(F.min("b").alias("least")).groupBy("a").agg(F.min("least").alias("least"))
             .select("a", F.least("a", "least").alias("least")).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))))
    return spread.join(least, ["a", "part"]).select("a", "b", "least")


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its least id) of every record in ``links``, which has columns a and b.

    Two steps alternate until nothing changes: every record links its larger
    neighbours to its least neighbour, then its smaller ones. The number of
    links never grows, and each round is written out, so plans stay short.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = _attach(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        small = _attach(large)
        edges = saved(small.select(F.col("b").alias("a"), F.col("least").alias("b")).union(small.select("a", F.col("least").alias("b"))).where("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(edges.select("b", "b")).distinct()
        before = now
