"""Companies ranked by how much of the guarantee network leans on them (PageRank)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sessionlens.tables import read_table, written

DAMPING = 0.85
# Largest relative error of a score, and the steps taken between two written tables.
ERROR = 9e-4
STEPS = 5


def ranked(edges: DataFrame, damping: float = DAMPING, error: float = ERROR) -> DataFrame:
    """vertex_id and score of every company; the scores sum to 1.

    Every edge row is a link from src_code to dst_code. What companies without
    outgoing links would pass on goes to all alike, as does the undamped part.
    So scores are in proportion to the weights of a simpler sum without either:
    each company sends 1 along its links, damped and split at each step, and
    its weight is all that arrives there in any number of steps.

    What arrives in step k + 1 is at most r times what arrives in step k, if
    that held for every company in the step before. So r / (1 - r) times the
    last arrivals bounds what is still to come; as long as r isn't below 1, the
    damping bounds it. The steps end when no weight can grow by more than
    ``error`` of itself, however many that takes. A table without edges has no
    companies.
    """
    links = edges.where("src_code is not null and dst_code is not null").groupBy("src_code", "dst_code").agg(F.count(F.lit(1)).alias("n"))
    leaving = links.groupBy("src_code").agg(F.sum("n").alias("leaving"))
    links = written(links.join(leaving, "src_code").select("src_code", "dst_code", (F.col("n") * damping / F.col("leaving")).alias("part")), "link-parts")
    state = (links.select(F.explode(F.array("src_code", "dst_code")).alias("vertex_id")).distinct()
             .select("vertex_id", F.lit(1.0).alias("weight"), F.lit(1.0).alias("arrived"), F.lit(0.0).alias("growth")))
    step = 0
    while True:
        for _ in range(STEPS):
            arriving = (links.join(state.select(F.col("vertex_id").alias("src_code"), "arrived"), "src_code")
                        .groupBy(F.col("dst_code").alias("vertex_id")).agg(F.sum(F.col("part") * F.col("arrived")).alias("arriving")))
            new = F.coalesce("arriving", F.lit(0.0))
            state = state.join(arriving, "vertex_id", "left").select(
                "vertex_id", (F.col("weight") + new).alias("weight"), new.alias("arrived"),
                F.when(F.col("arrived") > 0, new / F.col("arrived")).otherwise(F.lit(0.0)).alias("growth"))
        step += STEPS
        seen = Observation()
        state = written(state.observe(seen, F.count(F.lit(1)).alias("companies"), F.sum("weight").alias("total"), F.max("growth").alias("growth"),
                                      F.max(F.col("arrived") / F.col("weight")).alias("last")), "company-weights")
        found = seen.get
        if not found["companies"]:
            break
        to_come = found["companies"] * damping ** (step + 1) / (1 - damping)
        if found["growth"] < 1:
            to_come = min(to_come, found["last"] * found["growth"] / (1 - found["growth"]))
        if to_come <= error:
            break
    return state.select("vertex_id", (F.col("weight") / F.lit(found["total"])).alias("score"))


def company_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Every company's share of the importance that guarantees pass on, directly and through others."""
    return ranked(read_table(spark, folder, "guarantee_edges"))
