"""Mixing sources to target weights with capped repetition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlens.llm.running import running_total
from sessionlens.llm.tables import read_table, saved, words

CYCLE = (3.0, 1.0, 2.0)
BUDGET = 1.5
MAX_EPOCHS = 2.0


def cycled_weights(sizes: DataFrame, cycle: Sequence[float] = CYCLE) -> DataFrame:
    """Give the sources, in code point order with NULL last, the weights of ``cycle`` in turn."""
    place = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int")))


def water_fill(sizes: DataFrame, budget: float = BUDGET, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Targets for sources with columns source, source_size and weight.

    ``budget`` times the size of everything is shared by weight. A source
    stops at ``max_epochs`` times its own size and its excess goes to the
    others by weight until none is above. That ends where every open source
    gets the same amount per weight, its level. Sources fill up in the order
    of cap over weight, so one sorted pass finds the level: a source is full
    if the level that would just fill it doesn't overrun the budget. If all
    are full, the budget can't be met and every target is its cap. Empty
    sources get 0. The table has one row a source, not one a document.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    everything = Window.partitionBy(F.lit(0))
    order = everything.orderBy("fills_at", F.col("source").asc_nulls_last())
    filled = order.rowsBetween(Window.unboundedPreceding, -1)
    ranked = (sizes.withColumn("cap", cap).withColumn("fills_at", F.col("cap") / F.col("weight"))
              .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(budget)))
              .withColumn("caps_before", F.coalesce(F.sum("cap").over(filled), F.lit(0.0)))
              .withColumn("weight_left", F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("level", (F.col("total") - F.col("caps_before")) / F.col("weight_left")))
    level = F.min(F.when(F.col("fills_at") > F.col("level"), F.struct("fills_at", "level"))).over(everything)["level"]
    return ranked.select("source", "source_size", "weight", F.coalesce(F.least(F.col("cap"), level * F.col("weight")), F.col("cap")).alias("target"))


def sized(documents: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``_size``, the words of the text, and ``_draw``, a seeded hash of doc_id and text; NULL for a text without words."""
    size = F.size(words(F.col("text"))).cast("long")
    return documents.withColumn("_size", size).withColumn("_draw", F.when(F.col("_size") > 0, F.xxhash64(F.lit(seed), "doc_id", "text")))


def cut_offs(draws: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source: how often every document is taken (``whole``), and the hash up to which once more (``last``).

    ``draws`` has source, _size and _draw; ``targets`` comes from water_fill().
    A source at 1.4 epochs takes every document once and some a second time:
    those first by hash, up to 0.4 of the source's size. The words taken thus
    miss the target by half a document at most, or half of all rows with one id and text.
    """
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    goals = targets.withColumn("whole", F.floor(epochs)).withColumn("part", (epochs - F.col("whole")) * F.col("source_size"))
    alike = draws.where("_draw is not null").groupBy("source", "_draw").agg(F.sum("_size").alias("_size"))
    ranked = running_total(alike, "source", F.col("_draw"), F.col("_size"), "reached")
    parts = goals.select(F.col("source").alias("_source"), "part")
    more = (ranked.join(parts, F.col("source").eqNullSafe(F.col("_source"))).where(F.col("reached") - F.col("_size") / 2 < F.col("part"))
            .groupBy("_source").agg(F.max("_draw").alias("last")))
    return (goals.join(more, F.col("source").eqNullSafe(F.col("_source")), "left")
            .select(F.col("source").alias("_source"), "source_size", "target", "whole", "last"))


def source_sizes(documents: DataFrame) -> DataFrame:
    return documents.groupBy("source").agg(F.sum("_size").alias("source_size"))


def planned(documents: DataFrame, budget: float = BUDGET, max_epochs: float = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """Add _size, _source, source_size, target and ``_times``, how often the mix of cycled weights takes each document.

    Only sizes and hashes are shuffled to find the cut-offs, of which there is
    one a source; each document is then decided where it is. Rows of equal id
    and text are taken alike, and documents without words for whole repetitions
    only. NULL is a source like any other. Equal inputs and seeds give equal mixes,
    and an empty table gives an empty one.
    """
    rows = sized(documents, seed)
    draws = saved(rows.select("source", "_size", "_draw"), "mix-sizes")
    targets = saved(water_fill(cycled_weights(source_sizes(draws)), budget, max_epochs), "mix-targets")
    cuts = saved(cut_offs(draws, targets), "mix-cut-offs")
    more = F.coalesce(F.col("_draw") <= F.col("last"), F.lit(False)).cast("long")
    return (rows.join(cuts, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("_times", (F.col("whole") + more).cast("long")))


def mix_plan(documents: DataFrame, budget: float = BUDGET, max_epochs: float = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """Size, target and repetitions of every document under the cycled weights."""
    rows = planned(documents.select("doc_id", "source", "text"), budget, max_epochs, seed)
    return rows.select("doc_id", "source", F.col("_size").alias("size"), "source_size", "target", F.col("_times").alias("repeats"))


def mix_documents(documents: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as mix_plan() takes it, with all their columns."""
    rows = planned(documents.select(F.struct("*").alias("_row"), "doc_id", "source", "text")).where("_times > 0")
    return rows.select("_row", F.explode(F.sequence(F.lit(1), F.col("_times").cast("int")))).select("_row.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words each document gives to a mix of 1.5 times the corpus, sources weighted 3, 1, 2 in turn."""
    plan = mix_plan(read_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "repeats")
