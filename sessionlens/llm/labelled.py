"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.tables import held_out


def training_labels(labels: DataFrame, target: str) -> DataFrame:
    """doc_id and ``label`` of the rows that may be learnt from: a label is given and the document isn't held out."""
    return labels.where(F.col("doc_id").isNotNull() & F.col(target).isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", F.col(target).cast("int").alias("label"))


def pick(rows: DataFrame, most: int) -> DataFrame:
    """At most ``most`` rows, the same on every run, chosen by a hash of doc_id."""
    return rows.orderBy(F.xxhash64("doc_id", F.lit("pick")), "doc_id").limit(most)


def with_texts(picked: DataFrame, documents: DataFrame) -> DataFrame:
    """The texts of picked rows. ``picked`` is bounded by pick(), so it goes to every task."""
    return documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
