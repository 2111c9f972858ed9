"""Weighted rendezvous hashing of records over shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm.running import running_total
from sessionlens.llm.tables import read_table

SHARDS = 8


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, numbered from 0, that wins ``key``.

    Every shard draws a uniform number u from a hash of the key and its own
    number, and the largest ``weight / -ln(u)`` wins. A shard's share of the
    keys follows its weight. Adding a shard, or raising one's weight, moves
    records only into that shard. Records with equal keys stay together; NULL
    is a key like any other.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    bids = []
    for shard, weight in enumerate(weights):
        mixed = F.xxhash64(F.xxhash64(key, F.lit(shard)), F.lit("shard"))
        uniform = (F.shiftrightunsigned(mixed, 11) + F.lit(0.5)) / F.lit(float(2**53))
        bids.append(F.struct((F.lit(float(weight)) / -F.log(uniform)).alias("bid"), F.lit(shard).alias("shard")))
    return F.greatest(*bids)["shard"] if len(bids) > 1 else F.lit(0)


def assign_shards(records: DataFrame, key: str, weights: Sequence[float] = (1.0,) * SHARDS, name: str = "shard") -> DataFrame:
    """The records with their shard in column ``name``, which replaces an older one.

    No row is moved or lost; rows with equal or NULL keys share a shard.
    """
    return records.withColumn(name, rendezvous_shard(F.col(key), weights))


def shard_layout(spark: SparkSession, folder: str, shards: int = SHARDS) -> DataFrame:
    """Where each document goes: its shard, its place in it, and its shard if there were one more.

    The size is the text's UTF-8 length plus one byte for the record's end.
    Places run from 0 without gaps, in an order mixed by hash.
    """
    body = F.coalesce(F.col("text"), F.lit(""))
    rows = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body.cast("binary")).alias("text_crc32"))
    rows = assign_shards(rows, "doc_id", (1.0,) * shards)
    rows = assign_shards(rows, "doc_id", (1.0,) * (shards + 1), "grown_shard")
    placed = running_total(rows, "shard", F.xxhash64("doc_id", "text_crc32"), F.lit(1), "place")
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", (F.col("place") - 1).alias("slot"), "grown_shard")
