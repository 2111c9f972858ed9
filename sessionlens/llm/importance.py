"""Drawing the documents that are most like a target text collection, by importance weights of hashed words.

A word's bucket has a gain: how much commoner it is in the target than in the
documents, on a log scale. A document's weight is the mean gain of its words.
The sums behind the weights are taken on bits: the counts of a document's
buckets are cut into planes of BUCKETS bits, one for every binary digit, and so
are the gains. Digits i and j of both meet in the common bits of two planes,
each of which stands for 2 ** (i + j); so sums are exact whatever their order.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlens.llm import text_arrays
from sessionlens.llm.tables import read_table, saved

BUCKETS = 10_000
SCALE = 1000
PERCENT, LEAST_WORDS, SEED = 10, 20, 2024
_PLANE_WORDS = -(-BUCKETS // 64)
# Words up to this length are hashed together, byte by byte; longer ones one by one.
_SHORT = 32


def _crc_table() -> np.ndarray:
    """The effect of each byte on a CRC-32 checksum."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def word_buckets(block: text_arrays.Block) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word of a block, its checksum modulo BUCKETS, and the words' offsets in the texts."""
    _, starts, offsets = text_arrays.words(block)
    if not len(starts):
        return starts, offsets
    data = np.where((block.data >= 65) & (block.data <= 90), block.data + 32, block.data).astype(np.uint8)
    outside = (data < 48) | (data > 57) & (data < 97) | (data > 122) & (data < 128)
    # A word ends at the next byte outside of words or the next text.
    outside[block.offsets[:-1][block.offsets[:-1] < len(data)]] = True
    ends = np.append(np.flatnonzero(outside), len(data))
    sizes = ends[np.searchsorted(ends, starts, side="right")] - starts
    order = np.argsort(-sizes, kind="stable")
    at, sizes = starts[order], sizes[order]
    checksums = np.full(len(starts), 0xFFFFFFFF, dtype=np.uint32)
    for i in range(min(_SHORT, sizes[0])):
        # Longer words come first, so those with an i-th byte do.
        n = np.searchsorted(-sizes, -i, side="left")
        checksums[:n] = _CRC[(checksums[:n] ^ data[at[:n] + i]) & 0xFF] ^ (checksums[:n] >> 8)
    checksums ^= np.uint32(0xFFFFFFFF)
    for i in range(np.searchsorted(-sizes, -_SHORT, side="left")):
        checksums[i] = zlib.crc32(data[at[i]:at[i] + sizes[i]])
    buckets = np.empty(len(starts), dtype=np.int64)
    buckets[order] = checksums % np.uint32(BUCKETS)
    return buckets, offsets


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all of the column text. Every task adds up its own texts first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for block in text_arrays.blocks(batch["text"]):
                counts += np.bincount(word_buckets(block)[0], minlength=BUCKETS)
        full = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(counts[full])], ["bucket", "n"])

    counted = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS, dtype=np.int64)
    counts[counted["bucket"].to_numpy()] = counted["n"].to_numpy()
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """SCALE times the log of how much commoner each bucket is in the target, each bucket counting once more than it occurs; rounded down."""
    in_documents, in_target = float(documents.sum()) + BUCKETS, float(target.sum()) + BUCKETS
    return np.array([math.floor(SCALE * math.log((t + 1) * in_documents / ((s + 1) * in_target)))
                     for s, t in zip(map(float, documents), map(float, target), strict=True)])


def bit_planes(rows: np.ndarray, buckets: np.ndarray, values: np.ndarray, n_rows: int) -> np.ndarray:
    """Planes of the binary digits of values, which are above 0 and lie each in a row and bucket of its own.

    Bit b of [digit, row] belongs to bucket b; 64 bits make a word.
    """
    planes = np.zeros((int(values.max(initial=0)).bit_length(), n_rows * _PLANE_WORDS), dtype=np.uint64)
    words, bits = rows * _PLANE_WORDS + (buckets >> 6), np.uint64(1) << (buckets & 63).astype(np.uint64)
    for digit, plane in enumerate(planes):
        chosen = (values >> digit & 1).astype(bool)
        np.bitwise_or.at(plane, words[chosen], bits[chosen])
    return planes.reshape(-1, n_rows, _PLANE_WORDS)


def gain_planes(gains: np.ndarray) -> list[tuple[int, int, np.ndarray]]:
    """Sign, digit and plane of the gains, gains and losses apart."""
    out = []
    for sign in (1, -1):
        buckets = np.flatnonzero(sign * gains > 0)
        out += [(sign, digit, plane[0]) for digit, plane in enumerate(bit_planes(np.zeros_like(buckets), buckets, sign * gains[buckets], 1))]
    return out


def gain_sums(counts: np.ndarray, gains: list[tuple[int, int, np.ndarray]]) -> np.ndarray:
    """The sum of count times gain for each row, from planes of both."""
    sums = np.zeros(counts.shape[1], dtype=np.int64)
    for sign, j, gain in gains:
        for i, plane in enumerate(counts):
            sums += sign * (np.bitwise_count(plane & gain).sum(axis=1, dtype=np.int64) << (i + j))
    return sums


def weigh(text: Column, gains: np.ndarray) -> Column:
    """n_features, the number of words of a text, and weight, their mean gain rounded down; a text without words weighs 0."""
    planes = gain_planes(gains)

    @F.arrow_udf("n_features long, weight long")
    def weights(texts: pa.Array) -> pa.Array:
        sizes, sums = np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts), dtype=np.int64)
        for block in text_arrays.blocks(texts):
            buckets, offsets = word_buckets(block)
            sizes[block.rows] = np.diff(offsets)
            keys, counts = np.unique(np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)) * BUCKETS + buckets, return_counts=True)
            sums[block.rows] = gain_sums(bit_planes(keys // BUCKETS, keys % BUCKETS, counts, len(offsets) - 1), planes)
        return pa.StructArray.from_arrays([pa.array(sizes), pa.array(sums // np.maximum(sizes, 1))], ["n_features", "weight"])

    return weights(text)


def scored(documents: DataFrame, target: DataFrame, seed: int = SEED) -> DataFrame:
    """Add n_features, weight and score to documents, which have doc_id and text; target has text.

    The score is the weight plus SCALE times Gumbel noise drawn from a hash of
    seed and doc_id. The highest scores are then a sample without replacement in
    which a document's chance grows with e to the power of weight / SCALE. NULL texts have no words and NULL ids
    count as empty. Columns of the added names are replaced.
    """
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256), 1, 8)
    noise = F.floor(-SCALE * F.log(-F.log((F.conv(digits, 16, 10).cast("long") + 0.5) / 2.0**32)))
    return (documents.withColumn("_weighed", weigh(F.col("text"), gains))
            .withColumns({"n_features": F.col("_weighed.n_features"), "weight": F.col("_weighed.weight")})
            .withColumn("score", F.col("weight") + noise).drop("_weighed"))


def draw(rows: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """Add ``rank``: 1, 2, ... for the drawn part of the rows with enough words, highest score and then least doc_id first; else NULL.

    ``rows`` come from scored(). Scores are whole numbers in a range that
    logarithms bound, about 100,000 values however many rows there are. So the rows above each value are counted, and only
    rows of equal score are sorted. An empty table gives an empty one.
    """
    rows = saved(rows, "importance-scores")
    enough = F.col("n_features") >= least_words
    counts = rows.where(enough).groupBy("score").agg(F.count("*").alias("n")).toPandas().sort_values("score", ascending=False)
    size = percent * int(counts["n"].sum()) // 100
    counts["above"] = counts["n"].cumsum() - counts["n"]
    reached = counts[counts["above"] < size]
    last = int(reached["score"].min()) if len(reached) else None
    above = rows.sparkSession.createDataFrame(pa.table({"_score": pa.array(reached["score"], pa.int64()), "_above": pa.array(reached["above"], pa.int64())}))
    in_reach = enough & (F.col("score") >= F.lit(last).cast("long"))
    place = F.col("_above") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id", "n_features"))
    ranked = (rows.where(in_reach).join(F.broadcast(above), F.col("score") == F.col("_score")).withColumn("rank", place)
              .withColumn("rank", F.when(F.col("rank") <= size, F.col("rank"))).drop("_score", "_above"))
    return ranked.unionByName(rows.where(~F.coalesce(in_reach, F.lit(False))).withColumn("rank", F.lit(None).cast("long")))


def benchmark_like(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight and score towards the benchmark's texts, and its place among the tenth that is drawn."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    scores = scored(documents, read_table(spark, folder, "benchmark"))
    return draw(scores.select("doc_id", "n_features", "weight", "score"))
