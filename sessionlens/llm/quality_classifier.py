"""Text quality by positive-unlabelled learning."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm import text_arrays
from sessionlens.llm.labelled import pick, training_labels, with_texts
from sessionlens.llm.tables import held_out, read_table

# At most so many trusted and so many unlabelled documents are learnt from.
TRUSTED, UNLABELLED = 4_000, 8_000
THRESHOLD = 0.3
ROUNDS = 600
# Characters by kind; those of a group count as one, all other bytes by themselves as the last kind.
KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n", ".", ",;:", "!", "?", "|", "#$%&*", "<>/=", "\"'", "()[]{}"]
_KIND = np.full(256, 15, dtype=np.int64)
_KIND[128:] = 14
for _i, _characters in enumerate(KINDS):
    _KIND[[ord(c) for c in _characters]] = _i
WIDTH = 16 * 16 + 1


def shape(column: pa.Array) -> np.ndarray:
    """One row a text: square roots of the shares of each pair of neighbouring kinds, and a constant.

    An empty text has the constant alone.
    """
    out = [np.zeros((0, WIDTH), np.float32)]
    for block in text_arrays.blocks(column):
        texts = len(block.offsets) - 1
        kinds = _KIND[block.data]
        owner = np.repeat(np.arange(texts), np.diff(block.offsets))
        within = owner[1:] == owner[:-1]
        pairs = (owner[1:] * 256 + kinds[:-1] * 16 + kinds[1:])[within]
        counts = np.bincount(pairs, minlength=texts * 256).reshape(texts, 256)
        shares = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
        out.append(np.hstack([shares, np.ones((texts, 1))]).astype(np.float32))
    return np.concatenate(out)


def train(trusted: np.ndarray, unlabelled: np.ndarray, prior: float) -> np.ndarray:
    """Weights of a logistic model that minimise the non-negative unbiased risk.

    The risk on negatives is that of calling unlabelled texts negative, less
    ``prior`` times that of calling trusted ones so. It can't truly be below 0;
    when it is, the model has begun to learn the sample by heart, and the step
    goes the other way. Adam steps on the whole sample.
    """
    w, mean, square = np.zeros(WIDTH), np.zeros(WIDTH), np.zeros(WIDTH)
    if not len(trusted) or not len(unlabelled):
        w[-1] = np.log(prior / (1 - prior))
        return w
    for t in range(1, ROUNDS + 1):
        zp, zu = trusted @ w, unlabelled @ w
        up = trusted.T @ (1 / (1 + np.exp(zp))) / len(zp)
        negative = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        slope = unlabelled.T @ (1 / (1 + np.exp(-zu))) / len(zu) - prior * (trusted.T @ (1 / (1 + np.exp(-zp))) / len(zp))
        step = -prior * up + slope if negative >= 0 else -slope
        step = step + 1e-5 * w
        mean, square = 0.9 * mean + 0.1 * step, 0.999 * square + 0.001 * step**2
        w -= 0.1 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.999**t)) + 1e-8)
    return w


def fit(documents: DataFrame, labels: DataFrame, trusted: int = TRUSTED, unlabelled: int = UNLABELLED) -> np.ndarray:
    """train() on bounded samples of documents that aren't held out.

    Positives are those labelled good; the unlabelled sample is drawn from all
    documents, whatever their label. The class prior is estimated by the rate
    of good ones among all labels that may be learnt from.
    """
    known = training_labels(labels, "quality")
    rate = known.agg(F.avg("label")).first()[0]
    prior = min(max(0.5 if rate is None else rate, 0.01), 0.99)
    anyone = documents.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", F.lit(0).alias("label"))
    picked = pick(known.where("label = 1"), trusted).union(pick(anyone, unlabelled))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = shape(batch["text"])
            ends = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * WIDTH)
            yield pa.RecordBatch.from_arrays([batch["label"], pa.ListArray.from_arrays(ends, pa.array(rows.ravel()))], ["label", "shape"])

    sample = with_texts(picked, documents).select("label", "text").mapInArrow(features, "label int, shape array<float>").toArrow()
    rows = np.array(sample["shape"].combine_chunks().flatten()).reshape(-1, WIDTH).astype(float)
    good = np.array(sample["label"].to_pylist(), dtype=int) == 1
    return train(rows[good], rows[~good], prior)


def score(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id and the probability that its text is good. NULL counts as an empty text."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(1 / (1 + np.exp(-(shape(batch["text"]) @ weights))))], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(judge, f"doc_id {kind}, score double")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of the quality of the trusted ones."""
    documents = read_table(spark, folder, "documents")
    scored = score(documents, fit(documents, read_table(spark, folder, "labels")))
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
