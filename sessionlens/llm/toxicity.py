"""Toxicity by multiple-instance learning: sentence scores learnt from document labels."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm import text_arrays
from sessionlens.llm.labelled import pick, training_labels, with_texts
from sessionlens.llm.tables import held_out, read_table

# At most so many labelled documents are learnt from.
TRAINING_DOCUMENTS = 6_000
FEATURES = 1 << 18
ROUNDS = 200
_ENDS = np.zeros(256, dtype=bool)
_ENDS[[ord(c) for c in ".!?\n"]] = True


def _sentences(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each text: word features, each word's sentence from 0, and where sentences end in the bytes, and the bytes."""
    for block in text_arrays.blocks(column):
        hashes, starts, offsets = text_arrays.words(block)
        features = (hashes % np.uint64(FEATURES)).astype(np.int32)
        ends = np.flatnonzero(_ENDS[block.data]) if len(block.data) else np.zeros(0, np.int64)
        for i in range(len(offsets) - 1):
            low, high = block.offsets[i], block.offsets[i + 1]
            own = ends[np.searchsorted(ends, low):np.searchsorted(ends, high)] - low
            at = starts[offsets[i]:offsets[i + 1]] - low
            yield features[offsets[i]:offsets[i + 1]], np.searchsorted(own, at), own, block.data[low:high]


def telling(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> np.ndarray:
    """The word features that toxic documents have more often than chance would explain.

    The likelihood ratio of a feature's share of toxic documents against the
    overall share must exceed the number of features tried, so that next to
    none gets in by chance however many rare words there are.
    """
    def log(x: np.ndarray) -> np.ndarray:
        return np.log(np.maximum(x, 1e-300))

    distinct = [np.unique(f) for f, _ in texts]
    seen = np.bincount(np.concatenate(distinct), minlength=FEATURES)
    toxic = np.bincount(np.concatenate([f for f, label in zip(distinct, labels, strict=True) if label]), minlength=FEATURES)
    rate = labels.mean()
    share = toxic / np.maximum(seen, 1)
    ratio = toxic * (log(share) - log(rate)) + (seen - toxic) * (log(1 - share) - log(1 - rate))
    return np.flatnonzero((share > rate) & (ratio > np.log(np.count_nonzero(seen > 1) + 1)))


def train(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Word weights and bias such that noisy-or over sentences explains the labels.

    ``texts`` has word features and sentence numbers. A sentence is toxic with
    probability p, the logistic of its words' weights; a document with
    1 - product(1 - p). Only documents' labels are known, so a toxic document
    puts the blame on the sentences that already look worst. Adagrad steps on
    the whole sample; without both labels every score is their constant rate.
    """
    weights = np.zeros(FEATURES, dtype=np.float32)
    if not len(labels) or labels.min() == labels.max():
        return weights, 12.0 if len(labels) and labels[0] else -12.0
    kept = telling(texts, labels)
    place = np.full(FEATURES, -1)
    place[kept] = np.arange(len(kept))
    words, sentence, owner = [], [], []
    for i, (features, number) in enumerate(texts):
        known = place[features] >= 0
        words.append(place[features[known]])
        sentence.append(number[known] + len(owner))
        owner.extend([i] * (int(number.max()) + 1 if len(number) else 0))
    words, sentence, owner = np.concatenate(words), np.concatenate(sentence), np.array(owner)
    w, bias = np.zeros(len(kept)), -5.0
    squares, bias_squares = np.full(len(w), 1e-8), 1e-8
    positive = labels[owner] == 1
    for _ in range(ROUNDS):
        z = bias + np.bincount(sentence, w[words], minlength=len(owner))
        clean = np.bincount(owner, np.logaddexp(0, z), minlength=len(labels))  # -ln of the document's chance to be clean
        p = 1 / (1 + np.exp(-np.clip(z, -50, 50)))
        blame = 1 / np.expm1(np.clip(clean, 1e-6, 500))
        slope = np.where(positive, -p * blame[owner], p)
        step = np.bincount(words, slope[sentence], minlength=len(w)) + 0.02 * w
        squares += step**2
        w -= 0.3 * step / np.sqrt(squares)
        bias_squares += slope.sum() ** 2
        bias -= 0.1 * slope.sum() / np.sqrt(bias_squares)
    weights[kept] = w
    return weights, float(bias)


def fit(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> tuple[np.ndarray, float]:
    """train() on at most ``most`` labelled documents that aren't held out. The driver gets their word features only."""
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(f.tolist(), s.tolist()) for f, s, _, _ in _sentences(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array([f for f, _ in found], pa.list_(pa.int32())), pa.array([s for _, s in found], pa.list_(pa.int32()))],
                                             ["label", "words", "sentences"])

    picked = with_texts(pick(training_labels(labels, "toxic"), most), documents).select("doc_id", "label", "text")
    sample = picked.select("label", "text").mapInArrow(features, "label int, words array<int>, sentences array<int>").toArrow()
    texts = [(np.array(f, dtype=np.int64), np.array(s, dtype=np.int64)) for f, s in zip(sample["words"].to_pylist(), sample["sentences"].to_pylist(), strict=True)]
    return train(texts, np.array(sample["label"].to_pylist(), dtype=np.int64))


def score(documents: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """doc_id, the document's toxicity, and of toxic ones the sentences more likely toxic than not, or the worst one.

    Texts without words, NULL among them, score 0.
    """
    weights, bias = model

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, offending = np.zeros(len(batch)), []
            for i, (features, number, ends, data) in enumerate(_sentences(batch["text"])):
                worst = []
                if len(features):
                    z = bias + np.bincount(number, weights[features])
                    z = z[np.unique(number)]
                    scores[i] = -np.expm1(-np.logaddexp(0, z).sum())
                    for k in np.unique(number)[z >= min(0, z.max())] if scores[i] >= 0.5 else []:
                        first = ends[k - 1] + 1 if k else 0
                        worst.append(data[first:ends[k] + 1 if k < len(ends) else len(data)].tobytes().decode("utf-8", "replace").strip())
                offending.append(worst)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores), pa.array(offending, pa.list_(pa.string()))], ["doc_id", "score", "offending"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(judge, f"doc_id {kind}, score double, offending array<string>")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, and which of its sentences make it so."""
    documents = read_table(spark, folder, "documents")
    scored = score(documents, fit(documents, read_table(spark, folder, "labels")))
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")
