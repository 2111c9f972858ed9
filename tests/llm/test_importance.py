"""Drawing documents that are like a target, against brute force, on rows made up here."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from sessionlens.llm import importance, text_arrays

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, score string, _weighed int"


def buckets(text):
    return Counter(zlib.crc32(w.encode()) % 10_000 for w in WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")))


def brute_force(rows, target):
    counts = [(i, buckets(text)) for i, text, *_ in rows]
    here, there = sum((c for _, c in counts), Counter()), sum(map(buckets, target), Counter())
    s, t = here.total() + 10_000, there.total() + 10_000
    gain = [math.floor(1000 * math.log((there[b] + 1) * s / ((here[b] + 1) * t))) for b in range(10_000)]
    scored = []
    for i, c in counts:
        weight = sum(gain[b] * n for b, n in c.items()) // max(c.total(), 1)
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        scored.append((i, c.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    enough = sorted((r for r in scored if r[1] >= 20), key=lambda r: (-r[3], r[0] is not None, r[0], r[1]))
    drawn = Counter((r, place + 1) for place, r in enumerate(enough[:len(enough) // 10]))
    rest = Counter(scored) - Counter(r for r, _ in drawn)
    return Counter((*r, place) for r, place in drawn) + Counter({(*r, None): n for r, n in rest.items()})


@pytest.fixture(scope="module")
def rows():
    """Texts of few and many words, one of them very long, with NULLs, long words, other scripts and repeated rows."""
    r = random.Random(3)
    vocabulary = ["".join(r.choices("abcdefgh", k=r.randint(1, 9))) for _ in range(900)] + ["É", "漢字", "Straße", "x" * 31, "y" * 32, "z" * 5000, "4.5"]
    texts = [" ".join(r.choices(vocabulary, k=r.randint(0, 90))) for _ in range(400)]
    made = [(i, text, "s", 1) for i, text in enumerate(texts)]
    return made + made[:40] + [(None, texts[1], None, None), (900, None, "s", 1), (901, "", "s", 1), (902, " ".join(r.choices(vocabulary, k=120_000)), "s", 1), (903, "one " * 70_000, "s", 1)]


def test_draw_matches_brute_force(spark, rows):
    target = [rows[5][1], rows[6][1], None, "", "漢字 漢字"]
    documents, wanted = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(t,) for t in target], "text string")
    drawn = importance.draw(importance.scored(documents, wanted).select("doc_id", "n_features", "weight", "score"))
    assert Counter(map(tuple, drawn.collect())) == brute_force(rows, target)


def test_no_documents_and_no_target(spark, rows):
    documents, wanted = spark.createDataFrame(rows[:50], SCHEMA), spark.createDataFrame([], "text string")
    assert importance.draw(importance.scored(documents.limit(0), wanted)).count() == 0
    result = importance.draw(importance.scored(documents, wanted))
    assert result.count() == 50 and {"text", "rank", "score"} <= set(result.columns)


def test_documents_like_the_target_are_drawn_more_often(spark):
    r = random.Random(4)
    texts = [" ".join(r.choices(["red", "green", "blue"] if i % 10 == 0 else ["one", "two", "three", "four"], k=30)) for i in range(2000)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    drawn = importance.draw(importance.scored(documents, spark.createDataFrame([("blue red green",) for _ in range(500)], "text string"))).where("rank is not null").collect()
    assert len(drawn) == 200 and sum(row["doc_id"] % 10 == 0 for row in drawn) > 150


def test_planes_give_exact_sums():
    r = np.random.default_rng(2)
    gains = r.integers(-20_000, 20_000, importance.BUCKETS)
    counts = r.integers(0, 1 << 40, (3, importance.BUCKETS)) * (r.random((3, importance.BUCKETS)) < 0.01)
    row, bucket = np.nonzero(counts)
    planes = importance.bit_planes(row, bucket, counts[row, bucket], 3)
    assert importance.gain_sums(planes, importance.gain_planes(gains)).tolist() == (counts @ gains).tolist()


def test_word_buckets_are_checksums():
    import pyarrow as pa
    texts = ["Ab c", "d", None, "e" * 100 + " É-é"]
    got = [b for block in text_arrays.blocks(pa.array(texts)) for b in importance.word_buckets(block)[0].tolist()]
    assert got == [zlib.crc32(w.encode()) % 10_000 for w in ("ab", "c", "d", "e" * 100, "É", "é")]
