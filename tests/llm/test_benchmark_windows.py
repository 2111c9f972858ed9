"""Benchmark items in documents, against a comparison of every window with every item."""

import random
from collections import Counter

from sessionlens.llm import decontamination


def shingles(words: list[str]) -> Counter:
    return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def test_items_found_match_brute_force(spark, tmp_path):
    r = random.Random(6)
    vocabulary = ["".join(r.choices("aeilnorst", k=6)) for _ in range(400)]
    items = [r.choices(vocabulary, k=r.randint(5, 60)) for _ in range(40)]
    items += [["again"] * 12, items[0]]
    texts = []
    for i in range(160):
        passage = list(r.choice(items))
        for _ in range(r.randint(0, 2)):
            at = r.randrange(len(passage))
            passage[at:at + r.randint(0, 1)] = r.choices(vocabulary, k=r.randint(0, 2))
        texts.append(r.choices(vocabulary, k=r.randint(0, 30)) + passage + r.choices(vocabulary, k=r.randint(0, 30)))
    want = {}
    for i, text in enumerate(texts):
        for j, item in enumerate(items):
            whole = shingles(item)
            for at in range(max(1, len(text) - len(item) + 1)):
                window = shingles(text[at:at + len(item)])
                alike = (whole & window).total() / (whole | window).total()
                if alike >= 0.8:
                    want[i, j] = max(alike, want.get((i, j), 0))
    documents = [(i, " ".join(text)) for i, text in enumerate(texts)] + [(900, None), (901, ""), (0, " ".join(texts[0]))]
    spark.createDataFrame(documents, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(j, " ".join(item)) for j, item in enumerate(items)] + [(900, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {(row["doc_id"], row["item_id"]): row["similarity"] for row in decontamination.benchmark_leaks(spark, str(tmp_path)).collect()}
    assert len(want) > 80 and got.keys() == want.keys()
    assert all(abs(got[pair] - want[pair]) < 1e-9 for pair in want)
