"""The audit of sources against brute force, on rows made up here."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from sessionlens.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "text string, lang string, source string, term string, n int"


def brute_force(rows):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, *_ in rows:
        terms = TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = set()
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= 3]

        def shares(found):
            total = sum(found[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (found[t] + 1) // total for t in kept}

        def ranked(part, source, gaps):
            order = sorted((-value, item.encode()) for item, value in gaps.items())
            return {(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(order)}

        groups = {source: found for (of, source), found in counts.items() if of == lang}
        p, q = {source: shares(found) for source, found in groups.items()}, shares(sum(groups.values(), Counter()))
        for one in groups:
            out |= ranked("pair", one, {b: sum((p[one][t] - p[b][t]) ** 2 // p[b][t] for t in kept) for b in groups if b != one})
            terms = ranked("term", one, {t: (p[one][t] - q[t]) ** 2 // q[t] for t in kept if groups[one][t] and p[one][t] > q[t]})
            out |= {row for row in terms if row[-1] <= 200}
    return out


@pytest.fixture(scope="module")
def rows():
    """Three languages: one of many sources, one of a single source, one without common terms; NULLs and repeated rows."""
    r = random.Random(6)
    words = ["".join(r.choices("abcde", k=r.randint(1, 6))) for _ in range(500)] + ["É", "Ünï", "漢字", "A1b"]
    texts = [" ".join(r.choices(words, k=r.randint(0, 40))) for _ in range(300)] + [" ".join(r.choices(words, k=50_000))]
    made = [(text, "en", f"s{r.randint(0, 9) ** 2 // 10}", "x", 1) for text in texts]
    return made + made[:20] + [("one two two", "fr", "s1", "x", 1)] * 4 + [("only", "de", "a", None, None), (None, "de", "b", "x", 1), ("words", None, None, "x", 1), ("", "en", None, "x", 1)]


@pytest.mark.parametrize("block_counts", [50, 1_500_000])
def test_audit_matches_brute_force(spark, rows, monkeypatch, block_counts):
    monkeypatch.setattr(divergence, "BLOCK_COUNTS", block_counts)
    monkeypatch.setattr(divergence, "SLICE_BYTES", 2000)
    monkeypatch.setattr(divergence, "DOCUMENTS_PER_SHARD", 50)
    got = [tuple(row) for row in divergence.audit(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows)


def test_empty_table(spark, rows):
    assert divergence.audit(spark.createDataFrame(rows[:1], SCHEMA).limit(0)).count() == 0


def test_shares_of_counts_beyond_64_bit_products():
    n, total = np.array([0, 5 * 10**11, 8 * 10**14]), np.array([10**6, 10**13, 9 * 10**14])
    assert divergence.share(n, total).tolist() == [1 + 10**9 * (a + 1) // b for a, b in zip(n.tolist(), total.tolist())]
