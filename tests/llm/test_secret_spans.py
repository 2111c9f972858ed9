"""Spans of secrets against Python's own matching, on texts put together at random."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from sessionlens.llm import secrets

FORMS = {
    "assign": (re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 16),
}
# Pieces of made-up credentials, whole ones and ones that are too short.
PIECES = ["password", "Token", "API_KEY", "apikey", "=", ": ", '"', " ", "\n", "é漢🙂", "AKIA", "AKIAABCDEFGH", "ABCD0123456789", "0123456789abcdef", "deadbeef", "word", "x+/_.=-y", "longer.value-123"]


def spans(text: str, kind: str) -> list[tuple[int, int]]:
    pattern, group, least = FORMS[kind]
    return [m.span() for m in pattern.finditer(text or "") if len(m[group]) >= least]


def test_report_matches_python(spark, tmp_path):
    r = random.Random(3)
    texts = [None, "", *["".join(r.choices(PIECES, k=r.choice([5, 40, 1500]))) for _ in range(150)]]
    texts.append(texts[-1])
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {row["doc_id"]: row for row in secrets.secret_report(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        found = {kind: spans(text, kind) for kind in FORMS}
        assert {kind: got[i][f"n_{kind}"] for kind in FORMS} == {kind: len(s) for kind, s in found.items()}
        ordered = sorted((start, order, end, kind) for order, kind in enumerate(FORMS) for start, end in found[kind])
        listed = [f"{kind}:{start}:{end}" for start, _, end, kind in ordered]
        assert got[i]["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [s for s in got[i]["spans"].split(",") if s and not s.startswith("random")] == listed


def test_tokens_that_touch_known_spans_are_left_out(spark):
    r = random.Random(4)

    def some(most: int, longest: int) -> list[tuple[int, int]]:
        return [(at, at + r.randint(1, longest)) for at in r.sample(range(3000), r.randint(0, most))]

    rows = [(i, some(600, 4), some(300, 9)) for i in range(40)]
    table = spark.createDataFrame(rows, "id int, tokens array<struct<start:int,end:int>>, known array<struct<start:int,end:int>>")
    tokens = F.transform("tokens", lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), F.lit("x").alias("token")))
    got = {row["id"]: [(s["start"], s["end"]) for s in row["free"]] for row in table.select("id", secrets.apart_from(tokens, F.col("known")).alias("free")).collect()}
    for i, tokens, known in rows:
        assert got[i] == sorted(t for t in tokens if not any(s < t[1] and t[0] < e for s, e in known))
