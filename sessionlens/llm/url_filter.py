"""URL filtering: rules first, then naive Bayes on the words inside host names and paths."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm.tables import read_table, saved

# Host, path and verdict. A rule covers its host and all subdomains, and the paths that start with its path.
RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]
# Names are cut into words of at most so many letters.
LONGEST_WORD = 20
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both are empty for NULL and for text without ``://``. Only A to Z are lower-cased, in the host."""
    url = F.coalesce(url, F.lit(""))
    rest = F.when(F.contains(url, F.lit("://")), F.substring(url, F.instr(url, F.lit("://")) + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), path


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that covers the address, as (rule, verdict), or NULL."""
    longest = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    return F.coalesce(*[F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p), F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
                        for h, p, v in longest])


def rule_words(rules: Sequence[tuple[str, str, str]]) -> list[str]:
    """The words in the rules' hosts and paths."""
    return sorted({word for host, path, _ in rules for word in re.findall("[a-z0-9]+", f"{host}{path}".lower())})


def word_counts(names: DataFrame, html: DataFrame) -> DataFrame:
    """How often each part of a ``name`` is a word of the pages' text: name, part, n; and all words' total as part "".

    Only counts of parts of names are kept, so vocabulary of any size will do.
    """
    ends = F.sequence(F.lit(1), F.lit(LONGEST_WORD))
    parts = names.select("name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("at")).select("name", F.explode(F.transform(ends, lambda n: F.substring("name", F.col("at"), n))).alias("part")).distinct()
    parts = saved(parts.union(names.select("name", F.lit("").alias("part"))), "name-parts")
    text = F.lower(F.regexp_replace(F.coalesce("html", F.lit("")), "<[^>]*>", " "))
    found = html.select(F.explode_outer(F.split(text, "[^a-z0-9]+")).alias("part")).where("part <> ''")
    wanted = parts.select("part").distinct()
    counts = saved(found.join(wanted, "part").groupBy("part").agg(F.count("*").alias("n")).union(found.agg(F.lit("").alias("part"), F.count("*").alias("n"))), "word-counts")
    return parts.join(counts, "part")


def segment(name: str, counts: dict[str, int]) -> list[str]:
    """The likeliest words that spell ``name``, by Viterbi's algorithm on single word frequencies.

    A part that is no known word costs ten times more with each letter.
    """
    total = max(counts.get("", 0), 1)
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - LONGEST_WORD), end):
            word = name[start:end]
            cost = np.log(total / counts[word]) if counts.get(word) else np.log(total) + len(word) * np.log(10)
            options.append((best[start][0] + cost, start))
        best.append(min(options))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def segmented(names: DataFrame, html: DataFrame) -> DataFrame:
    """``name`` and its ``words``; a name's parts are bounded by its length."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["name"].to_pylist(), batch["counts"].to_pylist(), strict=True)
            words = [segment(name, {c["part"]: c["n"] for c in counts}) for name, counts in rows]
            yield pa.RecordBatch.from_arrays([batch["name"], pa.array(words, pa.list_(pa.string()))], ["name", "words"])

    parts = word_counts(names, html).groupBy("name").agg(F.collect_list(F.struct("part", "n")).alias("counts"))
    return parts.mapInArrow(cut, "name string, words array<string>")


def judge(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """page_id, host, path, rule and verdict of every page, and the log odds to block it.

    A rule decides where one covers the address. What rules decide also
    teaches multinomial naive Bayes which words of hosts and paths speak for
    blocking, and that judges the rest: above even odds an address is blocked.
    Top-level domains and the words that rules are written with aren't among
    these, or the classifier would only learn the rules again.
    Each different address is judged once. If rules never block or never allow
    anything here, or an address has no words, the rest is judged by the share
    of either verdict; without any decided address it is allowed.
    """
    host, path = host_and_path(F.col("url"))
    placed = pages.select("page_id", host.alias("host"), path.alias("path"))
    addresses = saved(placed.groupBy("host", "path").agg(F.count("*").alias("pages")).withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules)), "addresses")

    # The part of a host that its owner chose: without dots, and cut into words.
    chosen = F.regexp_replace("host", r"\.[^.]*$", "")
    labels = addresses.select("host").distinct().select("host", F.explode(F.split(chosen, "[^a-z0-9]+")).alias("name")).where("name <> ''")
    labels = saved(labels, "host-names")
    words = segmented(labels.select("name").distinct(), pages.select("html"))
    host_words = saved(labels.join(words, "name").select("host", F.explode("words").alias("token")), "host-words")
    path_words = addresses.select("host", "path", "_rule", "pages", F.explode_outer(F.split(F.lower("path"), "[^a-z0-9]+")).alias("token")).where("token <> ''")
    tokens = saved(addresses.join(host_words, "host").select("host", "path", "_rule", "pages", "token").union(path_words)
                   .where(~F.col("token").isin(rule_words(rules))), "address-words")

    blocked = F.sum(F.when(F.col("_rule.verdict") == "block", F.col("pages")).otherwise(0))
    allowed = F.sum(F.when(F.col("_rule.verdict") == "allow", F.col("pages")).otherwise(0))
    counts = saved(tokens.groupBy("token").agg(blocked.alias("b"), allowed.alias("a")), "word-verdicts")
    sums = counts.agg(F.sum("b"), F.sum("a"), F.count("*")).first()
    b, a, size = (x or 0 for x in sums)
    shares = addresses.agg(blocked, allowed).first()
    prior = float(np.log(((shares[0] or 0) + 1) / ((shares[1] or 0) + 1)))
    odds = F.log((F.col("b") + 1) / F.lit(float(b + size + 1))) - F.log((F.col("a") + 1) / F.lit(float(a + size + 1)))
    scored = tokens.where("_rule is null").join(counts.select("token", (odds if a and b else F.lit(0.0)).alias("odds")), "token").groupBy("host", "path").agg(F.sum("odds").alias("odds"))
    judged = saved(addresses.join(scored, ["host", "path"], "left").select(
        "host", "path", "_rule", F.when(F.col("_rule").isNull(), F.coalesce("odds", F.lit(0.0)) + prior).alias("block_odds")), "address-verdicts")
    learnt = F.when(F.col("block_odds") > 0, "block").otherwise("allow")
    return placed.join(judged, ["host", "path"]).select("page_id", "host", "path", F.col("_rule.rule").alias("rule"), F.coalesce("_rule.verdict", learnt).alias("verdict"), "block_odds")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages may be used, by their address."""
    return judge(read_table(spark, folder, "pages"))
