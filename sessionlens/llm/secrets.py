"""Finding secrets in texts: known forms, and other tokens that pass for random."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlens.llm.tables import read_table, saved

# Known forms: pattern, the group whose length counts, its least length.
FORMS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
# What the randomness tests look at. Fewer characters can't be told from words.
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
# Encodings from the narrowest: the characters a token may have, and the alphabet's order.
ENCODINGS = [
    ("^[0-9a-f]+$", "0123456789abcdef"),
    ("^[0-9A-F]+$", "0123456789ABCDEF"),
    ("^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_"),
]
# The share of random tokens allowed among those that are set aside as text.
FALSE_DISCOVERIES = 0.01
# Upper ends of the length classes in which tokens are compared.
LENGTHS = (32, 64)

# Running results are worked out in blocks of so many values.
BLOCK = 256


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """The result of ``join`` over each value and all before it; ``join`` gets NULL before the first.

    Adding to an array copies it, so only blocks are built up value by value.
    """
    def along(block: Column) -> Column:
        return F.aggregate(block, F.array().cast("array<int>"), lambda done, x: F.concat(done, F.array(join(F.get(done, F.size(done) - 1), x))))

    def shifted(blocks: Column) -> Column:
        return let(along(F.transform(blocks, lambda b: F.element_at(b, -1))), lambda ends: F.flatten(
            F.transform(blocks, lambda b, i: let(F.get(ends, i - 1), lambda before: F.transform(b, lambda x: join(before, x))))))

    starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(BLOCK))
    blocks = F.filter(F.transform(starts, lambda at: along(F.slice(values, at, BLOCK))), lambda b: F.size(b) > 0)
    return let(blocks, shifted)


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches from the left with start, end, and the size of ``group``.

    Offsets count code points. A match ends after the pieces of text and the
    matches up to it, so running sums place them all.
    """
    gaps = F.split(text, pattern, -1)
    found = F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("token"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"))
    sized = F.transform(found, lambda x: F.struct(x["token"].alias("token"), F.length(x["part"]).alias("size"), F.length(x["gap"]).alias("gap"),
                                                  F.coalesce(F.length(x["token"]), F.lit(0)).alias("length")))

    def placed(found: Column) -> Column:
        ends = running(F.transform(found, lambda x: x["gap"] + x["length"]), lambda before, x: F.coalesce(before, F.lit(0)) + x)
        spans = F.zip_with(found, ends, lambda x, end: F.struct((end - x["length"]).alias("start"), end.alias("end"), x["size"].alias("size"), x["token"].alias("token")))
        return F.filter(spans, lambda x: x["token"].isNotNull())

    return F.when(text.rlike(pattern), let(sized, placed)).otherwise(F.array().cast("array<struct<start:int,end:int,size:int,token:string>>"))


def apart_from(tokens: Column, known: Column) -> Column:
    """The ``tokens`` that overlap none of the ``known`` spans.

    In order of their starts, a token overlaps a known span before it if one of
    these ends after the token's start, and one behind it if the next starts
    before the token's end.
    """
    def clear(spans: Column) -> Column:
        ends = running(F.transform(spans, lambda x: F.when(x["token"].isNull(), x["end"])), F.greatest)
        starts = F.reverse(running(F.reverse(F.transform(spans, lambda x: F.when(x["token"].isNull(), x["start"]))), F.least))
        facts = F.arrays_zip(spans.alias("span"), ends.alias("reached"), starts.alias("next"))
        free = F.filter(facts, lambda x: x["span"]["token"].isNotNull() & (F.coalesce(x["reached"], F.lit(0)) <= x["span"]["start"])
                        & (x["next"].isNull() | (x["next"] >= x["span"]["end"])))
        return F.transform(free, lambda x: F.struct(x["span"]["start"].alias("start"), x["span"]["end"].alias("end"), x["span"]["token"].alias("token")))

    def marked(spans: Column, token: Callable[[Column], Column]) -> Column:
        return F.transform(spans, lambda x: F.struct(x["start"].alias("start"), token(x).alias("token"), x["end"].alias("end")))

    # NULL sorts first, so a known span comes before a token with the same start.
    return let(F.sort_array(F.concat(marked(known, lambda x: F.lit(None).cast("string")), marked(tokens, lambda x: x["token"]))), clear)


def tail(z: Column) -> Column:
    """-ln of the two-sided normal probability of ``z``, by a logistic fit good to 0.0002."""
    size = F.least(F.abs(z), F.lit(20.0))
    return F.log1p(F.exp(1.5976 * size + 0.07056 * size * size * size)) - F.lit(0.6931471805599453)


def places_in(alphabet: str, token: Column) -> Column:
    return F.transform(F.split(token, ""), lambda c: F.instr(F.lit(alphabet), c) - 1)


def randomness(tokens: Column) -> Column:
    """Each token with its length and ``doubt``: -log10 of the probability that random characters look like it.

    Three tests on the characters' places in the inferred alphabet: chi-squared
    against equal shares, runs in its lower and upper half, and correlation
    with the next character. Fisher's method joins them.
    """
    def coded(x: Column) -> Column:
        code, base = None, None
        for pattern, alphabet in reversed(ENCODINGS):
            places = places_in(alphabet, x["token"])
            fits = x["token"].rlike(pattern)
            code = places if code is None else F.when(fits, places).otherwise(code)
            base = F.lit(len(alphabet)) if base is None else F.when(fits, F.lit(len(alphabet))).otherwise(base)
        return F.struct(x["start"].alias("start"), x["end"].alias("end"), code.alias("code"), base.alias("base"))

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda s, v: s + v)

    def counted(x: Column) -> Column:
        def high(c: Column) -> Column:
            return (c * 2 >= x["base"]).cast("int")

        code, n = x["code"], F.size(x["code"])
        following = F.slice(code, 2, n)
        mean = total(code) / n
        return F.struct(
            x["start"].alias("start"), x["end"].alias("end"), n.alias("n"), x["base"].alias("base"),
            total(F.transform(F.sequence(F.lit(0), x["base"] - 1), lambda a: F.pow(F.size(F.filter(code, lambda c: c == a)), 2))).alias("squares"),
            total(F.transform(code, high)).alias("high"),
            (total(F.zip_with(code, following, lambda a, b: F.coalesce((high(a) != high(b)).cast("int"), F.lit(0)))) + 1).alias("runs"),
            mean.alias("mean"), total(F.transform(code, lambda c: c * c)).alias("power"),
            total(F.zip_with(code, following, lambda a, b: F.coalesce(a * b, F.lit(0)))).alias("next"),
            (F.get(code, F.lit(0)) + F.get(code, n - 1)).alias("ends"))

    def judged(x: Column) -> Column:
        n, k = x["n"].cast("double"), x["base"].cast("double")
        uniform = (k / n * x["squares"] - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
        expected = 2 * x["high"] * (n - x["high"]) / n + 1
        runs = F.when((expected > 2.5), (x["runs"] - expected) / F.sqrt((expected - 1) * (expected - 2) / (n - 1))).otherwise(F.sqrt(n))
        variance = x["power"] - n * x["mean"] * x["mean"]
        together = x["next"] - x["mean"] * (2 * n * x["mean"] - x["ends"]) + (n - 1) * x["mean"] * x["mean"]
        serial = F.when(variance > 1e-6, together / variance * F.sqrt(n) + 1 / F.sqrt(n)).otherwise(F.sqrt(n))
        doubt = tail(uniform) + tail(runs) + tail(serial)
        return F.struct(x["start"].alias("start"), x["end"].alias("end"), x["n"].alias("n"),
                        ((doubt - F.log(1 + doubt + doubt * doubt / 2)) / F.log(F.lit(10.0))).alias("doubt"))

    return F.transform(F.transform(F.transform(tokens, coded), counted), judged)


def length_class(n: Column) -> Column:
    return sum(((n >= end).cast("int") for end in LENGTHS), F.lit(0))


def text_limits(tokens: DataFrame, rate: float = FALSE_DISCOVERIES) -> list[float]:
    """For each length class, the doubt from which a token counts as text.

    Benjamini and Hochberg's procedure within the class, on counts of tokens
    by doubt to one decimal, so any number of tokens gives a small table. Long
    tokens, where the tests are sharp, thus don't lend their low limit to short ones.
    """
    counts = tokens.groupBy(length_class(F.col("n")).alias("kind"), F.floor(F.col("doubt") * 10).alias("level")).count()
    above = Window.partitionBy("kind").orderBy(F.desc("level"))
    ranked = counts.withColumn("rank", F.sum("count").over(above)).withColumn("all", F.sum("count").over(Window.partitionBy("kind")))
    text = ranked.where(F.pow(F.lit(10.0), -F.col("level") / 10) <= rate * F.col("rank") / F.col("all"))
    found = {r["kind"]: r["level"] / 10 for r in text.groupBy("kind").agg(F.min("level").alias("level")).collect()}
    return [found.get(kind, float("inf")) for kind in range(len(LENGTHS) + 1)]


def known_form(text: Column, pattern: str, group: int, least: int) -> Column:
    long_enough = F.filter(matches(text, pattern, group), lambda x: x["size"] >= least)
    return F.transform(long_enough, lambda x: F.struct(x["start"], x["end"]))


def find_secrets(documents: DataFrame) -> DataFrame:
    """The spans of secrets in every text: doc_id and an array for each of FORMS and for ``random``.

    Known forms are matched from the left, without overlaps within a form, and
    kept if long enough. Other long tokens go through the randomness tests;
    those that can't be set aside as text are reported as ``random``, unless
    they touch a known form. A NULL text has no spans. Repeated rows get equal
    results.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    scanned = documents.select("doc_id", *[known_form(text, *form).alias(name) for name, form in FORMS.items()],
                               matches(text, TOKEN).alias("_tokens"))
    scanned = saved(scanned, "secret-spans")
    fresh = apart_from(F.col("_tokens"), F.concat(*FORMS))
    tested = saved(scanned.withColumn("_tokens", randomness(fresh)), "secret-tokens")
    limits = text_limits(tested.select(F.inline("_tokens")))
    random = F.filter("_tokens", lambda t: t["doubt"] < F.element_at(F.array(*map(F.lit, limits)), length_class(t["n"]) + 1))
    return tested.select("doc_id", *FORMS, F.transform(random, lambda t: F.struct(t["start"], t["end"])).alias("random"))


def ordered(kind: str, order: int) -> Column:
    return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end")))


def joined(kinds: list[str]) -> Column:
    """All spans of ``kinds`` as kind:start:end, ordered by start, then by the order of kinds."""
    marked = F.concat(*[ordered(kind, i) for i, kind in enumerate(kinds)])
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(F.array_sort(marked), lambda s: F.concat_ws(":", F.element_at(names, s["order"] + 1), s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in each document."""
    found = find_secrets(read_table(spark, folder, "documents"))
    return found.select("doc_id", *[F.size(name).cast("long").alias(f"n_{name}") for name in [*FORMS, "random"]],
                        F.sha2(joined(list(FORMS)), 256).alias("base_sha256"), joined([*FORMS, "random"]).alias("spans"))
