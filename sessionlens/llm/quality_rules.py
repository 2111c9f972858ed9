"""Quality rules: fixed limits first, then robust multivariate outliers per language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm.tables import read_table, saved, words

MIN_WORDS = 50
SYMBOLS = r"[^#*$%&|<>]+"

# The statistics each document is judged by, all near 0 to 3 for prose.
STATISTICS = {
    "word_length": "ln(word_chars / n_words)",
    "symbols": "sqrt(n_symbols / word_chars)",
    "capitals": "sqrt(n_capitals / word_chars)",
    "repeated_lines": "sqrt(n_dup_lines / n_lines)",
    "repeated_words": "sqrt(n_repeat_words / n_words)",
}
# No statistic is taken to spread less than this: most documents have no
# symbols or repeated lines at all, which would leave the covariance singular.
# Repetition is common in good texts, such as verse and manuals, so it weighs less.
LEAST_SPREAD = {"word_length": 0.05, "symbols": 0.05, "capitals": 0.05, "repeated_lines": 0.25, "repeated_words": 0.25}
# The share of a group that the smallest covariance is sought over.
CORE = 0.75
STEPS = 4
# Smaller groups are judged together with all others of that size.
LEAST_GROUP = 50
# The rows of a large group are dealt to so many tasks where they meet its estimate.
SPLIT = 16
# Squared distance beyond which a document is rejected. The 0.75 quantile of
# chi-squared with five degrees of freedom, to which distances are scaled, is 6.63.
CUTOFF = 60.0
CORE_QUANTILE = 6.63


def text_statistics(documents: DataFrame) -> DataFrame:
    """The documents with counts of words, characters, symbols, capitals and repetition.

    A NULL text counts as an empty one: every count is 0.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = (documents.withColumn("_words", words(F.col("text"))).withColumn("_lines", lines)
               .withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
               .withColumn("n_words", F.size("_words").cast("long"))
               .withColumn("_bits", F.length(F.bin(F.col("n_words")))))
    # One long for each three-word window: its hash, then its position in the low bits.
    packed = F.expr("""array_sort(transform(slice(_hashes, 1, greatest(size(_hashes) - 2, 0)), (h, i) ->
        shiftleft(xxhash64(h, get(_hashes, i + 1), get(_hashes, i + 2)), _bits) | i))""")
    # Sorted, equal windows are neighbours; the positions of those that have an equal neighbour, sorted again.
    repeated = F.expr("""array_sort(transform(filter(_packed, (w, i) ->
        shiftright(w, _bits) <=> shiftright(get(_packed, i - 1), _bits) or shiftright(w, _bits) <=> shiftright(get(_packed, i + 1), _bits)),
        w -> w & (shiftleft(1L, _bits) - 1)))""")
    covered = F.expr("aggregate(transform(_repeated, (p, i) -> least(3L, coalesce(get(_repeated, i + 1) - get(_repeated, i), 3L))), 0L, (n, x) -> n + x)")
    return (counted.withColumn("_packed", packed).withColumn("_repeated", repeated)
            .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
            .withColumn("n_symbols", F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long"))
            .withColumn("n_capitals", F.length(F.regexp_replace(text, "[^A-Z]+", "")).cast("long"))
            .withColumn("n_lines", F.size("_lines").cast("long"))
            .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
            .withColumn("n_repeat_words", covered)
            .drop("_words", "_lines", "_hashes", "_bits", "_packed", "_repeated"))


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def squared_distance(names: list[str]) -> Column:
    """Mahalanobis distance by the group's centre m_* and inverse root w_*_*."""
    total = F.lit(0.0)
    for i in range(len(names)):
        along = F.lit(0.0)
        for k in range(i + 1):
            along = along + F.col(f"w_{i}_{k}") * (F.col(names[k]) - F.col(f"m_{k}"))
        total = total + along * along
    return total


def inverse_root(moments: DataFrame, names: list[str]) -> DataFrame:
    """Turn covariances c_i_k (k <= i) into w_i_k, the inverse of their Cholesky root."""
    out, size = moments, len(names)
    for i in range(size):
        for k in range(i + 1):
            rest = F.col(f"c_{i}_{k}")
            for j in range(k):
                rest = rest - F.col(f"l_{i}_{j}") * F.col(f"l_{k}_{j}")
            # Rounding may leave next to nothing of a variance that the floor on spreads keeps above 0.
            out = out.withColumn(f"l_{i}_{k}", F.sqrt(F.greatest(rest, F.lit(LEAST_SPREAD[names[i]] ** 2 / 2))) if i == k else rest / F.col(f"l_{k}_{k}"))
    for i in range(size):
        for k in range(i + 1):
            if i == k:
                out = out.withColumn(f"w_{i}_{k}", 1 / F.col(f"l_{i}_{i}"))
            else:
                total = F.lit(0.0)
                for j in range(k, i):
                    total = total + F.col(f"l_{i}_{j}") * F.col(f"w_{j}_{k}")
                out = out.withColumn(f"w_{i}_{k}", -total / F.col(f"l_{i}_{i}"))
    return out.select("_group", *[f"m_{i}" for i in range(size)], *[f"w_{i}_{k}" for i in range(size) for k in range(i + 1)])


def covariance_estimates(rows: DataFrame, names: list[str]) -> DataFrame:
    """A minimum-covariance-determinant estimate for each ``_group``.

    It starts at the medians and quartile ranges. Each step keeps the CORE of
    the group that lies nearest and takes the mean and covariance of that, which
    never enlarges the determinant. Only group totals are shuffled. The last
    column, ``scale``, brings the distance that bounds the core to its
    quantile under a normal distribution. ``_split`` in ``rows`` deals a group's
    rows to SPLIT tasks, so that a very large group never meets in one.
    """
    def dealt(facts: DataFrame) -> DataFrame:
        return facts.withColumn("_split", F.explode(F.sequence(F.lit(0), F.lit(SPLIT - 1))))

    size = len(names)
    quartiles = [F.percentile(F.round(n, 3), F.array(*map(F.lit, (0.25, 0.5, 0.75)))).alias(f"q_{i}") for i, n in enumerate(names)]
    start = rows.groupBy("_group").agg(*quartiles)
    for i in range(size):
        start = start.withColumn(f"m_{i}", F.col(f"q_{i}")[1])
        for k in range(i + 1):
            spread = F.greatest((F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.349, F.lit(LEAST_SPREAD[names[i]]))
            start = start.withColumn(f"w_{i}_{k}", 1 / spread if i == k else F.lit(0.0))
    estimate = saved(start.drop(*[f"q_{i}" for i in range(size)]), "quality-start")
    for step in range(STEPS + 1):
        near = rows.join(dealt(estimate), ["_group", "_split"]).withColumn("_level", F.round(F.log(squared_distance(names) + 1e-6), 2))
        bounds = saved(near.groupBy("_group").agg(F.percentile("_level", CORE).alias("_bound")), "quality-bounds")
        if step == STEPS:
            return saved(estimate.join(bounds, "_group").withColumn("scale", CORE_QUANTILE / F.exp("_bound")).drop("_bound"), "quality-estimates")
        core = near.join(dealt(bounds), ["_group", "_split"]).where("_level <= _bound")
        sums = core.groupBy("_group").agg(
            *[F.avg(n).alias(f"m_{i}") for i, n in enumerate(names)],
            *[F.covar_pop(names[i], names[k]).alias(f"v_{i}_{k}") for i in range(size) for k in range(i + 1)])
        floored = sums.select("_group", *[f"m_{i}" for i in range(size)], *[
            (F.col(f"v_{i}_{k}") + (LEAST_SPREAD[names[i]] ** 2 if i == k else 0.0)).alias(f"c_{i}_{k}") for i in range(size) for k in range(i + 1)])
        estimate = saved(inverse_root(floored, names), "quality-step")


def judged_by(counts: DataFrame) -> DataFrame:
    """What documents are judged by: one row for each language and source among ``counts``.

    Languages and sources with fewer than LEAST_GROUP documents share one estimate.
    """
    passing = counts.where("not base_failed")
    groups = saved(passing.groupBy("_own").agg(F.when(F.count("*") >= LEAST_GROUP, F.col("_own")).otherwise("few").alias("_group")), "quality-groups")
    rows = passing.join(groups, "_own").select(
        "_group", F.pmod(F.monotonically_increasing_id(), F.lit(SPLIT)).cast("int").alias("_split"), *[F.expr(e).alias(n) for n, e in STATISTICS.items()])
    estimates = covariance_estimates(saved(rows, "quality-statistics"), list(STATISTICS))
    return saved(groups.join(estimates, "_group").drop("_group"), "quality-judges")


def counted(documents: DataFrame) -> DataFrame:
    """text_statistics with the fixed limits' verdict and the document's language and source in one text."""
    own = F.to_json(F.struct(F.col("lang"), F.col("source")), {"ignoreNullFields": "false"})
    return text_statistics(documents).withColumn("base_failed", base_failed()).withColumn("_own", own)


def verdicts(counts: DataFrame, judges: DataFrame) -> DataFrame:
    """Add distance (NULL where the fixed limits decide) and kept."""
    with_statistics = counts.join(judges, "_own", "left").withColumns({n: F.when(~F.col("base_failed"), F.expr(e)) for n, e in STATISTICS.items()})
    distance = F.when(~F.col("base_failed"), squared_distance(list(STATISTICS)) * F.col("scale"))
    return with_statistics.withColumn("distance", distance).withColumn("kept", F.coalesce(F.col("distance") <= CUTOFF, F.lit(False)))


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def judge(documents: DataFrame) -> DataFrame:
    """Counts and verdict of every document: doc_id, COUNTS, base_failed, kept and distance.

    A document fails the fixed limits with fewer than 50 words or with more
    than half of its words in repeated three-word windows. The others are
    compared with the robust centre and covariance of their language and
    source, and rejected beyond CUTOFF. NULL languages and sources are values
    like any other. Repeated rows are judged alike; an empty table gives an
    empty result.
    """
    counts = saved(counted(documents.select("doc_id", "text", "lang", "source")).drop("text", "lang", "source"), "quality-counts")
    return verdicts(counts, judged_by(counts)).select("doc_id", *COUNTS, "base_failed", "kept", "distance")


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that judge() keeps, with all their columns.

    They are written once beside their counts, so no text is counted twice or
    shuffled to meet its verdict.
    """
    rows = documents.select(F.struct("*").alias("_row"), "text", "lang", "source")
    counts = saved(counted(rows).drop("text", "lang", "source"), "quality-counts")
    return verdicts(counts, judged_by(counts)).where("kept").select("_row.*")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are fit for training by their shape."""
    return judge(read_table(spark, folder, "documents"))
