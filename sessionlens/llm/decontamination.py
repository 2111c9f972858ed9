"""Finding benchmark items inside documents, by SimHash of item-sized windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm.tables import read_table, saved

# Least multiset Jaccard similarity of the five-word shingles of a window and an item.
SIMILARITY = 0.8
# Fingerprints have 128 bits, in two halves. At the threshold about 19 differ, and more than RADIUS in one pair of ten thousand.
RADIUS = 35
# Each half has six blocks. Of two fingerprints within RADIUS, one of the twelve blocks differs in at most BLOCK_RADIUS bits.
BLOCK_BITS, BLOCK_RADIUS = 11, 2


def shingled(rows: DataFrame) -> DataFrame:
    """Add ``_shingles``: hashes of every five words in a row, in order, of the column text.

    Words are runs of letters and digits in lower case. Texts of fewer than
    five words have none.
    """
    tokens = F.filter(F.split(F.lower(F.coalesce(F.col("text"), F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    hashed = rows.withColumn("_hashes", F.transform(tokens, lambda w: F.xxhash64(w)))
    five = F.expr("""transform(slice(_hashes, 1, greatest(size(_hashes) - 4, 0)), (h, i) ->
        xxhash64(h, get(_hashes, i + 1), get(_hashes, i + 2), get(_hashes, i + 3), get(_hashes, i + 4)))""")
    return hashed.withColumn("_shingles", five).drop("_hashes")


def simhash(shingles: Column) -> Column:
    """64 bits, each the majority among the shingles; a repeated shingle votes each time."""
    def bit(b: Column) -> Column:
        votes = F.aggregate(shingles, F.lit(0), lambda n, s: n + F.getbit(s, b).cast("int"))
        return F.when(votes * 2 > F.size(shingles), F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda bits, b: bits.bitwiseOR(bit(b)))


def with_fingerprint(rows: DataFrame, shingles: str, names: tuple[str, str]) -> DataFrame:
    """Add both halves of the fingerprint of ``shingles``."""
    return rows.withColumns({names[0]: simhash(F.col(shingles)), names[1]: simhash(F.transform(shingles, lambda s: F.xxhash64(s)))})


def blocks(halves: tuple[str, str]) -> Column:
    """(block, value) of every block of a fingerprint."""
    return F.array(*[F.struct(F.lit(64 * i + at).alias("block"), F.shiftrightunsigned(half, at).bitwiseAND(F.lit(2**BLOCK_BITS - 1)).alias("value"))
                     for i, half in enumerate(halves) for at in range(0, 64, BLOCK_BITS)])


def similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two shingle arrays, each shingle weighing as often as it occurs."""
    def often(values: Column, x: Column) -> Column:
        return F.size(F.filter(values, lambda y: y == x))

    shared = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, x: n + F.least(often(a, x), often(b, x)))
    return shared / (F.size(a) + F.size(b) - shared)


def row_key(rows: DataFrame) -> DataFrame:
    """Add ``_row``, the same for rows of equal doc_id and text, and never NULL."""
    return rows.withColumn("_row", F.xxhash64("doc_id", "text"))


def contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The benchmark items that documents contain: _row, doc_id, item_id, word_start, n_words, similarity.

    Windows as long as an item are laid wherever a document has five words in a
    row in common with it; a window without any can't be similar. Every item of
    the same length whose fingerprint lies within RADIUS of a window's is found
    by their blocks, and then compared with it shingle by shingle. Each item
    appears once per document, with its most similar window. Items of fewer than
    five words never match, nor do NULL or shorter texts. Rows with equal doc_id
    and text count as one. An empty table of documents or items gives no rows.
    """
    known = shingled(items.select("item_id", "text")).select("item_id", F.col("_shingles").alias("_item"), F.size("_shingles").alias("_size"))
    known = saved(known, "benchmark-texts").where("_size > 0")
    prints, item_prints = ("_low", "_high"), ("_item_low", "_item_high")
    known = saved(with_fingerprint(known, "_item", item_prints), "benchmark-items")
    seeds = saved(known.select("_size", F.posexplode("_item").alias("_at", "_shingle")).distinct(), "benchmark-shingles")

    # Without _outer, Spark would also filter on the array's size, and work out the array anew for each of its words.
    places = shingled(row_key(documents.select("doc_id", "text"))).select("_row", F.posexplode_outer("_shingles").alias("_pos", "_shingle"))
    windows = places.join(seeds, "_shingle").select("_row", F.greatest(F.col("_pos") - F.col("_at"), F.lit(0)).alias("start"), F.col("_size").alias("size")).distinct()
    windows = saved(windows.groupBy("_row").agg(F.collect_list(F.struct("start", "size")).alias("_windows")), "benchmark-windows")

    texts = row_key(documents.select("doc_id", "text")).join(windows, "_row")
    cut = shingled(texts).select("_row", "doc_id", F.explode_outer(F.transform("_windows", lambda w: F.struct(
        w["start"].alias("start"), w["size"].alias("size"), F.slice("_shingles", w["start"] + 1, w["size"]).alias("shingles")))).alias("_window"))
    cut = saved(cut.select("_row", "doc_id", "_window.*").dropDuplicates(["_row", "start", "size"]), "benchmark-cuts")
    cut = saved(with_fingerprint(cut, "shingles", prints), "benchmark-prints")

    # Items stand in all blocks that differ from theirs in few enough bits, so that windows, which are many, look up each block once.
    flips = F.array(*[F.lit(flip).cast("long") for flip in range(2**BLOCK_BITS) if flip.bit_count() <= BLOCK_RADIUS])
    of_items = (known.select("item_id", F.col("_size").alias("size"), *item_prints, F.inline(blocks(item_prints)))
                .select("item_id", "size", *item_prints, "block", "value", F.explode(flips).alias("flip"))
                .withColumn("value", F.col("value").bitwiseXOR(F.col("flip"))).drop("flip"))
    apart = sum(F.bit_count(F.col(a).bitwiseXOR(F.col(b))) for a, b in zip(prints, item_prints, strict=True))
    near = (cut.select("_row", "start", "size", *prints, F.inline(blocks(prints))).join(of_items, ["size", "block", "value"])
            .where(apart <= RADIUS).select("_row", "start", "size", "item_id").distinct())
    compared = (near.join(cut, ["_row", "start", "size"]).join(known.select("item_id", "_item"), "item_id")
                .withColumn("similarity", similarity(F.col("shingles"), F.col("_item"))).where(F.col("similarity") >= SIMILARITY))
    best = compared.groupBy("_row", "item_id").agg(F.max(F.struct("similarity", -F.col("start"), "size", "doc_id")).alias("best"))
    return best.select("_row", "best.doc_id", "item_id", (-F.col("best.col2")).alias("word_start"), (F.col("best.size") + 4).alias("n_words"), "best.similarity")


def drop_contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns; those with a NULL or empty text stay."""
    leaks = saved(contaminated(documents, items).select(F.col("_row").alias("_leak")).distinct(), "benchmark-leaks")
    return documents.join(leaks, F.xxhash64(documents["doc_id"], documents["text"]) == leaks["_leak"], "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, and where."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).drop("_row")
