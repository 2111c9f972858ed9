"""Near-duplicate documents by consistent weighted sampling of TF-IDF shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm import text_arrays
from sessionlens.llm.components import components
from sessionlens.llm.tables import read_table, saved

SHINGLE = 5
SIMILARITY = 0.8
# A pair at the threshold shares at least one of the bands with probability 0.998.
BANDS, BAND_SAMPLES = 12, 4
# Shingles in less than this share of the documents all count as rare.
COMMON = 0.01
BINS = 1 << 18
# Up to so many texts left over in a bucket are all compared with each other, in cells of two parts;
# of more texts, those that share one of their rarest shingles.
CROWD, PART = 4096, 256
# The rows of a large bucket are dealt to so many tasks in a join.
SPLIT = 16

# Bits that mark the documents to be dropped: 16 MB, whatever their number.
SLOTS = 1 << 27

_SAMPLES = BANDS * BAND_SAMPLES
_SEEDS = text_arrays.mix(np.arange(1, _SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)
_X = np.linspace(0, 40, 400_001)


def _gamma(steps: int) -> np.ndarray:
    """Quantiles of the Gamma(2, 1) distribution at the middle of equal steps."""
    return np.interp((np.arange(steps) + 0.5) / steps, 1 - (1 + _X) * np.exp(-_X), _X).astype(np.float32)


# Of each hash, 16 bits draw ln(c), 8 draw r and 8 draw b.
_LOG_C = np.log(_gamma(1 << 16))
_R = np.repeat(_gamma(1 << 8), 1 << 8)
_B = np.tile((np.arange(1 << 8, dtype=np.float32) + 0.5) / 256, 1 << 8)


def _steps(log_weight: np.ndarray, draw: np.ndarray) -> np.ndarray:
    return np.floor(log_weight / _R[draw] + _B[draw])


def _fall(log_weight: np.ndarray, draw: np.ndarray) -> np.ndarray:
    return _R[draw] * (_steps(log_weight, draw) - _B[draw] + 1)


# Most shingles are rare and occur once; what they draw is looked up.
RARE = 2.0
_RARE_FALL = _fall(np.float32(np.log(RARE)), np.arange(1 << 16))


def weigh(shingles: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of a text and their weights: occurrences times inverse document frequency.

    The frequency part runs from 1 for a shingle in every document to 2 for a
    rare one, so that a large group of copies, whose text is common because of
    the group itself, isn't torn apart by its members' few own words.
    """
    distinct, often = np.unique(shingles, return_counts=True)
    keys, factors = common
    rarity = np.full(len(distinct), RARE)
    if len(keys) and len(distinct):
        at = np.minimum(np.searchsorted(keys, distinct), len(keys) - 1)
        rarity = np.where(keys[at] == distinct, factors[at], rarity)
    return distinct, often * rarity


def sample(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Improved consistent weighted samples, hashed together by band.

    For every sample each feature draws r and c from Gamma(2, 1) and b from
    [0, 1), all from its hash. With t = floor(ln(weight) / r + b), the least
    c * exp(-r * (t - b + 1)) wins and (feature, t) is the sample. Two texts
    agree on a sample with the probability of their weighted Jaccard similarity.
    """
    best = np.full(_SAMPLES, np.inf, dtype=np.float32)
    chosen = np.zeros(_SAMPLES, dtype=np.uint64)
    columns = np.arange(_SAMPLES)
    logs = np.log(weights).astype(np.float32)
    for first in range(0, len(features), 512):
        part, log_weight = features[first:first + 512], logs[first:first + 512]
        h = part[:, None] * _SEEDS
        h ^= h >> np.uint64(31)
        h *= np.uint64(0xBF58476D1CE4E5B9)
        fields = h.view(np.uint16).reshape(len(part), _SAMPLES, 4)
        draw = fields[:, :, 2]
        a = _LOG_C[fields[:, :, 3]]
        other = np.flatnonzero(weights[first:first + 512] != RARE)
        if len(other) < len(part):
            fall = _RARE_FALL[draw]
            fall[other] = _fall(log_weight[other, None], draw[other])
        else:
            fall = _fall(log_weight[:, None], draw)
        a -= fall
        row = a.argmin(axis=0)
        least = a[row, columns]
        better = least < best
        best = np.where(better, least, best)
        steps = _steps(log_weight[row], draw[row, columns]).astype(np.int64).astype(np.uint64)
        chosen = np.where(better, text_arrays.mix(part[row] + steps * np.uint64(0x9E3779B97F4A7C15)), chosen)
    bands = chosen.reshape(BANDS, BAND_SAMPLES)
    out = np.arange(BANDS, dtype=np.uint64)
    for i in range(BAND_SAMPLES):
        out = text_arrays.mix(out * np.uint64(31) + bands[:, i])
    return out


def _texts(column: pa.Array) -> Iterator[np.ndarray]:
    """The shingles of each text, repeats included."""
    for block in text_arrays.blocks(column):
        hashes, _, offsets = text_arrays.words(block)
        for i in range(len(offsets) - 1):
            yield text_arrays.shingles(hashes[offsets[i]:offsets[i + 1]], SHINGLE)


def shingle_bins(texts: DataFrame) -> DataFrame:
    """How many texts (n) have a shingle in each of BINS hash bins; bin -1 counts the texts themselves."""
    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, rows = np.zeros(BINS, dtype=np.int64), 0
        for batch in batches:
            rows += len(batch)
            for shingles in _texts(batch["text"]):
                np.add.at(counts, (np.unique(shingles) % np.uint64(BINS)).astype(np.intp), 1)
        full = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(full, -1)), pa.array(np.append(counts[full], rows))], ["bin", "n"])

    return saved(texts.mapInArrow(binned, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")), "shingle-bins")


def common_shingles(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles in at least COMMON of the documents, sorted, and their factor for weigh().

    Two passes over all texts: the first counts documents by BINS hash bins,
    the second counts exactly the shingles of bins full enough to hold a common
    one. At most mean distinct shingles per document / COMMON can be common,
    whatever the number of documents, so the result is small enough for every task.
    """
    counted = shingle_bins(texts)
    documents = (counted.where("bin = -1").agg(F.sum("n")).first()[0]) or 0
    least = COMMON * documents
    heavy = np.zeros(BINS, dtype=bool)
    heavy[[r["bin"] for r in counted.where((F.col("bin") >= 0) & (F.col("n") >= least)).select("bin").collect()]] = True
    if not documents or not heavy.any():
        return np.zeros(0, np.uint64), np.zeros(0)

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [np.zeros(0, np.uint64)]
            for shingles in _texts(batch["text"]):
                kept.append(np.unique(shingles[heavy[(shingles % np.uint64(BINS)).astype(np.intp)]]))
            found, n = np.unique(np.concatenate(kept), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["shingle", "n"])

    common = texts.mapInArrow(exact, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= least).collect()
    keys = np.array([r["shingle"] for r in common], dtype=np.int64).view(np.uint64)
    share = np.array([r["n"] for r in common], dtype=float) / documents
    order = np.argsort(keys)
    return keys[order], (1 + np.log(share) / np.log(COMMON))[order]


def sketches(documents: DataFrame, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """doc_id, a digest of the text, and its bands (none for a text without words)."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bands = [sample(*weigh(s, common)).view(np.int64) if len(s) else np.zeros(0, np.int64) for s in _texts(batch["text"])]
            values = pa.array(np.concatenate([np.zeros(0, np.int64), *bands]))
            ends = pa.array(np.append(0, np.cumsum([len(b) for b in bands])).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["digest"], pa.ListArray.from_arrays(ends, values)], ["doc_id", "digest", "bands"])

    rows = documents.select("doc_id", F.md5("text").alias("digest"), "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(sketch, f"doc_id {kind}, digest string, bands array<long>")


def distances(pairs: DataFrame, texts: DataFrame, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``pairs`` of ids (member, leader) with 1 - the weighted Jaccard similarity of their texts."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.empty(len(batch))
            for i, (one, other) in enumerate(zip(_texts(batch["one"]), _texts(batch["other"]), strict=True)):
                (a, x), (b, y) = weigh(one, common), weigh(other, common)
                _, p, q = np.intersect1d(a, b, assume_unique=True, return_indices=True)
                shared = np.minimum(x[p], y[q]).sum()
                out[i] = 1 - shared / (x.sum() + y.sum() - shared)
            yield pa.RecordBatch.from_arrays([batch["member"], batch["leader"], pa.array(out)], ["member", "leader", "distance"])

    kind = pairs.schema["member"].dataType.simpleString()
    both = (pairs.join(texts.select(F.col("doc_id").alias("leader"), F.col("text").alias("other")), "leader")
            .join(texts.select(F.col("doc_id").alias("member"), F.col("text").alias("one")), "member"))
    return both.select("member", "leader", "one", "other").mapInArrow(compare, f"member {kind}, leader {kind}, distance double")


def links_between(members: DataFrame, texts: DataFrame, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Links (a, b) that join the components of similar texts in the same bucket.

    ``members`` has bucket, id, component and n, the rows of the bucket. A
    bucket is cut into parts of about PART texts, and each two parts meet in a
    cell, so no task holds more than two parts. Only texts outside the cell's
    largest component are compared with the others, and each gives one link for
    every component it is close to, not one for every text. If ``members`` also
    has guest, such rows needn't be compared with each other; guests is their
    number in the bucket, and n leaves them out.
    """
    def compare(cell: pa.Table) -> pa.Table:
        ids = cell["id"].combine_chunks()
        kinds, kind, sizes = np.unique(cell["component"].to_numpy(), return_inverse=True, return_counts=True)
        one, other = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        if len(kinds) > 1:
            weighed = [weigh(shingles, common) for shingles in _texts(cell["text"])]
            total = np.array([weights.sum() for _, weights in weighed])
            owner = np.repeat(np.arange(len(ids)), [len(weights) for _, weights in weighed])
            _, feature, holders = np.unique(np.concatenate([f for f, _ in weighed]), return_inverse=True, return_counts=True)
            several = holders[feature] > 1
            feature, owner, weights = feature[several], owner[several], np.concatenate([w for _, w in weighed])[several]
            starts = np.searchsorted(owner, np.arange(len(ids) + 1))
            own = np.zeros(len(holders))
            for i in np.flatnonzero(kind != sizes.argmax()):
                mine = slice(starts[i], starts[i + 1])
                own[feature[mine]] = weights[mine]
                shared = np.bincount(owner, np.minimum(own[feature], weights), len(ids))
                own[feature[mine]] = 0
                close = np.flatnonzero((shared >= (SIMILARITY - 1e-9) * (total[i] + total - shared)) & (kind != kind[i]))
                found = close[np.unique(kind[close], return_index=True)[1]]
                one.append(np.full(len(found), i))
                other.append(found)
        return pa.table({"a": ids.take(pa.array(np.concatenate(one))), "b": ids.take(pa.array(np.concatenate(other)))})

    if "guest" not in members.columns:
        members = members.withColumns({"guest": F.lit(False), "guests": F.lit(0)})
    parts, guest_parts = F.ceil(F.col("n") / PART), F.ceil(F.col("guests") / PART)
    part = F.when(F.col("guest"), parts + F.pmod(F.xxhash64("id"), guest_parts)).otherwise(F.pmod(F.xxhash64("id"), parts))
    met = F.when(F.col("guest"), parts).otherwise(parts + guest_parts)
    cells = (members.withColumn("part", part).withColumn("with", F.explode(F.sequence(F.lit(0), met - 1)))
             .select("bucket", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"), "id", F.xxhash64("component").alias("component")))
    kind = members.schema["id"].dataType.simpleString()
    return (cells.join(texts.select(F.col("doc_id").alias("id"), "text"), "id").groupBy("bucket", "low", "high")
            .applyInArrow(compare, f"a {kind}, b {kind}"))


def join_bucket(rows: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Add to ``rows`` what ``facts`` says of their bucket; ``key`` tells a bucket's rows apart."""
    facts = facts.withColumn("split", F.explode(F.sequence(F.lit(0), F.lit(SPLIT - 1))))
    return rows.withColumn("split", F.pmod(F.xxhash64(key), F.lit(SPLIT)).cast("int")).join(facts, ["bucket", "split"]).drop("split")


def rarest_shingles(members: DataFrame, texts: DataFrame, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Buckets for links_between() in which any two similar texts of ``members`` (id, component) meet.

    All shingles are put in one order, rare ones first. What two similar texts
    share weighs at least SIMILARITY of the heavier text and 2 * SIMILARITY /
    (1 + SIMILARITY) of the lighter one, so the first shingle they share comes
    before that much of either text is passed over. Each text is put in the
    buckets of its shingles up to there: as a guest where it can only be the
    heavier one. Texts built on a long common passage meet nowhere unless they
    also share what is rare in them.
    """
    texts = saved(texts.join(members.withColumnRenamed("id", "doc_id"), "doc_id").select("doc_id", "component", "text"), "crowd-texts")
    counted = shingle_bins(texts.select("text")).where("bin >= 0").toArrow()
    often = np.zeros(BINS, dtype=np.int64)
    often[counted["bin"].to_numpy()] = counted["n"].to_numpy()

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found, guests = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, bool)]
            for i, shingles in enumerate(_texts(batch["text"])):
                features, weights = weigh(shingles, common)
                order = np.lexsort((features, often[(features % np.uint64(BINS)).astype(np.intp)]))
                weights = weights[order]
                passed = (np.cumsum(weights) - weights) / weights.sum()
                first = order[passed <= 1 - SIMILARITY + 1e-6]
                rows.append(np.full(len(first), i))
                found.append(features[first])
                guests.append(passed[:len(first)] > 1 - 2 * SIMILARITY / (1 + SIMILARITY) + 1e-6)
            at = pa.array(np.concatenate(rows))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), batch["doc_id"].take(at), batch["component"].take(at),
                                              pa.array(np.concatenate(guests))], ["bucket", "id", "component", "guest"])

    kind = members.schema["id"].dataType.simpleString()
    rows = saved(texts.mapInArrow(rarest, f"bucket long, id {kind}, component {kind}, guest boolean"), "rarest-shingles")
    facts = (rows.groupBy("bucket").agg(F.count_if(~F.col("guest")).alias("n"), F.count_if("guest").alias("guests"), F.min("component").alias("low"),
                                        F.max("component").alias("high"), F.bit_xor(F.xxhash64("id", "guest")).alias("members"))
             .where("n > 0 and low <> high"))
    # Shingles with the same texts make one bucket.
    facts = facts.select("bucket", "n", "guests", F.xxhash64("members", "n", "guests").alias("same"))
    return join_bucket(rows, facts, "id").drop("bucket").withColumnRenamed("same", "bucket").distinct()


def near_components(bands: DataFrame, texts: DataFrame, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``id`` and ``component`` of every text that is similar to another one which shares a band with it.

    ``bands`` has one row for each different text (id, bands). The members of a
    band's bucket are first compared with the bucket's least id only, and linked
    if close to it. A bucket is looked at again without its leader if members of
    different components are left that may be close to one another: those that
    were not close to the leader, and by the triangle inequality the close ones
    in reach of them. Up to CROWD of them are all compared with each other; in a
    larger crowd, those that share one of their rarest shingles, which similar
    texts always do.
    """
    reach = 1 - SIMILARITY
    all_bands = saved(bands.select("id", F.posexplode("bands").alias("band", "value")), "bands")
    buckets = all_bands.select("id", F.xxhash64("band", "value").alias("bucket"))
    leaders = saved(buckets.groupBy("bucket").agg(F.min("id").alias("leader"), F.max("id").alias("last")).where("leader <> last").drop("last"), "leaders")
    claims = saved(buckets.join(leaders, "bucket").where("id <> leader").select("bucket", F.col("id").alias("member"), "leader"), "claims")
    pairs = claims.select("member", "leader").distinct()
    # Only texts that share a bucket are ever compared; the others aren't moved again.
    alike = saved(pairs.select(F.col("member").alias("doc_id")).union(pairs.select("leader")).distinct(), "candidates")
    texts = saved(texts.join(alike, "doc_id"), "candidate-texts")
    measured = saved(distances(pairs, texts, common), "distances")
    labels = components(measured.where(F.col("distance") <= reach + 1e-9).select(F.col("member").alias("a"), F.col("leader").alias("b")))
    apart = claims.join(measured, ["member", "leader"])
    nearest = apart.where(F.col("distance") > reach + 1e-9).groupBy("bucket").agg(F.min("distance").alias("nearest"))
    left = (join_bucket(apart, nearest, "member").where(F.col("distance") >= F.col("nearest") - reach).select("bucket", F.col("member").alias("id"))
            .join(labels, "id", "left").select("bucket", "id", F.coalesce("component", "id").alias("component")))
    left = saved(left, "left")
    mixed = left.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n")).where("low <> high").select("bucket", "n")
    left = saved(join_bucket(left, mixed, "id"), "left-mixed")
    labels = _joined(labels, saved(links_between(left.where(F.col("n") <= CROWD), texts, common), "links-between"))
    crowd = saved(left.where(F.col("n") > CROWD).select("id").distinct(), "crowd")
    if crowd.isEmpty():
        return labels
    crowd = crowd.join(labels, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
    return _joined(labels, saved(links_between(rarest_shingles(crowd, texts, common), texts, common), "links-in-crowds"))


def _joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """The components ``labels`` (id, component) after adding ``links`` (a, b)."""
    return labels if links.isEmpty() else components(labels.select(F.col("id").alias("a"), F.col("component").alias("b")).union(links))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """doc_id, digest, class_id and stands of every document that has an id and a text.

    Documents share a class if a chain of documents at least SIMILARITY alike
    connects them; class_id is the least doc_id in it. Equal texts always share
    one, also texts without words. Texts shorter than five words are compared
    as a whole. Rows with a NULL text or doc_id are left out: there is nothing
    to compare or to name. Rows with equal ids but different texts are classed
    each by its own text; two such classes may then bear the same class_id.
    ``stands`` is true for the row that stands for its class, and its exact repeats.
    """
    texts = documents.select("doc_id", "text").where("doc_id is not null and text is not null")
    common = common_shingles(texts.select("text"))
    sketched = saved(sketches(texts, common), "sketches")
    copies = saved(sketched.groupBy("digest").agg(F.min("doc_id").alias("id")), "copies")
    # A text goes by its least doc_id, and by its digest too if any id stands on different texts.
    text = F.xxhash64("digest")
    unique = sketched.groupBy("doc_id").agg(F.min(text).alias("low"), F.max(text).alias("high")).where("low <> high").isEmpty()

    def name(doc_id: Column, digest: Column) -> Column:
        return doc_id if unique else F.struct(doc_id.alias("doc_id"), digest.alias("digest"))

    bands = (sketched.join(copies, (sketched["digest"] == copies["digest"]) & (F.col("doc_id") == F.col("id")))
             .select(name(F.col("id"), copies["digest"]).alias("id"), "bands").dropDuplicates(["id"]))
    labels = near_components(bands, texts.select(name(F.col("doc_id"), F.md5("text")).alias("doc_id"), "text"), common)
    named = copies.select("digest", name(F.col("id"), F.col("digest")).alias("id")).join(labels, "id", "left")
    named = saved(named.select("digest", F.coalesce("component", "id").alias("class")), "classes")
    # A text with very many copies is dealt to SPLIT tasks: its class goes to each part first.
    dealt = sketched.select("doc_id", "digest", F.pmod(F.xxhash64("doc_id"), F.lit(SPLIT)).alias("split"))
    parts = saved(dealt.select("digest", "split").distinct().join(named, "digest"), "class-parts")
    return dealt.join(parts, ["digest", "split"]).select("doc_id", "digest", F.col("class" if unique else "class.doc_id").alias("class_id"),
                                                         (name(F.col("doc_id"), F.col("digest")) == F.col("class")).alias("stands"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each class of near_duplicates(), with all its columns.

    The one with the least doc_id stays, whatever other texts have that id. Rows
    that near_duplicates() leaves out stay too.
    """
    def rows(df: DataFrame, of: DataFrame) -> Column:
        return (df["doc_id"] == of["_copy"]) & (F.md5(df["text"]) == of["_digest"])

    def slot(doc_id: Column, digest: Column) -> Column:
        return F.pmod(F.xxhash64(doc_id, digest), F.lit(SLOTS))

    found = near_duplicates(documents).select(F.col("doc_id").alias("_copy"), F.col("digest").alias("_digest"), "stands")
    others = saved(found.where("not stands").select("_copy", "_digest").distinct(), "dropped-copies")
    # A row whose slot is empty can't be one of them and stays where it is; only the rest is looked up.
    taken = (others.select(slot(F.col("_copy"), F.col("_digest")).alias("_slot")).groupBy(F.expr("_slot div 32768").alias("_page"))
             .agg(F.bitmap_construct_agg(F.col("_slot") % 32768).alias("_bits")))
    placed = documents.withColumn("_slot", slot(F.col("doc_id"), F.md5("text")))
    marked = placed.join(F.broadcast(taken), F.expr("_slot div 32768") == F.col("_page"), "left")
    byte = F.conv(F.hex(F.expr("substring(_bits, cast(_slot % 32768 div 8 as int) + 1, 1)")), 16, 10).cast("int")
    hit = F.coalesce(F.getbit(byte, (F.col("_slot") % 8).cast("int")) == 1, F.lit(False))
    sure, unsure = (marked.where(test).select(*documents.columns) for test in (~hit, hit))
    kept = sure.unionByName(unsure.join(others, rows(unsure, others), "left_anti"))
    twice = saved(found.where("stands").groupBy("_copy", "_digest").count().where("count > 1"), "repeated-rows")
    if twice.isEmpty():
        return kept
    return kept.join(twice, rows(kept, twice), "left_anti").union(kept.join(twice, rows(kept, twice), "left_semi").dropDuplicates(["doc_id", "text"]))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to; a row without text is its own."""
    documents = read_table(spark, folder, "documents")
    alone = documents.where("doc_id is null or text is null").select("doc_id", F.col("doc_id").alias("class_id"))
    return near_duplicates(documents).select("doc_id", "class_id").union(alone)
