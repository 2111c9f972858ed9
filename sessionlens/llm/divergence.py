"""How the sources of each language differ in their words, from an index built in one pass over the texts.

Every task counts words in memory, in blocks. A full block is written as a run
sorted by term and cut into shards by a hash of the term. The runs of a shard
are merged with a heap, which brings each term's counts in all sources together.
Most terms are missing in most sources, and all missing terms of two sources
differ alike. So a pair of sources starts from the sum for no words at all; what
each source's own counts change follows from how many terms have each count,
and only terms that both sources have are looked at one by one.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from sessionlens.llm.tables import read_table, saved

# A term counts if it is in so many documents of its language.
LEAST_DOCUMENTS = 3
TOP_TERMS = 200
UNIT = 1_000_000_000
# Bytes of text counted at once, counts held in memory before they are written as a run, and documents that add a shard.
SLICE_BYTES, BLOCK_COUNTS, DOCUMENTS_PER_SHARD = 1 << 22, 1_500_000, 8_000


def _codes(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Numbers for values that sort like them, and the different values in order."""
    coded = values.dictionary_encode()
    order = pc.array_sort_indices(coded.dictionary)
    rank = np.empty(len(order), dtype=np.int64)
    rank[order.to_numpy()] = np.arange(len(order))
    return rank[coded.indices.to_numpy()], coded.dictionary.take(order)


def _terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The terms of all texts in order, ASCII letters in lower case, and the number of each one's text."""
    column = texts.cast(pa.large_binary())
    _, ends, body = column.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(body or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    inside = (data >= 97) & (data <= 122) | (data >= 128)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    # Without the bytes between them, each term ends where the next one starts.
    places = np.append(np.cumsum(inside)[starts] - 1, np.count_nonzero(inside))
    terms = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(places), pa.py_buffer(data[inside])])
    return terms, np.searchsorted(offsets, starts, side="right") - 1


def _counted(part: pa.RecordBatch) -> pa.Table:
    """Occurrences (n) and documents of each term in each language and source of some documents."""
    terms, document = _terms(part["text"])
    term, names = _codes(terms)
    (lang, langs), (source, sources) = _codes(part["lang"]), _codes(part["source"])
    in_document, n = np.unique(document * len(names) + term, return_counts=True)
    group = (lang * len(sources) + source)[in_document // max(len(names), 1)]
    keys, of = np.unique(group * len(names) + in_document % max(len(names), 1), return_inverse=True)
    group, term = np.divmod(keys, max(len(names), 1))
    return pa.table({"lang": langs.take(pa.array(group // len(sources))), "source": sources.take(pa.array(group % len(sources))), "term": names.take(pa.array(term)),
                     "n": np.bincount(of, n, len(keys)).astype(np.int64), "documents": np.bincount(of, minlength=len(keys))})


def _run(counts: list[pa.Table], shards: int) -> pa.RecordBatch:
    """A block's counts added up and sorted by term; one row for each language and shard."""
    table = pa.concat_tables(counts).combine_chunks()
    (lang, langs), (source, sources), (term, terms) = (_codes(table[c].combine_chunks()) for c in ("lang", "source", "term"))
    shard = np.fromiter((zlib.crc32(t) % shards for t in terms.to_pylist()), np.int64, len(terms))[term]
    order = np.lexsort((source, term, shard, lang))
    keys = np.stack([lang, shard, term, source])[:, order]
    first = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
    n, documents = (np.add.reduceat(table[c].to_numpy()[order], first) for c in ("n", "documents"))
    lang, shard, term, source = keys[:, first]
    row = np.flatnonzero(np.append(True, (lang[1:] != lang[:-1]) | (shard[1:] != shard[:-1])))
    ends = pa.array(np.append(row, len(first)), pa.int32())
    lists = [terms.take(pa.array(term)).cast(pa.binary()), sources.take(pa.array(source)), pa.array(n), pa.array(documents)]
    return pa.RecordBatch.from_arrays([langs.take(pa.array(lang[row])), pa.array(shard[row]), *[pa.ListArray.from_arrays(ends, x) for x in lists]],
                                      ["lang", "shard", "terms", "sources", "n", "documents"])


def sorted_runs(documents: DataFrame, shards: int) -> DataFrame:
    """The runs of all tasks: lang, shard, and lists of terms, sources, n and documents in the order of the terms."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, held = [], 0
        for batch in batches:
            reached = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False)) // SLICE_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(reached)) + 1).tolist(), len(batch)]
            for first, last in zip(cuts, cuts[1:]):
                counted = _counted(batch.slice(first, last - first))
                counts.append(counted)
                held += len(counted)
                if held >= BLOCK_COUNTS:
                    yield _run(counts, shards)
                    counts, held = [], 0
        if held:
            yield _run(counts, shards)

    return documents.mapInArrow(index, "lang string, shard long, terms array<binary>, sources array<string>, n array<long>, documents array<long>")


def postings(runs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """lang and term of every term in enough documents of its language, with the sources that have it and its occurrences there."""
    def merge(shard: pa.Table) -> pa.Table:
        lists = [shard[c] for c in ("terms", "sources", "n", "documents")]
        merged = heapq.merge(*[zip(*[column[i].values.to_pylist() for column in lists]) for i in range(len(shard))])
        terms, sources, counts = [], [], []
        for term, found in groupby(merged, itemgetter(0)):
            here, documents = {}, 0
            for _, source, n, in_documents in found:
                here[source] = here.get(source, 0) + n
                documents += in_documents
            if documents >= least_documents:
                terms.append(term.decode())
                sources.append(list(here))
                counts.append(list(here.values()))
        return pa.table({"lang": pa.repeat(shard["lang"][0], len(terms)), "term": pa.array(terms, pa.string()),
                         "sources": pa.array(sources, pa.list_(pa.string())), "counts": pa.array(counts, pa.list_(pa.int64()))})

    return runs.groupBy("lang", "shard").applyInArrow(merge, "lang string, term string, sources array<string>, counts array<long>")


def share(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(UNIT * (n + 1) / total), without the product, which may not fit 64 bits."""
    quotient, rest = np.zeros_like(n), n + 1
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, total)
        quotient = quotient * 1000 + more
    return quotient + 1


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


class Groups:
    """The sources of every language, numbered so that those of a language follow each other.

    ``total`` divides a source's counts, ``none`` is its share of a term that it
    doesn't have. The report has a row for every two sources of a language, so
    this table is small beside it.
    """

    def __init__(self, rows: list[Row]):
        rows = sorted(rows, key=lambda r: (r["lang"], r["source"]))
        self.langs, self.sources = (pa.array([r[c] for r in rows], pa.string()) for c in ("lang", "source"))
        self.number = {(r["lang"], r["source"]): i for i, r in enumerate(rows)}
        langs, lang, self.size = np.unique(np.array([r["lang"] for r in rows], dtype=object), return_inverse=True, return_counts=True)
        self.first, self.size = (np.cumsum(self.size) - self.size)[lang], self.size[lang]
        n, self.terms = (np.array([r[c] for r in rows], dtype=np.int64) for c in ("n", "terms"))
        # Without terms there is nothing to share out; 1 avoids a division by zero.
        self.total = np.maximum(n + self.terms, 1)
        in_lang = np.zeros(len(langs), dtype=np.int64)
        np.add.at(in_lang, lang, n)
        self.lang_total = np.maximum(in_lang[lang] + self.terms, 1)
        self.none = share(np.zeros_like(n), self.total)

    def entries(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row of the batch, group number and occurrences of each entry of some postings."""
        row = np.repeat(np.arange(len(batch)), pc.list_value_length(batch["sources"]).to_numpy(zero_copy_only=False))
        langs = batch["lang"].take(pa.array(row)).to_pylist()
        group = np.fromiter(map(self.number.__getitem__, zip(langs, batch["sources"].flatten().to_pylist())), np.int64, len(row))
        return row, group, batch["counts"].flatten().to_numpy()

    def others(self, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each place in ``group`` with every other group of its language."""
        place = np.repeat(np.arange(len(group)), self.size[group])
        other = np.arange(len(place)) - np.repeat(np.cumsum(self.size[group]) - self.size[group], self.size[group]) + self.first[group[place]]
        return place[other != group[place]], other[other != group[place]]

    def sums(self, one: np.ndarray, other: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
        """The values of equal pairs of groups added up."""
        keys, of = np.unique(one * len(self.sources) + other, return_inverse=True)
        total = np.zeros(len(keys), dtype=np.int64)
        np.add.at(total, of, value)
        one, other = pa.array(keys // max(len(self.sources), 1)), pa.array(keys % max(len(self.sources), 1))
        return pa.RecordBatch.from_arrays([self.langs.take(one), self.sources.take(one), self.sources.take(other), pa.array(total)], ["lang", "source", "item", "value"])


def pair_gaps(found: DataFrame, groups: Groups) -> DataFrame:
    """For every two sources of a language, the summed gaps between their shares of all its terms."""
    def no_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = batch["id"].to_numpy()
            place, other = groups.others(group)
            one = group[place]
            yield groups.sums(one, other, groups.terms[one] * gap(groups.none[one], groups.none[other]))

    def corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = groups.none
        for batch in batches:
            row, group, n = groups.entries(batch)
            # A source's own terms, set against sources as if these had none of them. Terms with one count do the same.
            (own, counts), terms = np.unique(np.stack([group, n]), axis=1, return_counts=True)
            place, b = groups.others(own)
            a, p, terms = own[place], share(counts, groups.total[own])[place], terms[place]
            found = [(a, b, terms * (gap(p, none[b]) - gap(none[a], none[b]))), (b, a, terms * (gap(none[b], p) - gap(none[b], none[a])))]
            p = share(n, groups.total[group])
            for apart in range(1, np.bincount(row).max(initial=0)):
                i = np.flatnonzero(row[apart:] == row[:-apart])
                for x, y in ((i, i + apart), (i + apart, i)):
                    a, b = group[x], group[y]
                    found.append((a, b, gap(p[x], p[y]) - gap(p[x], none[b]) - gap(none[a], p[y]) + gap(none[a], none[b])))
            yield groups.sums(*map(np.concatenate, zip(*found)))

    schema = "lang string, source string, item string, value long"
    parts = found.sparkSession.range(len(groups.sources)).mapInArrow(no_words, schema).union(found.mapInArrow(corrections, schema))
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def term_gaps(found: DataFrame, groups: Groups) -> DataFrame:
    """The terms that a source has more often than its language, with the gap between both shares."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, group, n = groups.entries(batch)
            in_lang = np.add.reduceat(n, np.searchsorted(row, np.arange(len(batch))))[row]
            p, q = share(n, groups.total[group]), share(in_lang, groups.lang_total[group])
            more = np.flatnonzero(p > q)
            group, row = pa.array(group[more]), pa.array(row[more])
            yield pa.RecordBatch.from_arrays([groups.langs.take(group), groups.sources.take(group), batch["term"].take(row), pa.array(gap(p, q)[more])],
                                             ["lang", "source", "item", "value"])

    return found.mapInArrow(compare, "lang string, source string, item string, value long")


def audit(documents: DataFrame, top_terms: int = TOP_TERMS) -> DataFrame:
    """How far every source is from the others of its language, and the terms that set it apart.

    ``documents`` has text, lang and source; NULL is read as empty text in each, and repeated rows
    count one by one. A source's share of a term is taken in parts of UNIT, with every term counted
    once more than it occurs. Rows of part ``pair`` give for every other source (item) the sum of
    squared differences between both shares over the other's share, for all terms of the language.
    Rows of part ``term`` give the same for one term (item) against the whole language. ``rank``
    runs from the largest value. A language with one source has no pairs, and one without terms has
    pairs of value 0. Other columns play no part, and an empty table gives an empty one.
    """
    texts = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    runs = saved(sorted_runs(texts, 1 + documents.count() // DOCUMENTS_PER_SHARD), "term-runs")
    found = saved(postings(runs), "postings")
    sizes = (found.select("lang", F.explode(F.map_from_arrays("sources", "counts")).alias("source", "n")).groupBy("lang", "source").agg(F.sum("n").alias("n")))
    terms = found.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = Groups(texts.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(terms, "lang", "left").fillna(0, ["n", "terms"]).collect())
    best_first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pair_gaps(found, groups).withColumn("rank", F.row_number().over(best_first))
    distinctive = term_gaps(found, groups).withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("part", F.lit("pair")).unionByName(distinctive.withColumn("part", F.lit("term"))).select("lang", "source", "part", "item", "value", "rank")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """For each language and source, its distance to every other source and its 200 most distinctive terms."""
    return audit(read_table(spark, folder, "documents"))
