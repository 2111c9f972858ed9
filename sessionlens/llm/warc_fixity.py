"""Fixity audit of replicated web archives by Merkle trees over offset ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.tables import saved

# Bytes of an archive file under one lowest node, and the nodes under each higher one.
LEAF_BYTES = 1 << 18
FANOUT = 16


def hashed(records: DataFrame) -> DataFrame:
    """Replace the bytes in ``record`` by their length and SHA-256 digest; NULL counts as no bytes."""
    body = F.coalesce("record", F.lit(b""))
    return records.withColumns({"length": F.octet_length(body).cast("long"), "digest": F.sha2(body, 256)}).drop("record")


def record_hashes(records: DataFrame) -> DataFrame:
    """file, offset, length and SHA-256 digest of each record; repeated rows count once.

    ``records`` has one row a record: file, offset, and its bytes in ``record``,
    or what hashed() makes of them. A row without file or offset has no place in
    an archive and is left out.
    """
    placed = records.where("file is not null and offset is not null")
    return (hashed(placed) if "record" in records.columns else placed).select("file", F.col("offset").cast("long"), "length", "digest").distinct()


def parents(nodes: DataFrame, width: int) -> DataFrame:
    """One node for each ``width`` of the nodes' places: the hash of their places and digests in order."""
    children = F.array_sort(F.collect_list(F.struct("place", "digest")))
    joined = F.array_join(F.transform(children, lambda c: F.concat_ws(":", c["place"], c["digest"])), ",")
    return nodes.groupBy("file", F.floor(F.col("place") / width).cast("long").alias("up")).agg(F.sha2(joined, 256).alias("digest")).select("file", F.col("up").alias("place"), "digest")


def tree(hashes: DataFrame, height: int) -> list[DataFrame]:
    """The levels of every file's tree, from ranges of LEAF_BYTES up to one root."""
    levels = [saved(parents(hashes.select("file", F.col("offset").alias("place"), "digest"), LEAF_BYTES), "fixity-level")]
    for _ in range(height):
        levels.append(saved(parents(levels[-1], FANOUT), "fixity-level"))
    return levels


def audit(first: DataFrame, second: DataFrame) -> DataFrame:
    """The records in which two replicas differ: file, offset, status, and length and digest in each.

    Both sides are as for record_hashes(). Hashing them where they are read
    keeps the records' bytes out of every later join.

    The roots of each file are compared, then only the children of nodes that
    differ, down to the records. Status is ``altered``, or ``missing`` for a
    record that only the first replica has and ``extra`` for one that only the
    second has. Equal replicas give no rows. A node's children are bounded by
    the bytes under it, so no file, however large, meets in one task.
    """
    sides = [saved(record_hashes(r), "fixity-records") for r in (first, second)]
    last = max(side.agg(F.max("offset")).first()[0] or 0 for side in sides)
    height = 0
    while last >= LEAF_BYTES * FANOUT**height:
        height += 1
    one, other = (tree(side, height) for side in sides)
    differing = None
    for a, b in zip(reversed(one), reversed(other), strict=True):
        if differing is not None:
            up = F.floor(F.col("place") / FANOUT).cast("long")
            a, b = (level.withColumn("up", up).join(differing, ["file", "up"], "left_semi").drop("up") for level in (a, b))
        both = a.join(b.withColumnRenamed("digest", "other"), ["file", "place"], "full_outer")
        differing = saved(both.where(~F.col("digest").eqNullSafe(F.col("other"))).select("file", F.col("place").alias("up")), "fixity-branches")
    a, b = (side.withColumn("up", F.floor(F.col("offset") / LEAF_BYTES).cast("long")).join(differing, ["file", "up"], "left_semi").drop("up") for side in sides)
    b = b.withColumnsRenamed({"length": "other_length", "digest": "other_digest"})
    both = a.join(b, ["file", "offset"], "full_outer").where(~F.col("digest").eqNullSafe(F.col("other_digest")))
    status = F.when(F.col("other_digest").isNull(), "missing").when(F.col("digest").isNull(), "extra").otherwise("altered")
    return both.select("file", "offset", status.alias("status"), "length", "other_length", "digest", "other_digest")
