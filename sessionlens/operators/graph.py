"""Guarantee graph: vertices, weak and strong components, and the edges on cycles.

The graph is an edge table (``src_code`` guarantees ``dst_code``); vertices
exist only as endpoints. The component jobs are iterative: a driver loop
runs one distributed step per round (joins and grouped minimums), writes the
round's state as a table in the shared folder and reads a count from it for
convergence, so the lineage stays one round deep and a lost executor only
repeats one round.

Weak components use large-star/small-star (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014), which needs O(log^2 n) rounds
even on long chains.

Strong components combine three steps until no vertex is left:

* trimming: a vertex with no in-edge or no out-edge is its own component;
* contraction: a run of vertices with exactly one predecessor and one
  successor is replaced by one edge from the run's start to its end,
  found by pointer jumping in O(log run length) rounds (a run that closes on
  itself is a ring and one component);
* colouring (Orzan, 2004): every vertex takes the smallest id that reaches
  it; a vertex whose colour is its own id collects, by a backward search
  inside its colour, exactly its component.

Trimming and contraction remove long chains, which would otherwise cost one
colouring round per chain link. A contracted vertex joins its run's
component when the run's start and end share one; otherwise it is alone.

Where paths are long without being chains, colouring is given up after some
rounds, and cycles are merged instead: every vertex follows one of its edges, so
that all end up on cycles. Pointer jumping finds these in
O(log length) rounds, and each becomes one vertex. Long paths lead around long
cycles, so little is left of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sessionlens.context import fresh_dir
from sessionlens.tables import read_table


# Rounds after which colouring is given up, at first; it gets twice as many whenever merging cycles hardly helps.
COLOUR_ROUNDS = 8
# The part of the vertices that a step must remove to be taken again before the next kind of step.
WORTHWHILE = 0.1


class _Rounds:
    """State of one iterative job, each round written as a table under a fresh shared folder.

    Writing a round and reading it back gives the next round a fresh leaf:
    the lineage stays one round deep (a lost executor repeats little work)
    and plans stay small even where a round joins its state with itself,
    which would double a lineage-carrying plan every round. The plan
    statistics also restart from file sizes; ``Dataset.checkpoint`` would
    carry the origin plan's statistics, which compound over the rounds.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.base = fresh_dir(spark, label)
        self.n = 0

    def keep(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a table and read it back."""
        self.n += 1
        path = f"{self.base}/{self.n:06d}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def step(self, df: DataFrame, **flags) -> tuple[DataFrame, dict[str, int]]:
        """Write one round's state, counting its rows (``rows``) and flagged rows during the write."""
        seen = Observation(f"{self.base.rsplit('/', 1)[-1]}-{self.n + 1}")
        observed = df.observe(seen, F.count(F.lit(1)).alias("rows"),
                              *[F.count_if(c).alias(name) for name, c in flags.items()])
        out = self.keep(observed)
        return out, dict(seen.get)


def shuffled(df: DataFrame) -> DataFrame:
    """Mark a table to be joined by shuffling both sides, whatever its size.

    A broadcast would pass it through the driver. The rounds join dozens of
    tables small enough for that, which adds up to more than the driver
    should handle.
    """
    return df.hint("merge")


def edge_pairs(edges: DataFrame) -> DataFrame:
    """Distinct directed (src, dst) pairs without self-loops."""
    return (edges.select(F.col("src_code").alias("src"), F.col("dst_code").alias("dst"))
            .where(F.col("src") != F.col("dst")).distinct())


def vertex_ids(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array("src_code", "dst_code")).alias("vertex_id")).distinct()


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """One row per vertex with its out- and in-edge counts (every edge row counts)."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("src_code").alias("vertex_id"), F.lit(1).alias("out_e"), F.lit(0).alias("in_e")),
        F.struct(F.col("dst_code").alias("vertex_id"), F.lit(0).alias("out_e"), F.lit(1).alias("in_e")),
    )).alias("e")).select("e.*")
    return ends.groupBy("vertex_id").agg(F.sum("out_e").cast("bigint").alias("out_edges"),
                                         F.sum("in_e").cast("bigint").alias("in_edges"))


# ---------------------------------------------------------------- weak components

def _undirected(pairs: DataFrame) -> DataFrame:
    """Both orientations of every edge, as (u, v)."""
    return pairs.select(F.col("u"), F.col("v")).unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _canonical(df: DataFrame, a: str, b: str) -> DataFrame:
    return (df.where(F.col(a) != F.col(b))
            .select(F.least(a, b).alias("u"), F.greatest(a, b).alias("v")).distinct())


def _large_star(pairs: DataFrame) -> DataFrame:
    """Link every neighbour larger than u to the smallest of u's closed neighbourhood."""
    both = _undirected(pairs)
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = both.where(F.col("v") > F.col("u")).join(smallest, "u")
    return _canonical(linked, "v", "m")


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link u and its neighbours not larger than u to the smallest of them."""
    both = _undirected(pairs).where(F.col("v") < F.col("u"))
    smallest = both.groupBy("u").agg(F.min("v").alias("m"))
    linked = both.join(smallest, "u").select(F.col("v").alias("a"), F.col("m").alias("b")) \
        .unionByName(smallest.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return _canonical(linked, "a", "b")


def weak_labels(edges: DataFrame) -> DataFrame:
    """(vertex_id, component_id): the smallest vertex id of each weakly connected component."""
    r = _Rounds(edges.sparkSession, "weak-components")
    pairs = r.keep(_canonical(edges.select(F.col("src_code").alias("a"), F.col("dst_code").alias("b")), "a", "b"))
    after = None
    while True:
        nxt = r.keep(_small_star(_large_star(pairs)))
        pairs = nxt
        before, after = after, nxt.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if before == after:
            break
    # At the fixpoint every component is a star around its smallest vertex.
    centre = r.keep(pairs.groupBy(F.col("v").alias("vertex_id")).agg(F.min("u").alias("component_id")))
    labels = vertex_ids(edges).join(centre, "vertex_id", "left")
    return labels.select("vertex_id", F.coalesce("component_id", "vertex_id").alias("component_id"))


# -------------------------------------------------------------- strong components

def _degrees(pairs: DataFrame) -> DataFrame:
    ends = pairs.select(F.explode(F.array(
        F.struct(F.col("src").alias("x"), F.lit(1).alias("o"), F.lit(0).alias("i"), F.col("dst").alias("nxt"),
                 F.lit(None).cast("long").alias("prv")),
        F.struct(F.col("dst").alias("x"), F.lit(0).alias("o"), F.lit(1).alias("i"),
                 F.lit(None).cast("long").alias("nxt"), F.col("src").alias("prv")),
    )).alias("e")).select("e.*")
    return ends.groupBy("x").agg(F.sum("o").alias("outdeg"), F.sum("i").alias("indeg"),
                                 F.max("nxt").alias("nxt"), F.max("prv").alias("prv"))


def _jump(r: _Rounds, chain: DataFrame) -> DataFrame:
    """Follow successor pointers through chain vertices by doubling.

    Returns (x, end, last, low, done): when ``done``, ``end`` is the first
    non-chain vertex after x and ``last`` the final chain vertex before it,
    which identifies x's run. Otherwise x lies on a ring and ``low`` is the
    ring's smallest id: while a doubling step covers less than a whole ring,
    some vertex's ``low`` must drop, so a step that changes no flag and no
    ``low`` means every run has ended and every ring is covered.
    """
    ids = chain.select(F.col("x").alias("end"), F.lit(True).alias("in_chain"))
    first_done = F.col("in_chain").isNull()
    state = (chain.select("x", F.col("nxt").alias("end"), F.col("x").alias("low"))
             .join(shuffled(ids), "end", "left")
             .select("x", "end", F.when(first_done, F.col("x")).alias("last"), "low", first_done.alias("done")))
    state, counts = r.step(state, open=~F.col("done"))
    while True:
        if counts["open"] == 0:
            return state
        ahead = state.select(F.col("x").alias("end"), F.col("end").alias("end2"), F.col("last").alias("last2"),
                             F.col("low").alias("low2"), F.col("done").alias("done2"))
        moved = state.join(shuffled(ahead), "end", "left")
        keep = F.col("done")
        low = F.when(keep, F.col("low")).otherwise(F.least("low", "low2"))
        done = keep | F.coalesce(F.col("done2"), F.lit(False))
        state, counts = r.step(moved.select(
            "x",
            F.when(keep, F.col("end")).otherwise(F.col("end2")).alias("end"),
            F.when(keep, F.col("last")).otherwise(F.col("last2")).alias("last"),
            low.alias("low"),
            done.alias("done"),
            ((low != F.col("low")) | (done != F.col("done"))).alias("changed")),
            open=~F.col("done"), changed=F.col("changed"))
        if counts["changed"] == 0:
            return state.drop("changed")


def _cycles(r: _Rounds, pairs: DataFrame) -> DataFrame:
    """(x, rep) of vertices on cycles that arise when every vertex follows one of its edges; rep is the cycle's least id.

    It is the edge to the neighbour that fewest edges enter, at random among
    equal ones: ways through much visited vertices are short, and so are their
    cycles. Pointers jump twice as far each round. A vertex whose way ends is left out.
    The vertices that pointers lead to become fewer until only cycles are left;
    from then on their number stays the same. ``low`` is the least id on the way: it
    is a cycle's least id once no round lowers any.
    """
    entering = pairs.groupBy("dst").agg(F.count(F.lit(1)).alias("entering"))
    picked = F.min_by("dst", F.struct("entering", F.xxhash64("src", "dst", F.lit(r.n))))
    state = r.keep(pairs.join(shuffled(entering), "dst").groupBy(F.col("src").alias("x")).agg(picked.alias("end")).withColumn("low", F.col("x")))
    reached = None
    while True:
        ahead = state.select(F.col("x").alias("end"), F.col("end").alias("next"), F.col("low").alias("low_ahead"))
        low = F.least("low", "low_ahead")
        state, counts = r.step(state.join(shuffled(ahead), "end").select("x", F.col("next").alias("end"), low.alias("low"), (low < F.col("low")).alias("lowered")),
                               lowered=F.col("lowered"))
        state = state.drop("lowered")
        before, reached = reached, state.select("end").distinct().count()
        if reached == before and not counts["lowered"]:
            return state.join(shuffled(state.select(F.col("end").alias("x")).distinct()), "x", "left_semi").select("x", F.col("low").alias("rep"))


def _merge(r: _Rounds, pairs: DataFrame, merged: DataFrame) -> DataFrame:
    """The edges after each merged vertex is replaced by its representative."""
    for side in ("src", "dst"):
        reps = merged.select(F.col("x").alias(side), "rep")
        pairs = pairs.join(shuffled(reps), side, "left").withColumn(side, F.coalesce("rep", side)).drop("rep")
    return r.keep(pairs.select("src", "dst").where("src <> dst").distinct())


def _colour_pass(r: _Rounds, pairs: DataFrame, vertices: DataFrame, most: int, hops: int = 2) -> DataFrame | None:
    """One colouring pass: (x, label) for every vertex whose component it settles.

    Each written round takes ``hops`` propagation steps; ``moved`` records
    whether any step lowered a colour, so a round without moves is the
    fixpoint. The pass is given up if either search takes more than ``most`` rounds.
    """
    def hop(colour: DataFrame) -> DataFrame:
        pushed = pairs.join(shuffled(colour.select(F.col("x").alias("src"), "c")), "src") \
            .groupBy(F.col("dst").alias("x")).agg(F.min("c").alias("pc"))
        return colour.join(shuffled(pushed), "x", "left").select(
            "x", F.least("c", F.coalesce("pc", "c")).alias("c"),
            (F.col("moved") | F.coalesce(F.col("pc") < F.col("c"), F.lit(False))).alias("moved"))

    colour = vertices.select("x", F.col("x").alias("c"))
    for _ in range(most):
        nxt = colour.select("x", "c", F.lit(False).alias("moved"))
        for _ in range(hops):
            nxt = hop(nxt)
        colour, counts = r.step(nxt, moved=F.col("moved"))
        if counts["moved"] == 0:
            break
    else:
        return None
    inner = (pairs.join(shuffled(colour.select(F.col("x").alias("src"), F.col("c").alias("cs"))), "src")
             .join(shuffled(colour.select(F.col("x").alias("dst"), F.col("c").alias("cd"))), "dst")
             .where(F.col("cs") == F.col("cd")).select("src", "dst"))
    inner = r.keep(inner)
    reached = r.keep(colour.where(F.col("x") == F.col("c")).select("x", F.col("c").alias("label")))
    frontier = reached
    for _ in range(most * hops):
        back = (inner.join(shuffled(frontier.select(F.col("x").alias("dst"), "label")), "dst")
                .select(F.col("src").alias("x"), "label").distinct()
                .join(shuffled(reached.select("x")), "x", "left_anti"))
        frontier, counts = r.step(back)
        if counts["rows"] == 0:
            return reached
        reached = r.keep(reached.unionByName(frontier))
    return None


def strong_labels(edges: DataFrame) -> DataFrame:
    """(vertex_id, component_id): the smallest vertex id of each strongly connected component."""
    spark = edges.sparkSession
    r = _Rounds(spark, "strong-components")
    pairs = r.keep(edge_pairs(edges))
    settled = []          # (x, label) frames over written rounds, labels are final representatives
    contracted = []       # per level: (x, p, s) for vertices replaced by an edge p -> s, or merged into p = s
    most, merging = COLOUR_ROUNDS, False
    is_end = (F.col("indeg") == 0) | (F.col("outdeg") == 0)
    is_chain = (F.col("indeg") == 1) & (F.col("outdeg") == 1)
    while True:
        deg, counts = r.step(_degrees(pairs), ends=is_end, chain=is_chain)
        if counts["rows"] == 0:
            break
        size, gone = counts["rows"], 0
        if counts["ends"] > 0:
            gone += counts["ends"]
            ends = deg.where(is_end).select("x")
            settled.append(ends.select("x", F.col("x").alias("label")))
            # Left unwritten for now: an anti-join over written tables, written
            # with the contraction below or, without one, right after the degrees.
            pairs = (pairs.join(shuffled(ends.withColumnRenamed("x", "src")), "src", "left_anti")
                     .join(shuffled(ends.withColumnRenamed("x", "dst")), "dst", "left_anti"))
            deg, counts = r.step(_degrees(pairs), ends=is_end, chain=is_chain)
            if counts["chain"] == 0:
                pairs = r.keep(pairs)
        if counts["chain"] > 0:
            gone += counts["chain"]
            chain = deg.where(is_chain).select("x", "nxt", "prv")
            fwd = _jump(r, chain)
            settled.append(fwd.where(~F.col("done")).select("x", F.col("low").alias("label")))
            # A run's first vertex has a predecessor outside the chain: the
            # run's start. Runs are told apart by their last vertex.
            starts = (chain.join(shuffled(chain.select(F.col("x").alias("prv"), F.lit(True).alias("inner"))), "prv", "left")
                      .where(F.col("inner").isNull()).select("x", F.col("prv").alias("p")))
            first = starts.join(shuffled(fwd.select("x", "last")), "x").select("last", "p")
            runs = (fwd.where(F.col("done")).select("x", F.col("end").alias("s"), "last")
                    .join(shuffled(first), "last").select("x", "p", "s"))
            contracted.append(runs)
            ids = chain.select("x")
            kept = (pairs.join(shuffled(ids.withColumnRenamed("x", "src")), "src", "left_anti")
                    .join(shuffled(ids.withColumnRenamed("x", "dst")), "dst", "left_anti"))
            bridges = (runs.select(F.col("p").alias("src"), F.col("s").alias("dst"))
                       .where(F.col("src") != F.col("dst")))
            pairs = r.keep(kept.unionByName(bridges).distinct())
        if gone >= size * WORTHWHILE:
            continue
        left = pairs.select(F.explode(F.array("src", "dst")).alias("x")).distinct() if gone else deg.select("x")
        found = None if merging else _colour_pass(r, pairs, left, most)
        if found is None:
            merged = r.keep(_cycles(r, pairs).where("x <> rep"))
            contracted.append(merged.select("x", F.col("rep").alias("p"), F.col("rep").alias("s")))
            pairs = _merge(r, pairs, merged)
            merging = merged.count() >= size * WORTHWHILE
            if not merging:
                most *= 2
            continue
        settled.append(found)
        done = found.select("x")
        pairs = r.keep(pairs.join(shuffled(done.withColumnRenamed("x", "src")), "src", "left_anti")
                       .join(shuffled(done.withColumnRenamed("x", "dst")), "dst", "left_anti"))

    labels = _union(r, settled)
    # Resolve contracted runs, latest level first: a run joins its ends'
    # component when both ends share one, otherwise each vertex is alone.
    # A run end without a label lost all its edges to settled neighbours and
    # stands for itself.
    for runs in reversed(contracted):
        lp = labels.select(F.col("x").alias("p"), F.col("label").alias("lp"))
        ls = labels.select(F.col("x").alias("s"), F.col("label").alias("ls"))
        ends = runs.join(shuffled(lp), "p", "left").join(shuffled(ls), "s", "left").select(
            "x", F.coalesce("lp", "p").alias("lp"), F.coalesce("ls", "s").alias("ls"))
        resolved = ends.select(
            "x", F.when(F.col("lp") == F.col("ls"), F.col("lp")).otherwise(F.col("x")).alias("label"))
        labels = r.keep(labels.unionByName(resolved))
    everyone = vertex_ids(edges).withColumnRenamed("vertex_id", "x")
    labelled = everyone.join(shuffled(labels), "x", "left").select("x", F.coalesce("label", "x").alias("label"))
    smallest = labelled.groupBy("label").agg(F.min("x").alias("component_id"))
    return labelled.join(shuffled(smallest), "label").select(F.col("x").alias("vertex_id"), "component_id")


def _union(r: _Rounds, frames: list[DataFrame]) -> DataFrame:
    out = r.spark.createDataFrame([], "x long, label long")
    for f in frames:
        out = out.unionByName(f)
    return r.keep(out)


# ------------------------------------------------------------------------- jobs

def graph_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Every company in the guarantee graph with its out- and in-edge counts."""
    return vertex_degrees(read_table(spark, folder, "guarantee_edges"))


def weak_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every company labelled with its connected component, direction ignored."""
    return weak_labels(read_table(spark, folder, "guarantee_edges"))


def strong_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every company labelled with its strongly connected component."""
    return strong_labels(read_table(spark, folder, "guarantee_edges"))


def on_cycles(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Edge rows whose ends share a strong component, tagged with it (self-loops included)."""
    src = labels.select(F.col("vertex_id").alias("src_code"), F.col("component_id").alias("cs"))
    dst = labels.select(F.col("vertex_id").alias("dst_code"), F.col("component_id").alias("cd"))
    tagged = edges.join(shuffled(src), "src_code").join(shuffled(dst), "dst_code").where(F.col("cs") == F.col("cd"))
    return tagged.select(F.col("cs").alias("cycle_id"), F.col("src_code").alias("src_id"), "amount",
                         F.col("dst_code").alias("dst_id"))


def cycle_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Every guarantee that lies on a guarantee cycle, tagged with its cycle group."""
    edges = read_table(spark, folder, "guarantee_edges")
    return on_cycles(edges, strong_labels(edges))


# DuckDB statements for cross-checking the graph jobs (reachability by
# recursive CTE, which is exact but only practical on small graphs).
GRAPH_VERTICES_SQL = """
SELECT vertex_id, CAST(sum(o) AS BIGINT) AS out_edges, CAST(sum(i) AS BIGINT) AS in_edges FROM (
  SELECT src_code AS vertex_id, 1 AS o, 0 AS i FROM guarantee_edges
  UNION ALL SELECT dst_code, 0, 1 FROM guarantee_edges) GROUP BY vertex_id
"""
_REACH = """
WITH RECURSIVE e AS (SELECT DISTINCT src_code AS a, dst_code AS b FROM guarantee_edges),
reach(a, b) AS (SELECT a, b FROM e UNION SELECT r.a, e.b FROM reach r JOIN e ON r.b = e.a),
v AS (SELECT src_code AS x FROM guarantee_edges UNION SELECT dst_code FROM guarantee_edges)"""
STRONG_COMPONENTS_SQL = f"""{_REACH}
SELECT v.x AS vertex_id, least(v.x, coalesce(min(r1.a), v.x)) AS component_id
FROM v LEFT JOIN reach r1 ON r1.b = v.x AND EXISTS (SELECT 1 FROM reach r2 WHERE r2.a = v.x AND r2.b = r1.a)
GROUP BY v.x
"""
WEAK_COMPONENTS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT src_code AS a, dst_code AS b FROM guarantee_edges
                     UNION SELECT DISTINCT dst_code, src_code FROM guarantee_edges),
reach(a, b) AS (SELECT a, b FROM e UNION SELECT r.a, e.b FROM reach r JOIN e ON r.b = e.a),
v AS (SELECT src_code AS x FROM guarantee_edges UNION SELECT dst_code FROM guarantee_edges)
SELECT v.x AS vertex_id, least(v.x, coalesce(min(r.a), v.x)) AS component_id
FROM v LEFT JOIN reach r ON r.b = v.x GROUP BY v.x
"""
CYCLE_EDGES_SQL = f"""
WITH c AS ({STRONG_COMPONENTS_SQL})
SELECT cs.component_id AS cycle_id, g.src_code AS src_id, g.amount, g.dst_code AS dst_id
FROM guarantee_edges g JOIN c cs ON g.src_code = cs.vertex_id JOIN c cd ON g.dst_code = cd.vertex_id
WHERE cs.component_id = cd.component_id
"""
