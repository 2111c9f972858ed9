"""Company scores against a dense solution."""

import random

import numpy as np
import pytest

from sessionlens.operators.company_rank import company_importance, ranked
from sessionlens.tables import read_table


def dense(edges):
    ids = sorted({v for e in edges for v in e})
    at, n = {v: i for i, v in enumerate(ids)}, len(ids)
    links = np.zeros((n, n))
    for src, dst in edges:
        links[at[dst], at[src]] += 1
    leaving = links.sum(axis=0)
    moves = np.where(leaving > 0, links / np.maximum(leaving, 1), 1 / n)
    return dict(zip(ids, np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))))


def graphs():
    r = random.Random(2)
    return {
        "mixed": [(r.randint(1, 40), r.randint(1, 60)) for _ in range(150)] + [(1, 1), (2, 3), (2, 3)],
        "chain": [(i, i + 1) for i in range(30)],
        "tree": [(i, i // 2) for i in range(2, 128)],
        "hub": [(i, 0) for i in range(1, 200)] + [(0, 1), (300, 300)],
    }


@pytest.mark.parametrize("name", list(graphs()))
def test_scores_equal_the_dense_solution(spark, name):
    edges = graphs()[name]
    got = {r["vertex_id"]: r["score"] for r in ranked(spark.createDataFrame(edges, "src_code long, dst_code long")).collect()}
    want = dense(edges)
    assert got.keys() == want.keys() and sum(got.values()) == pytest.approx(1)
    assert all(abs(got[v] - want[v]) <= 0.001 * want[v] for v in want)


def test_tables(spark, odd):
    edges = [tuple(r) for r in read_table(spark, odd, "guarantee_edges").select("src_code", "dst_code").collect()]
    got = {r["vertex_id"]: r["score"] for r in company_importance(spark, odd).collect()}
    want = dense(edges)
    assert got.keys() == want.keys() and all(abs(got[v] - want[v]) <= 0.001 * want[v] for v in want)
    assert ranked(read_table(spark, odd, "guarantee_edges").limit(0)).count() == 0
