"""Estimated visitors against exact numbers."""

import pytest

from sessionlens.operators.visitor_sketches import EXACT_VISITORS_SQL, visitor_sketches
from tests.conftest import data_root, duck_for


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_estimates_are_close(spark, name):
    folder = f"{data_root()}/{name}"
    want = {row[:2]: row[2:] for row in duck_for(folder).execute(EXACT_VISITORS_SQL).fetchall()}
    got = {tuple(row)[:2]: tuple(row)[2:] for row in visitor_sketches(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(abs(a - b) <= 0.05 * b for key in want for a, b in zip(got[key], want[key], strict=True))
