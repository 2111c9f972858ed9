from datetime import datetime, timedelta

from sessionlens.operators.page_paths import frequent_paths

START = datetime(2026, 3, 1)


def test_long_paths_and_repeats_are_found(spark):
    visits = {"a": [1, 2, 1, 2, 3], "b": [9, 1, 2, 1, 2], "c": [1, 2], "d": [5]}
    rows = [(s, START + timedelta(seconds=i), page) for s, pages in visits.items() for i, page in enumerate(pages)]
    actions = spark.createDataFrame([*rows, ("e", None, 1)], "session_id string, action_time timestamp, page_id long")
    got = {tuple(r["path"]): (r["session_count"], r["share"]) for r in frequent_paths(actions, 0.5).collect()}
    assert got == {(1, 2): (3, 0.75), (2, 1): (2, 0.5), (1, 2, 1): (2, 0.5), (2, 1, 2): (2, 0.5), (1, 2, 1, 2): (2, 0.5)}
    assert frequent_paths(actions.limit(0)).count() == 0
