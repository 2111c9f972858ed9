"""Products ordered together, on baskets made up here."""

import random
from collections import Counter
from itertools import permutations

from sessionlens.operators.baskets import related_products, shared_baskets


def test_slices_of_large_baskets_match_brute_force(spark):
    r = random.Random(1)
    sets = [set(r.sample(range(60), r.randint(1, 45))) for _ in range(40)]
    rows = [(f"s{i}", list(s)[k::2] + list(s)[:3]) for i, s in enumerate(sets) for k in (0, 1)] + [("s0", None), ("none", []), (None, [1, 2])]
    sets.append({1, 2})
    shared, held = Counter(p for s in sets for p in permutations(s, 2)), Counter(x for s in sets for x in s)
    want = set()
    for a in held:
        best = sorted((-n, y) for (x, y), n in shared.items() if x == a)[:10]
        want |= {(a, i + 1, y, -n, -n / held[a]) for i, (n, y) in enumerate(best)}
    actions = spark.createDataFrame(rows, "session_id string, order_product_ids array<long>")
    assert set(map(tuple, related_products(actions).collect())) == want
    filled = spark.createDataFrame([(str(i), sorted(s)) for i, s in enumerate(sets)], "session_id string, products array<long>")
    got = {(row["product_id"], row["other_id"]): row["session_count"] for row in shared_baskets(filled, slice_size=7).collect()}
    assert got == {(a, b): n for (a, b), n in shared.items() if a < b}
    assert related_products(actions.limit(0)).count() == 0


def test_pairs_of_one_basket_come_from_many_tasks(spark):
    basket = spark.createDataFrame([("s", list(range(3000)))], "session_id string, products array<long>")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    pairs = shared_baskets(basket)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert pairs.count() == 3000 * 2999 // 2
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_COL" in plan and "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
