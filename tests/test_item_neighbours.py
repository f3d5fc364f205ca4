"""Neighbour lists from a table of similar pairs against a plain ranking."""

import random

from reelgraph.operators import item_knn


def test_lists_need_few_of_many_pairs(spark):
    rng = random.Random(3)
    # Items from 280 on are unlike all others, 299 has no pair at all.
    score = {(a, b): round(rng.uniform(-1, 1) if b < 280 else rng.uniform(-1, -0.1), 2)
             for a in range(299) for b in range(a + 1, 299) if b < 280 or rng.random() < 0.9}
    pairs = spark.createDataFrame([(*p, s) for p, s in score.items()], "item1 int, item2 int, similarity double")
    want = {}
    for i in range(300):
        near = sorted((-score.get((min(i, j), max(i, j)), 0.0), j) for j in range(300) if j != i)
        want |= {(i, k + 1): (j, -s) for k, (s, j) in enumerate(near[:5])}
    items = spark.range(300).selectExpr("cast(id as int) AS itemID")
    got = {(r.item, r.rank): (r.neighbour, r.similarity) for r in item_knn.item_neighbours(pairs, items).collect()}
    assert got == want
    kept, _ = item_knn.telling_pairs(pairs.where("item2 < 280"), 5, 280)
    assert kept.count() < 280 * 40 < 2 * 280 * 279 / 2
