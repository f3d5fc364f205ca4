"""Movies with similar tags against a plain computation; the tags are made up for the test."""

import math
import random
import time
from collections import defaultdict

import pandas as pd
import pytest

from reelgraph.operators import tag_neighbours
from reelgraph.sources.tables import TAGS_SCHEMA


@pytest.mark.parametrize("block_rows", [3, 4096])
def test_neighbours_equal_plain_cosines(spark, block_rows):
    rng = random.Random(8)
    words = ["Funny", " funny ", "dark  end", "Dark\tEnd", "war", "slow", "everywhere", "", "  ", None]
    tags = [(rng.randrange(6), rng.randrange(14), rng.choice(words), None) for _ in range(150)]
    tags += [(1, m, "everywhere", None) for m in range(14)] + [(1, 77, "war", None)]  # 77 isn't in the index
    index = {m: m + 100 for m in range(14)}
    users = defaultdict(set)
    for user, movie, tag, _ in tags:
        if movie in index and tag and tag.split():
            users[index[movie], " ".join(tag.lower().split())].add(user)
    movies, holders = {m for m, _ in users}, defaultdict(int)
    for _, tag in users:
        holders[tag] += 1
    weight = {key: len(who) * math.log(len(movies) / holders[key[1]]) for key, who in users.items()}
    assert any(w == 0 for w in weight.values())
    vector = {m: {t: w for (n, t), w in weight.items() if n == m and w} for m in movies}

    def cosine(a, b):
        dot = sum(w * b.get(t, 0) for t, w in a.items())
        return dot and round(dot / math.sqrt(sum(w * w for w in a.values()) * sum(w * w for w in b.values())), 9)

    want = {}
    for m in movies:
        near = sorted((-cosine(vector[m], vector[n]), n) for n in movies if n != m)
        want |= {(m, k + 1): (n, -s) for k, (s, n) in enumerate(near[:5]) if s < 0}
    weights = tag_neighbours.tag_weights(spark.createDataFrame(tags, TAGS_SCHEMA),
                                         spark.createDataFrame(list(index.items()), "movieId long, ind int"))
    got = {(r.item, r.rank): (r.neighbour, r.similarity) for r in tag_neighbours.tag_neighbours(weights, block_rows=block_rows).collect()}
    assert set(got) == set(want)
    for key, (neighbour, similarity) in got.items():
        assert similarity == pytest.approx(want[key][1], abs=2e-9)
        assert neighbour == want[key][0] or cosine(vector[key[0]], vector[neighbour]) == pytest.approx(want[key][1], abs=2e-9)


def test_tags_that_thousands_of_movies_share(spark):
    """Every movie has the same 40 tags and one of 800 rare ones; only movies with the same rare tag differ by nothing."""
    rows = [(m, f"shared {t}", 1.0) for m in range(12_000) for t in range(40)] + [(m, f"rare {m % 800}", 2.0) for m in range(12_000)]
    start = time.monotonic()
    got = tag_neighbours.tag_neighbours(spark.createDataFrame(pd.DataFrame(rows, columns=["movies_ind", "tag", "weight"]))).collect()
    # 2.9 billion pairs of rows share a tag; comparing them one by one takes many minutes.
    assert time.monotonic() - start < 120
    assert {(r.item, r.rank): (r.neighbour, r.similarity) for r in got} == {
        (m, k + 1): (n, 1.0) for m in range(12_000)
        for k, n in enumerate([n for n in range(m % 800, 12_000, 800) if n != m][:5])}
