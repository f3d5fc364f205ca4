"""Hot keys: one movie, one (movie, rating) group or one user holding a third of all rows.

The rows are made up for the test.  Every result is compared with a plain
Python brute force over the same rows, with block sizes small enough that the
hot groups are split into many blocks on both sides of the pair join.
"""

import math
import random
import re
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from reelgraph.operators import item_knn, recommend, user_knn
from reelgraph.operators.pairs import blocked_join, self_pairs
from reelgraph.plans import sizing
from reelgraph.sources.tables import RATINGS_SCHEMA


def _skewed_ratings(seed: int = 7, users: int = 60, movies: int = 30):
    """Movie 1 is rated 5.0 by every user; the other movies get a few random ratings each."""
    rnd = random.Random(seed)
    rows = {}
    for u in range(1, users + 1):
        rows[(u, 1)] = 5.0
        for m in rnd.sample(range(2, movies + 1), 1 + u % 2):
            rows[(u, m)] = rnd.choice([1.0, 2.5, 4.0, 5.0])
    assert sum(1 for (_, m) in rows if m == 1) * 3 >= len(rows)
    return [(u, m, r, 0) for (u, m), r in sorted(rows.items())]


def test_blocked_join_matches_plain_join_on_a_hot_key(spark):
    left = [("hot", i) for i in range(40)] + [("cold", i) for i in range(3)] + [("only_left", 1), (None, 5)]
    right = [("hot", 100 + i) for i in range(25)] + [("cold", 200)] + [(None, 6)]
    ldf = spark.createDataFrame(left, "k STRING, a INT")
    rdf = spark.createDataFrame(right, "k STRING, b INT")
    got = sorted(tuple(r) for r in blocked_join(ldf, rdf, ["k"], "a", "b", block_rows=4)
                 .select("k", "a", "b").collect())
    want = sorted((k, a, b) for k, a in left for k2, b in right if k is not None and k == k2)
    assert got == want


def test_self_pairs_each_unordered_pair_once(spark):
    rows = [("hot", i) for i in range(30)] + [("cold", 1), ("cold", 2), ("cold", 2)]
    df = spark.createDataFrame(rows, "k STRING, id INT")
    got = sorted(tuple(r) for r in self_pairs(df, ["k"], "id", block_rows=3).select("k", "id1", "id2").collect())
    want = sorted((k, a, b) for (k, a), (k2, b) in combinations(rows, 2) if k == k2 and a != b
                  for a, b in [(min(a, b), max(a, b))])
    assert got == want


def test_user_similarity_with_a_hot_movie(spark):
    rows = _skewed_ratings()
    ratings = spark.createDataFrame(rows, RATINGS_SCHEMA)
    got = {(r.userId1, r.userId2): r.similarity
           for r in user_knn.user_similarity(ratings, more_than=1, block_rows=5).collect()}

    by_user = defaultdict(dict)
    for u, m, r, _ in rows:
        by_user[u][m] = r
    norm = {u: sum(r * r for r in ms.values()) for u, ms in by_user.items()}
    active = [u for u, ms in by_user.items() if len(ms) > 1]
    want = {}
    for u in active:
        for v in active:
            if u == v:
                continue
            num = sum(r * r for m, r in by_user[u].items() if by_user[v].get(m) == r)
            if num:
                want[(u, v)] = num / (norm[u] * norm[v])
    assert got.keys() == want.keys()
    for key, value in want.items():
        assert math.isclose(got[key], value, rel_tol=1e-12)


def test_item_similarity_with_a_user_who_rated_everything(spark):
    rnd = random.Random(3)
    rows = [(1, i, rnd.uniform(-2, 2)) for i in range(1, 41)]          # the hot user
    rows += [(u, i, rnd.uniform(-2, 2)) for u in range(2, 12) for i in rnd.sample(range(1, 41), 4)]
    resid = spark.createDataFrame(rows, "userID INT, itemID INT, residual DOUBLE")
    got = {(r.item1, r.item2): (r.support, r.similarity)
           for r in item_knn.item_similarity(resid, block_rows=6).collect()}

    by_item = defaultdict(dict)
    for u, i, d in rows:
        by_item[i][u] = d
    want = {}
    for i, j in combinations(sorted(by_item), 2):
        common = by_item[i].keys() & by_item[j].keys()
        n = len(common)
        sxy = sum(by_item[i][u] * by_item[j][u] for u in common)
        sxx = sum(by_item[i][u] ** 2 for u in common)
        syy = sum(by_item[j][u] ** 2 for u in common)
        if n >= 2 and sxx * syy != 0:
            want[(i, j)] = (n, round(sxy / math.sqrt(sxx * syy) * (n - 1) / (n - 1 + 100), 9))
    assert got.keys() == want.keys()
    for key, (n, sim) in want.items():
        assert got[key][0] == n
        assert math.isclose(got[key][1], sim, abs_tol=1e-9)


def test_item_pairs_are_summed_where_they_are_found(spark):
    resid = spark.createDataFrame([(u, i, float(u - i)) for u in range(1, 5) for i in range(1, 4)],
                                  "userID INT, itemID INT, residual DOUBLE")
    similarity = item_knn.item_similarity(resid)
    assert similarity.count() == 3
    # A shuffle by both items would carry a row for each pair, even those with one common rater.
    assert not re.search(r"hashpartitioning\(item\w*1#", similarity._jdf.queryExecution().executedPlan().toString())


def _in_place_removal(candidates, seen):
    """The legacy console's loop: remove from the list while iterating over it by index."""
    out = list(candidates)
    i = 0
    while i < len(out):
        if out[i] in seen:
            out.remove(out[i])
        i += 1
    return out


@pytest.mark.parametrize("seed", range(5))
def test_as_written_removal_matches_the_list_loop(spark, seed):
    rnd = random.Random(seed)
    cand_rows, matrix_rows, want = [], set(), {}
    for user in range(1, 41):
        cands = [rnd.randint(1, 6) for _ in range(rnd.randint(0, 9))]
        seen = {m for m in range(1, 7) if rnd.random() < 0.4}
        cand_rows += [(user, pos, m) for pos, m in enumerate(cands, start=1)]
        matrix_rows |= {(user, m, 3.0) for m in seen}
        got_list = _in_place_removal(cands, seen)
        if got_list:
            want[user] = got_list
    candidates = spark.createDataFrame(cand_rows, "users_ind INT, pos INT, movies_ind INT")
    matrix = spark.createDataFrame(sorted(matrix_rows), "users_ind INT, movies_ind INT, rating DOUBLE")
    got = defaultdict(list)
    for r in recommend.finish_lists(candidates, matrix, as_written=True).orderBy("users_ind", "pos").collect():
        got[r.users_ind].append(r.movies_ind)
    assert dict(got) == want


def test_strict_removal_drops_seen_and_repeats(spark):
    candidates = spark.createDataFrame([(1, 1, 5), (1, 2, 3), (1, 3, 5), (1, 4, 2), (1, 5, 3)],
                                       "users_ind INT, pos INT, movies_ind INT")
    matrix = spark.createDataFrame([(1, 2, 4.0)], "users_ind INT, movies_ind INT, rating DOUBLE")
    got = [tuple(r) for r in recommend.finish_lists(candidates, matrix).orderBy("pos").collect()]
    assert got == [(1, 1, 5), (1, 2, 3)]


def test_hot_movie_counts_in_every_user_norm(spark):
    ratings = spark.createDataFrame(_skewed_ratings(), RATINGS_SCHEMA)
    stats = {r.userId: (r.n, r.s) for r in user_knn.user_stats(ratings).collect()}
    assert all(n >= 2 and s >= 25.0 for n, s in stats.values())
    assert ratings.where(F.col("movieId") == 1).count() == len(stats)


def test_neighbours_of_requested_users_without_a_shuffle_of_pairs(spark):
    ratings = spark.createDataFrame(_skewed_ratings(), RATINGS_SCHEMA)
    users = spark.createDataFrame([(u,) for u in (1, 2, 3, 3, 999)], "userId LONG")
    sent = user_knn.neighbours_for_users(ratings, users, k=4, more_than=2)
    shuffled = user_knn.neighbours_for_users(ratings, users, k=4, more_than=2, block_rows=5, broadcast_ratings=0)
    got = sorted(tuple(r) for r in sent.collect())
    assert len(got) == 12 and got == sorted(tuple(r) for r in shuffled.collect())
    plan = sent._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(userId1#\d+L, userId2#\d+L", plan)


def test_seen_movies_are_found_where_a_users_candidates_are(spark):
    matrix = spark.range(300).selectExpr("cast(id % 20 as int) users_ind", "cast(id div 20 as int) movies_ind", "4.0 rating")
    neighbours = spark.range(60).selectExpr("cast(id div 4 as int) item", "cast(id % 4 + 1 as int) rank", "cast(id * 7 % 30 as int) neighbour")
    candidates = recommend.item_candidates(matrix, neighbours)
    rows = recommend.finish_lists(candidates, matrix)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "users_ind" in plan and not re.search(r"hashpartitioning\(users_ind#\d+, movies_ind", plan)
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [(user, pos, movie) for user in range(20) for pos, movie in enumerate((21, 28, 19, 26, 17), start=1)]


def test_candidates_are_listed_for_a_bounded_number_of_users_at_once(spark, monkeypatch):
    monkeypatch.setattr(recommend, "by_key", lambda df, key, rows: sizing.by_key(df, key, rows, per_partition=20))
    matrix = spark.range(300).selectExpr("cast(id as int) users_ind", "cast(id % 5 as int) movies_ind", "4.0 rating")
    neighbours = spark.range(5).selectExpr("cast(id as int) item", "1 rank", "cast(id + 5 as int) neighbour")
    candidates = recommend.item_candidates(matrix, neighbours)
    assert candidates.count() == 300
    assert candidates.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 60
