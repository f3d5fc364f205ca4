"""Predicted ratings against a plain computation, and the jobs that use them, on the smallest tables."""

import random
from collections import Counter, defaultdict

import pytest

from reelgraph import jobs
from reelgraph.operators import item_knn, recommend


def test_predictions_match_plain_computation(spark):
    rng = random.Random(5)
    rows = [(u, i, rng.randint(1, 10) / 2) for u in range(1, 41) for i in range(1, 16) if rng.random() < 0.6]
    matrix = spark.createDataFrame(rows, "users_ind int, movies_ind int, rating double")
    model = item_knn.fit_item_model(item_knn.training_slice(matrix, None))
    pairs = [(u, i) for u in (1, 2, 3, 40, 77, None) for i in (1, 5, 15, 99, None)]
    got = recommend.predict_ratings(spark.createDataFrame(pairs, "users_ind int, movies_ind int"), matrix, model, evidence=3)

    bu = {r.userID: r.bu for r in model.user_bias.collect()}
    bi = {r.itemID: r.bi for r in model.item_bias.collect()}
    near = defaultdict(dict)
    for r in model.similarity.collect():
        near[r.item1][r.item2] = near[r.item2][r.item1] = r.similarity
    assert got.count() == len(pairs)
    for r in got.collect():
        base = model.mu + bu.get(r.users_ind, 0) + bi.get(r.movies_ind, 0)
        used = sorted((-near[r.movies_ind].get(j, 0), j, x - model.mu - bu[u] - bi[j]) for u, j, x in rows
                      if u == r.users_ind and near[r.movies_ind].get(j, 0) > 0)[:3]
        shift = sum(s * x for s, _, x in used) / sum(s for s, _, _ in used) if used else 0
        assert r.baseline == pytest.approx(min(max(base, 1), 5), abs=2e-6)
        assert r.predicted == pytest.approx(min(max(base + shift, 1), 5), abs=2e-6)


def test_comparison_and_evaluation(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = jobs.run_compare_recommenders(spark, folder, more_than=50).collect()
    n, hits = Counter(), Counter()
    for r in rows:
        assert 0 <= r.hits <= r.n
        n[r.recommender, r.pos] = r.n
        hits[r.recommender] += r.hits
    places = [pos for name, pos in n if name == "items"]
    assert places and all(n["items", pos] == n["items_scored", pos] for pos in places) and hits["items"] == hits["items_scored"]
    errors = {r.predictor: r for r in jobs.run_evaluate_item_model(spark, folder).collect()}
    assert set(errors) == {"neighbours", "baseline"} and errors["neighbours"].n == errors["baseline"].n > 0


def test_stored_model_serves_current_ratings(spark, data_root):
    folder = f"{data_root}/sf0.001"
    neighbours = spark.createDataFrame([(i, r, i % 50 + r + 1, 0.5) for i in range(1, 201) for r in (1, 2)],
                                       "item int, rank int, neighbour int, similarity double")
    got = defaultdict(list)
    for r in jobs.run_recommend_from_stored_model(spark, folder, neighbours).orderBy("userId", "pos").collect():
        got[r.userId].append(r.movies_ind)
    ind = {r.movieId: r.ind for r in jobs.run_movies_index(spark, folder).collect()}
    rated = defaultdict(dict)
    for r in jobs.run_upsert_rating_events(spark, folder).collect():
        if r.movieId in ind:
            rated[r.userId][ind[r.movieId]] = r.rating
    want = {}
    for user, own in rated.items():
        seeds = sorted(own, key=lambda i: (-own[i], i))[:3]
        found = [i % 50 + r + 1 for i in seeds if i <= 200 for r in (1, 2)]
        if kept := [i for i in dict.fromkeys(found) if i not in own]:
            want[user] = kept
    assert got == want
