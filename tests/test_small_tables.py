"""Hand-checked results on a small invented catalogue and rating table.

The rows below are made up for the test.  Raw ids are chosen so that dense ids
sort the same way, which keeps the expected lists readable.
"""

import datetime as dt

import pytest
from pyspark.sql import Row

from reelgraph.operators import catalogue, dense_ids, item_knn, recommend, user_knn
from reelgraph.plans.prepared import Prepared
from reelgraph.sources.tables import MOVIES_SCHEMA, RATINGS_SCHEMA, TAGS_SCHEMA

MOVIES = [
    (1, "Alpha (1995)", "Action|Comedy"),
    (2, "Beta, The (Le Beta) (2003)", "Drama"),
    (5, "Gamma", "Action||Drama"),
    (7, "Delta (Uncut)", "Action|"),
    (10, "Echo (2005) (1999)", "Drama|Drama"),
    (11, "Foxtrot (1895)", None),
    (20, "Golf (2007-2013)", "(no genres listed)"),
    (21, "(500) Hotels (2009) ", ""),
    (30, "India (1984) (1956)", "Action|Comedy|Drama"),
]

# userId -> {movieId: rating}; movie 99 is not in the catalogue.
RATED = {
    3: {1: 5, 2: 4, 5: 3, 7: 1},
    4: {1: 5, 2: 4, 5: 2, 10: 4.5, 11: 1},
    8: {1: 5, 2: 2, 5: 3, 7: 1, 11: 5, 20: 4},
    9: {1: 1, 2: 4, 7: 5, 10: 4.5, 20: 2},
    15: {5: 3, 10: 2, 11: 5, 20: 4, 99: 2},
    16: {1: 5, 2: 4, 21: 0.5},
}


@pytest.fixture(scope="module")
def small(spark):
    movies = spark.createDataFrame(MOVIES, MOVIES_SCHEMA)
    ratings = spark.createDataFrame(
        [(u, m, float(r), 1_000_000 + u) for u, ms in RATED.items() for m, r in ms.items()], RATINGS_SCHEMA)
    tags = spark.createDataFrame([(3, 1, "funny", 0)], TAGS_SCHEMA)
    return Prepared(spark, movies=movies, ratings=ratings, tags=tags)


def test_titles_years_and_genres(small):
    rows = {r.movieId: (r.title, r.pub_date) for r in catalogue.movies_year(small.movies).collect()}
    assert rows == {
        1: ("Alpha ", 1995), 2: ("Beta, The (Le Beta) ", 2003), 5: ("Gamma", None), 7: ("Delta ", None),
        10: ("Echo (2005) ", 1999), 11: ("Foxtrot ", None), 20: ("Golf ", None), 21: ("(500) Hotels ", 2009),
        30: ("India (1984) ", 1984),
    }
    genres = catalogue.movies_genres(small.movies).collect()
    assert len(genres) == 15
    assert sorted(r.genres for r in genres if r.movieId == 5) == ["", "Action", "Drama"]
    assert [r.genres for r in genres if r.movieId == 21] == [""]


def test_odd_titles(spark):
    long_genre = "x" * 101
    df = spark.createDataFrame([(1, "(1995)", long_genre), (2, "", None), (3, None, "a")], MOVIES_SCHEMA)
    rows = {r.movieId: (r.title, r.pub_date) for r in catalogue.movies_year(df).collect()}
    assert rows == {1: ("", 1995), 2: (None, None), 3: (None, None)}
    assert catalogue.movies_genres(df).where("movieId = 1").first().genres == "x" * 100


def test_event_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(0,), (-1,), (1710037800,), (2147483647,), (None,)], "timestamp INT")
        got = [r.times for r in catalogue.with_event_time(df).orderBy("timestamp").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [None, dt.datetime(1969, 12, 31, 23, 59, 59), dt.datetime(1970, 1, 1),
                   dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2038, 1, 19, 3, 14, 7)]


def test_dense_ids_and_matrix(small):
    assert [tuple(r) for r in small.movies_index.orderBy("movieId").collect()] == \
        [(m, i + 1) for i, (m, _, _) in enumerate(MOVIES)]
    assert [tuple(r) for r in small.users_index.orderBy("userId").collect()] == \
        [(3, 1), (4, 2), (8, 3), (9, 4), (15, 5), (16, 6)]
    assert small.users_movies.count() == 27


@pytest.mark.parametrize("parts", [1, 3, 7, 16])
def test_dense_ids_are_gap_free_under_any_partitioning(spark, parts):
    keys = spark.range(0, 5000, 7).selectExpr("id * 13 % 100003 AS k").repartition(5)
    got = dense_ids.dense_ids(keys, "k", num_partitions=parts).orderBy("k").collect()
    assert [r.ind for r in got] == list(range(1, len(got) + 1))
    assert [r.k for r in got] == sorted(r.k for r in got)


def test_user_stats_count_uncatalogued_movies(small):
    norms = {r.userId: r.s for r in user_knn.user_squared_norms(small.ratings).collect()}
    counts = {r.userId: r.s for r in user_knn.user_rating_counts(small.ratings).collect()}
    assert norms == {3: 51, 4: 66.25, 8: 80, 9: 66.25, 15: 58, 16: 41.25}
    assert counts == {3: 4, 4: 5, 8: 6, 9: 5, 15: 5, 16: 3}


def test_user_similarity_threshold_and_values(small):
    sim = {(r.userId1, r.userId2): r.similarity
           for r in user_knn.user_similarity(small.ratings, more_than=3).collect()}
    assert len(sim) == 14
    assert all(16 not in pair for pair in sim)
    assert sim[(3, 4)] == pytest.approx(41 / (51 * 66.25))
    assert sim[(8, 15)] == pytest.approx(50 / (80 * 58))
    assert all(sim[(a, b)] == sim[(b, a)] for a, b in sim)


def test_item_model_matches_hand_computation(small):
    train = item_knn.training_slice(small.users_movies)
    mu, bu, bi = item_knn.fit_biases(train)
    assert mu == pytest.approx(89.5 / 27)
    users = {r.userID: r.bu for r in bu.collect()}
    items = {r.itemID: r.bi for r in bi.collect()}
    assert users[1] == pytest.approx(-0.014497, abs=1e-6)
    assert users[5] == pytest.approx(0.038861, abs=1e-6)
    assert items[1] == pytest.approx(0.300891, abs=1e-6)
    assert items[8] == pytest.approx(-0.252896, abs=1e-6)
    sim = item_knn.item_similarity(item_knn.residuals(train, mu, bu, bi))
    pairs = {(r.item1, r.item2): (r.support, r.similarity) for r in sim.collect()}
    assert len(pairs) == 19
    assert pairs[(1, 2)][0] == 5 and pairs[(1, 2)][1] == pytest.approx(-0.005143, abs=1e-6)
    assert pairs[(3, 6)][0] == 3 and pairs[(3, 6)][1] == pytest.approx(0.011071, abs=1e-6)


def test_item_neighbours_pad_with_unrelated_items(small):
    model = item_knn.fit_item_model(item_knn.training_slice(small.users_movies))
    lists = {}
    for r in model.neighbours.orderBy("item", "rank").collect():
        lists.setdefault(r.item, []).append(r.neighbour)
    # Dense ids 1..8 stand for movies 1, 2, 5, 7, 10, 11, 20, 21.
    assert lists[1] == [7, 8, 6, 5, 2]
    assert lists[2] == [5, 4, 8, 1, 3]
    assert lists[8] == [1, 2, 3, 4, 5]
    assert all(i not in ns and len(set(ns)) == 5 for i, ns in lists.items())


def _lists(df):
    out = {}
    for r in df.orderBy("userId", "pos").collect():
        out.setdefault(r.userId, []).append(r.movies_ind)
    return out


def test_recommend_by_users_both_modes(small):
    rel = user_knn.users_relation(small.ratings, more_than=3)
    default = recommend.recommend_by_users(small.users_movies, small.users_index, small.titles, rel)
    written = recommend.recommend_by_users(small.users_movies, small.users_index, small.titles, rel,
                                           as_written=True)
    # Dense ids: movie 10 -> 5, 11 -> 6, 20 -> 7, 1 -> 1, 2 -> 2.
    assert _lists(default)[3] == [5, 6, 7]
    assert _lists(written)[3] == [6, 7, 5, 5, 7, 1, 6, 7, 2]
    assert 16 not in _lists(default) and 16 not in _lists(written)


def test_recommend_by_items_both_modes(small):
    model = item_knn.fit_item_model(item_knn.training_slice(small.users_movies))
    default = _lists(recommend.recommend_by_items(small.users_movies, small.users_index, small.titles,
                                                  model.neighbours))
    written = _lists(recommend.recommend_by_items(small.users_movies, small.users_index, small.titles,
                                                  model.neighbours, as_written=True))
    assert default[3] == [7, 8, 6, 5]
    assert written[3] == [7, 8, 6, 5, 5, 8, 3, 6, 8, 5]
    assert default[16] == [7, 6, 5, 4, 3]
    assert written[16] == [7, 6, 5, 5, 4, 3, 1, 2, 3, 4, 5]
    assert 777 not in default


def test_titles_attach_and_unknown_ids_drop(spark, small):
    rows = spark.createDataFrame([Row(movies_ind=1, x=1), Row(movies_ind=99, x=2)])
    got = recommend.resolve_titles(rows, small.titles).collect()
    assert [(r.movies_ind, r.title) for r in got] == [(1, "Alpha ")]
