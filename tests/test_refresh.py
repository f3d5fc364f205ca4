"""Tables rebuilt after the change feed, from a small export and feed made up for the test."""

import datetime as dt

import pytest

from reelgraph import jobs
from reelgraph.operators import item_knn
from reelgraph.sources.tables import MOVIES_SCHEMA, RATING_EVENTS_SCHEMA, RATINGS_SCHEMA

NOW = dt.datetime(2026, 7, 1)
# After the feed: user 7 rated movies 10 to 12, user 8 movies 10 and 11, and the new user 5 movies 10 and 12.
MATRIX = [(1, 1, 4.0), (1, 2, 2.0), (1, 3, 5.0), (2, 1, 4.0), (2, 2, 2.0), (3, 1, 1.0), (3, 3, 5.0)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("refresh"))
    ratings = [(7, 10, 4.0, 1), (7, 11, 3.0, 1), (8, 10, 4.0, 1), (8, 11, 2.0, 1), (8, 12, 1.0, 1)]
    events = [(1, 7, 11, 2.0, "update", NOW, NOW), (2, 7, 12, 5.0, "rate", NOW, NOW), (3, 8, 12, None, "remove", NOW, NOW),
              (4, 5, 10, 1.0, "rate", NOW, NOW), (5, 5, 12, 5.0, "rate", NOW, NOW)]
    spark.createDataFrame([(10, "A", None), (11, "B", None), (12, "C", None)], MOVIES_SCHEMA).write.parquet(f"{path}/movies.parquet")
    spark.createDataFrame(ratings, RATINGS_SCHEMA).write.parquet(f"{path}/ratings.parquet")
    spark.createDataFrame(events, RATING_EVENTS_SCHEMA).write.parquet(f"{path}/rating_events.parquet")
    return path


def test_matrix(spark, folder):
    assert sorted(map(tuple, jobs.run_refresh_users_movies(spark, folder).collect())) == MATRIX


def test_user_graph(spark, folder):
    got = {(r.userId1, r.userId2): r.similarity for r in jobs.run_refresh_users_relation(spark, folder, more_than=1).collect()}
    seven, eight, five = 16 + 4 + 25, 16 + 4, 1 + 25
    want = {(7, 8): 20 / (seven * eight), (7, 5): 25 / (seven * five)}
    assert got == pytest.approx(want | {(b, a): s for (a, b), s in want.items()})


def test_item_neighbours(spark, folder):
    matrix = spark.createDataFrame(MATRIX, "userID int, itemID int, rating double")
    want = item_knn.fit_item_model(matrix).neighbours.collect()
    got = jobs.run_refresh_item_neighbours(spark, folder).collect()
    assert len(got) == 6 and sorted(map(tuple, got)) == sorted(map(tuple, want))
