"""Cleaning jobs and lookups on rows written out by hand, with the expected rows beside them."""

import pytest

from reelgraph.operators import cleaning, item_knn, recommend, user_knn
from reelgraph.sources.tables import MOVIES_SCHEMA, RATINGS_SCHEMA, TAGS_SCHEMA

MOVIES = [(1, "Alpha (1999)", "Drama"), (1, "Alpha (1999)", "Drama"), (2, None, "War"), (2, "Beta", None), (2, "Beta", "War"), (3, "", None)]
RATINGS = [(1, 1, 3.0, 10), (1, 1, 3.0, 10), (1, 1, 5.0, 9),        # a copy, and an older value
           (1, 2, 2.0, None), (1, 2, 1.0, -1),                      # no time is the oldest
           (2, 1, 4.0, 7), (2, 1, 4.5, 7),                          # same time: the higher rating stays
           (2, None, 3.0, 1), (2, None, None, 1), (3, 9, None, 5)]


@pytest.fixture(scope="module")
def tables(spark):
    return spark.createDataFrame(MOVIES, MOVIES_SCHEMA), spark.createDataFrame(RATINGS, RATINGS_SCHEMA)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_one_row_per_key(tables):
    movies, ratings = tables
    assert rows(cleaning.dedupe_movies(movies)) == [(1, "Alpha (1999)", "Drama"), (2, "Beta", "War"), (3, "", None)]
    assert rows(cleaning.dedupe_ratings(ratings)) == [(1, 1, 3.0, 10), (1, 2, 1.0, -1), (2, 1, 4.5, 7)]


def test_every_other_rating_is_listed_with_its_reason(tables):
    assert rows(cleaning.quarantine_bad_ratings(tables[1])) == sorted([
        (1, 1, 3.0, 10, "superseded"), (1, 1, 5.0, 9, "superseded"), (1, 2, 2.0, None, "superseded"), (2, 1, 4.0, 7, "superseded"),
        (2, None, 3.0, 1, "null_movie"), (2, None, None, 1, "null_movie"), (3, 9, None, 5, "null_rating")], key=str)


def test_key_and_reference_violations(spark, tables):
    assert rows(cleaning.key_violations(*tables)) == sorted([
        ("movies", 1, None, "duplicate", 2), ("movies", 2, None, "duplicate", 3), ("ratings", 1, 1, "duplicate", 3),
        ("ratings", 1, 2, "duplicate", 2), ("ratings", 2, 1, "duplicate", 2), ("ratings", None, None, "null", 2)], key=str)
    tags = spark.createDataFrame([(1, 8, "a", 1), (2, 8, "b", 1), (1, 3, "c", 1)], TAGS_SCHEMA)
    assert rows(cleaning.referential_violations(tables[0], {"ratings": tables[1], "tags": tags})) == [("ratings", 9, 1), ("tags", 8, 2)]


def test_long_tags_are_measured_in_characters(spark):
    tags = [(1, 1, "é" * 100, 1), (1, 2, "é" * 101, None), (1, 3, None, 1)]
    assert rows(cleaning.tag_length_violations(spark.createDataFrame(tags, TAGS_SCHEMA))) == [(1, 2, "é" * 101, None, 101)]


def test_training_slice_and_seen_candidates(spark):
    matrix = spark.createDataFrame([(1, 5, 3.0), (2, 5, 1.0), (3, 6, 2.0)], "users_ind int, movies_ind int, rating double")
    assert rows(item_knn.training_slice(matrix, below=3)) == [(1, 5, 3.0), (2, 5, 1.0)]
    assert item_knn.training_slice(matrix, None).count() == 3
    listed = spark.createDataFrame([(1, 1, 6), (1, 2, 5), (2, 1, 5), (2, 2, 5), (3, 1, 5)], "users_ind int, pos int, movies_ind int")
    seen = recommend.seen_candidates(listed, matrix).select("users_ind", "pos", "movies_ind")
    assert rows(seen) == [(1, 2, 5), (2, 1, 5), (2, 2, 5)]


@pytest.mark.parametrize("block_rows", [1, 4096])
def test_neighbours_of_requested_users(spark, block_rows):
    """User 4 isn't active, so it has neighbours but is none; user 9 has no ratings."""
    ratings = spark.createDataFrame([(1, 1, 2.0, 0), (1, 2, 1.0, 0), (2, 1, 2.0, 0), (2, 2, 3.0, 0), (3, 1, 4.0, 0), (3, 2, 1.0, 0),
                                     (4, 1, 2.0, 0)], RATINGS_SCHEMA)
    users = spark.createDataFrame([(4,), (1,), (1,), (9,)], "userId long")
    got = user_knn.neighbours_for_users(ratings, users, k=2, more_than=1, block_rows=block_rows)
    # Squared ratings in common over the product of both squared norms: 5, 13, 17 and 4.
    assert {(r.userId1, r.userId2): r.similarity for r in got.collect()} == pytest.approx(
        {(1, 2): 4 / (5 * 13), (1, 3): 1 / (5 * 17), (4, 1): 4 / (4 * 5), (4, 2): 4 / (4 * 13)})


def shuffles(df):
    plan = df._jdf.queryExecution().executedPlan().toString()  # after a run, the final plan and the initial one
    return plan.split("Initial Plan")[-1].count("Exchange hashpartitioning")


def test_active_users_take_one_shuffle_of_the_ratings(spark):
    ratings = spark.createDataFrame([(1, 1, 3.0, 10), (1, 1, 3.0, 10), (1, 2, 4.0, 5), (2, 1, 5.0, 7)], RATINGS_SCHEMA)
    active = user_knn.active_users(cleaning.dedupe_ratings(ratings), more_than=1)
    assert [r.userId for r in active.collect()] == [1]
    assert shuffles(active) == 1


def test_rating_counts_take_one_shuffle_of_the_ratings(spark):
    ratings = spark.createDataFrame([(1, 1, 3.0, 10), (1, 1, 2.0, 10), (1, 2, None, 5), (2, 1, 5.0, 7)], RATINGS_SCHEMA)
    counts = user_knn.user_rating_counts(cleaning.dedupe_ratings(ratings))
    assert sorted(tuple(r) for r in counts.collect()) == [(1, 1), (2, 1)]
    assert shuffles(counts) == 1
