"""Spark jobs against reference SQL run by DuckDB over the same raw tables."""

import pytest

from reelgraph import jobs
from reelgraph.operators import catalogue, cleaning, console, feed, history, user_knn
from helpers import assert_same_rows, duck_rows

CASES = [
    ("dedupe_movies", jobs.run_dedupe_movies, cleaning.DEDUPE_MOVIES_SQL),
    ("dedupe_ratings", jobs.run_dedupe_ratings, cleaning.DEDUPE_RATINGS_SQL),
    ("quarantine_bad_ratings", jobs.run_quarantine_bad_ratings, cleaning.QUARANTINE_BAD_RATINGS_SQL),
    ("key_violations", jobs.run_key_violations, cleaning.KEY_VIOLATIONS_SQL),
    ("referential_violations", jobs.run_referential_violations, cleaning.REFERENTIAL_VIOLATIONS_SQL),
    ("tag_length_violations", jobs.run_tag_length_violations, cleaning.TAG_LENGTH_VIOLATIONS_SQL),
    ("release_years", jobs.run_release_years, catalogue.RELEASE_YEARS_SQL),
    ("clean_titles", jobs.run_clean_titles, catalogue.CLEAN_TITLES_SQL),
    ("movies_year", jobs.run_movies_year, catalogue.MOVIES_YEAR_SQL),
    ("movies_genres", jobs.run_movies_genres, catalogue.MOVIES_GENRES_SQL),
    ("user_rating_counts", jobs.run_user_rating_counts, user_knn.USER_RATING_COUNTS_SQL),
    ("user_squared_norms", jobs.run_user_squared_norms, user_knn.USER_SQUARED_NORMS_SQL),
    ("user_similarity", jobs.run_user_similarity, user_knn.USER_SIMILARITY_SQL),
    ("users_relation", jobs.run_users_relation, user_knn.USERS_RELATION_SQL),
    ("quarantine_bad_events", jobs.run_quarantine_bad_events, feed.QUARANTINE_BAD_EVENTS_SQL),
    ("upsert_rating_events", jobs.run_upsert_rating_events, feed.UPSERT_RATING_EVENTS_SQL),
    ("parse_console_inputs", jobs.run_parse_console_inputs, console.PARSE_CONSOLE_INPUTS_SQL),
    ("rating_as_of", jobs.run_rating_as_of, history.RATING_AS_OF_SQL),
    ("next_movie_transitions", jobs.run_next_movie_transitions, history.NEXT_MOVIE_TRANSITIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, job, sql):
    data_dir = f"{data_root}/{folder}"
    got = [tuple(r) for r in job(spark, data_dir).collect()]
    assert_same_rows(got, duck_rows(data_dir, sql))


@pytest.mark.parametrize("name,job,sql", [
    ("user_similarity", jobs.run_user_similarity, user_knn.USER_SIMILARITY_SQL),
    ("users_relation", jobs.run_users_relation, user_knn.USERS_RELATION_SQL),
])
def test_user_graph_with_low_threshold(spark, data_root, name, job, sql):
    """The default threshold leaves no active user in small data; 50 exercises the pair join."""
    data_dir = f"{data_root}/sf0.01"
    got = [tuple(r) for r in job(spark, data_dir, more_than=50).collect()]
    want = duck_rows(data_dir, sql.replace("norms.n > 4000", "norms.n > 50"))
    assert len(want) > 0
    assert_same_rows(got, want)
