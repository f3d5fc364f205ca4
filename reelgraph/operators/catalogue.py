"""Catalogue and time-stamp preparation: years, titles, genres, event times.

These are narrow (row-local) transforms apart from the per-movie key cleaning
they read, so they pipeline into one code-generated stage with the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.functions.columns import clean_title, epoch_seconds_to_ntz, release_year
from reelgraph.operators.cleaning import DEDUPE_MOVIES_SQL

GENRE_MAX_CHARS = 100


def release_years(movies: DataFrame) -> DataFrame:
    """(movieId, pub_date): the year in the title, 19xx groups first."""
    return movies.select("movieId", release_year("title").alias("pub_date"))


def clean_titles(movies: DataFrame) -> DataFrame:
    """(movieId, title) with the last parenthesised part of the title removed."""
    return movies.select("movieId", clean_title("title").alias("title"))


def movies_year(movies: DataFrame) -> DataFrame:
    """(movieId, title, pub_date): cleaned title, and the year taken from the original title."""
    return movies.select("movieId", clean_title("title").alias("title"),
                         release_year("title").alias("pub_date"))


def movies_genres(movies: DataFrame, max_chars: int = GENRE_MAX_CHARS) -> DataFrame:
    """One row per pipe-separated genre token; empty and repeated tokens stay, null genres give none."""
    token = F.explode(F.split(F.col("genres"), r"\|", -1)).alias("token")
    return (movies.select("movieId", token)
            .select("movieId", F.substring("token", 1, max_chars).alias("genres")))


def with_event_time(df: DataFrame, seconds_col: str = "timestamp", out_col: str = "times") -> DataFrame:
    """Add (or replace) ``times``: the zone-free date-time of the epoch-second column."""
    return df.withColumn(out_col, epoch_seconds_to_ntz(seconds_col))


def genre_ratings_by_year(genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """(genres, year, n, mean_rating) from (movieId, genres) tokens and timed ratings.

    A rating counts once for each distinct token of its movie; ratings without a
    time form a year of their own.  Ratings are summed up by movie first, so a
    very popular movie adds one row a year to the join.
    """
    by_movie = (ratings.groupBy("movieId", F.year("times").alias("year"))
                .agg(F.count(F.lit(1)).alias("n"), F.count("rating").alias("rated"), F.sum("rating").alias("total")))
    return (by_movie.join(genres.select("movieId", "genres").distinct(), "movieId")
            .groupBy("genres", "year")
            .agg(F.sum("n").alias("n"), F.try_divide(F.sum("total"), F.sum("rated")).alias("mean_rating")))


def title_dictionary(movies_index: DataFrame, movies_year_df: DataFrame) -> DataFrame:
    """(movies_ind, title): dense movie id to cleaned title, one row per indexed movie."""
    return (movies_index.join(movies_year_df.select("movieId", "title"), "movieId", "left")
            .select(F.col("ind").alias("movies_ind"), "title"))


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.

_WITH_CLEAN_MOVIES = "WITH movies_clean AS (" + DEDUPE_MOVIES_SQL + ")\n"

RELEASE_YEARS_SQL = _WITH_CLEAN_MOVIES + r"""
SELECT movieId, CAST(coalesce(nullif(regexp_extract(title, '\((19[0-9]{2})\)', 1), ''),
                              nullif(regexp_extract(title, '\((20[0-9]{2})\)', 1), '')) AS INT) AS pub_date
FROM movies_clean
"""

CLEAN_TITLES_SQL = _WITH_CLEAN_MOVIES + r"""
SELECT movieId, regexp_replace(nullif(title, ''), '\([^(]*$', '') AS title FROM movies_clean
"""

MOVIES_YEAR_SQL = _WITH_CLEAN_MOVIES + r"""
SELECT movieId, regexp_replace(nullif(title, ''), '\([^(]*$', '') AS title,
       CAST(coalesce(nullif(regexp_extract(title, '\((19[0-9]{2})\)', 1), ''),
                     nullif(regexp_extract(title, '\((20[0-9]{2})\)', 1), '')) AS INT) AS pub_date
FROM movies_clean
"""

MOVIES_GENRES_SQL = _WITH_CLEAN_MOVIES + """
SELECT movieId, substring(g, 1, 100) AS genres
FROM (SELECT movieId, unnest(string_split(genres, '|')) AS g FROM movies_clean WHERE genres IS NOT NULL)
"""
