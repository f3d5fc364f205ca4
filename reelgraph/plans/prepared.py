"""The prepared tables most jobs start from, built lazily from one data folder.

:class:`Prepared` derives the clean catalogue and ratings, the two id
dictionaries, the rating matrix and the title dictionary on first use and
keeps them for the rest of the run.  Dense ids are checkpointed when built, so
every consumer sees the same numbering and downstream plans start from a
materialised table instead of re-running the range partitioning.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.operators import catalogue, cleaning, dense_ids
from reelgraph.sources.tables import Inputs, TableStore


def users_movies(ratings: DataFrame, users_index: DataFrame, movies_index: DataFrame) -> DataFrame:
    """(users_ind, movies_ind, rating): ratings re-keyed on dense ids; uncatalogued movies drop out."""
    return (ratings.select("userId", "movieId", "rating")
            .join(users_index.select("userId", F.col("ind").alias("users_ind")), "userId")
            .join(movies_index.select("movieId", F.col("ind").alias("movies_ind")), "movieId")
            .select("users_ind", "movies_ind", "rating"))


class Prepared:
    """Lazily derived tables over the raw inputs of one folder (or given DataFrames)."""

    def __init__(self, spark: SparkSession, data_dir: str | None = None, *,
                 movies: DataFrame | None = None, ratings: DataFrame | None = None,
                 tags: DataFrame | None = None):
        self.spark = spark
        self.inputs = Inputs(spark, data_dir) if data_dir else None
        self._raw_movies = movies
        self._raw_ratings = ratings
        self._raw_tags = tags

    @property
    def raw_movies(self) -> DataFrame:
        return self._raw_movies if self._raw_movies is not None else self.inputs.movies

    @property
    def raw_ratings(self) -> DataFrame:
        return self._raw_ratings if self._raw_ratings is not None else self.inputs.ratings

    @property
    def raw_tags(self) -> DataFrame:
        return self._raw_tags if self._raw_tags is not None else self.inputs.tags

    @cached_property
    def movies(self) -> DataFrame:
        return cleaning.dedupe_movies(self.raw_movies)

    @cached_property
    def ratings(self) -> DataFrame:
        return cleaning.dedupe_ratings(self.raw_ratings)

    @cached_property
    def stored_ratings(self) -> DataFrame:
        """The clean ratings, written once; jobs that read them several times start here."""
        return TableStore(self.spark).write("ratings_clean", self.ratings)

    @cached_property
    def movies_year(self) -> DataFrame:
        return catalogue.movies_year(self.movies)

    @cached_property
    def movies_index(self) -> DataFrame:
        return dense_ids.movies_index(self.movies)

    @cached_property
    def users_index(self) -> DataFrame:
        return dense_ids.users_index(self.stored_ratings)

    @cached_property
    def users_movies(self) -> DataFrame:
        """The rating matrix, written once."""
        return TableStore(self.spark).write(
            "users_movies", users_movies(self.stored_ratings, self.users_index, self.movies_index))

    @cached_property
    def titles(self) -> DataFrame:
        return catalogue.title_dictionary(self.movies_index, self.movies_year)
