"""The whole preparation run: raw catalogue, ratings and tags to every derived table.

Tables are written in dependency order through a :class:`TableStore`, and each
later step reads its inputs back from the tables already committed in the same
run -- that both cuts the lineage (a lost executor replays from the written
table, not from the raw files) and makes the run resumable: started again with
the same run id, it keeps every table the stopped run had committed, rewrites
the others into fresh version folders, and ignores whatever a stopped write
left behind (uncommitted folders are never read).  A run with a new id
replaces every table with a new committed version; nothing is appended.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelgraph.operators import catalogue, cleaning, dense_ids, user_knn
from reelgraph.plans.prepared import users_movies
from reelgraph.sources.tables import TableStore

PREPARED_TABLES = (
    "ratings_with_times",
    "tags_with_times",
    "movies_year",
    "movies_genres",
    "movies_index",
    "users_index",
    "users_movies",
    "user_squared_norms",
    "user_rating_counts",
    "users_relation",
)


def preparation_steps(movies: DataFrame, ratings: DataFrame, tags: DataFrame, store: TableStore,
                      k: int = user_knn.DEFAULT_K,
                      more_than: int = user_knn.DEFAULT_MORE_THAN) -> dict[str, Callable[[], DataFrame]]:
    """How to build each table; later steps read earlier ones from ``store``."""
    clean_movies = cleaning.dedupe_movies(movies)

    def clean_ratings() -> DataFrame:
        return store.read("ratings_with_times").select("userId", "movieId", "rating", "timestamp")

    return {
        "ratings_with_times": lambda: catalogue.with_event_time(cleaning.dedupe_ratings(ratings)),
        "tags_with_times": lambda: catalogue.with_event_time(tags),
        "movies_year": lambda: catalogue.movies_year(clean_movies),
        "movies_genres": lambda: catalogue.movies_genres(clean_movies),
        "movies_index": lambda: dense_ids.movies_index(clean_movies),
        "users_index": lambda: dense_ids.users_index(clean_ratings()),
        "users_movies": lambda: users_movies(clean_ratings(), store.read("users_index"), store.read("movies_index")),
        "user_squared_norms": lambda: user_knn.user_squared_norms(clean_ratings()),
        "user_rating_counts": lambda: user_knn.user_rating_counts(clean_ratings()),
        "users_relation": lambda: user_knn.users_relation(clean_ratings(), k, more_than),
    }


def prepare_all(spark: SparkSession, movies: DataFrame, ratings: DataFrame, tags: DataFrame,
                store: TableStore, k: int = user_knn.DEFAULT_K, more_than: int = user_knn.DEFAULT_MORE_THAN,
                resume: bool = False, only: tuple[str, ...] | None = None) -> DataFrame:
    """Write the prepared tables and return ``(table_name, row_count)`` per table.

    ``resume`` keeps tables that this run id already committed.  ``only`` limits
    the run to the named tables (they must come first in dependency order).
    """
    steps = preparation_steps(movies, ratings, tags, store, k, more_than)
    counts = []
    for name in PREPARED_TABLES:
        if only is not None and name not in only:
            continue
        if resume and store.committed_in_run(name):
            written = store.read(name)
        else:
            written = store.write(name, steps[name]())
        counts.append((name, written.count()))
    return spark.createDataFrame(counts, "table_name STRING, row_count BIGINT")


def row_counts(store: TableStore, names: tuple[str, ...] = PREPARED_TABLES) -> DataFrame:
    """``(table_name, row_count)`` of the current committed version of each table."""
    rows = [(n, store.read(n).count()) for n in names]
    return store.spark.createDataFrame(rows, "table_name STRING, row_count BIGINT").orderBy(F.col("table_name"))
