"""Key cleaning, quarantines and integrity reports.

The raw tables carry repeated keys, nulls and orphan ids.  These jobs make the
primary keys hold (one row per key, chosen by a fixed rule so every run keeps the
same row) and report everything that was set aside, so that kept rows plus
quarantined rows always add back up to the input.

Every job here is a grouped aggregate or a key join.  None gathers a movie's rows
in one task, however large its share of all ratings: reports collapse them before
the shuffle, and ratings are cleaned user by user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.plans.sizing import by_key


def dedupe_movies(movies: DataFrame) -> DataFrame:
    """One row per movieId: exact copies count once; otherwise the greatest title, then genres.

    Strings compare by code point (Spark compares UTF-8 bytes, which orders the
    same way); a null title or genres is lower than any string.
    """
    best = F.max(F.struct(
        F.col("title").isNotNull().alias("t_set"), F.col("title"),
        F.col("genres").isNotNull().alias("g_set"), F.col("genres"),
    )).alias("best")
    return (movies.where(F.col("movieId").isNotNull())
            .groupBy("movieId").agg(best)
            .select("movieId", "best.title", "best.genres"))


def _best_rating_row() -> F.Column:
    # Greatest timestamp first (a null timestamp is lowest), then greatest rating.
    return F.max(F.struct(
        F.col("timestamp").isNotNull().alias("ts_set"),
        F.col("timestamp"),
        F.col("rating"),
    ))


def dedupe_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (userId, movieId) with a rating: the latest, then the highest.

    Rows with a null movieId or a null rating are left out (see
    :func:`quarantine_bad_ratings`).  Values are never changed.

    Hardly any pair repeats, so folding rows before the shuffle would only sort them twice.  They are dealt by user, to
    more partitions as the table grows, and what is then grouped by user needs no further shuffle.
    """
    rows = ratings.where(F.col("userId").isNotNull() & F.col("movieId").isNotNull() & F.col("rating").isNotNull())
    return (by_key(rows, "userId", ratings.count())
            .groupBy("userId", "movieId").agg(_best_rating_row().alias("best"))
            .select("userId", "movieId", "best.rating", "best.timestamp"))


def quarantine_bad_ratings(ratings: DataFrame, kept: DataFrame | None = None) -> DataFrame:
    """Every ratings row that :func:`dedupe_ratings` does not keep, with its reason.

    Reasons: ``null_movie``, ``null_rating``, ``superseded``.  Identical copies are
    grouped and counted first, so the join below sees one row per distinct value
    and a row repeated a million times costs one row, not a million.
    """
    if kept is None:
        kept = dedupe_ratings(ratings)
    cols = ["userId", "movieId", "rating", "timestamp"]
    nulls = (ratings
             .where(F.col("movieId").isNull() | F.col("rating").isNull())
             .withColumn("reason", F.when(F.col("movieId").isNull(), "null_movie").otherwise("null_rating"))
             .select(*cols, "reason"))
    copies = (ratings
              .where(F.col("movieId").isNotNull() & F.col("rating").isNotNull())
              .groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")))
    k = kept.select("userId", "movieId",
                    F.col("rating").alias("k_rating"), F.col("timestamp").alias("k_ts"))
    joined = copies.join(k, ["userId", "movieId"], "left")
    is_kept = (F.col("rating") == F.col("k_rating")) & F.col("timestamp").eqNullSafe(F.col("k_ts"))
    dropped = (joined
               .withColumn("n_out", F.col("copies") - F.when(is_kept, 1).otherwise(0))
               .where(F.col("n_out") > 0)
               .withColumn("i", F.explode(F.sequence(F.lit(1), F.col("n_out").cast("int"))))
               .select(*cols, F.lit("superseded").alias("reason")))
    return nulls.unionByName(dropped)


def key_violations(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Null and repeated primary keys of ``movies`` (movieId) and ``ratings`` (userId, movieId)."""
    out_cols = ["table_name", "key1", "key2", "reason", "n"]

    def dups(df: DataFrame, table: str, k1: str, k2: str | None) -> DataFrame:
        keys = [k1] + ([k2] if k2 else [])
        not_null = F.lit(True)
        for k in keys:
            not_null = not_null & F.col(k).isNotNull()
        return (df.where(not_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1)
                .select(F.lit(table).alias("table_name"), F.col(k1).cast("bigint").alias("key1"),
                        (F.col(k2) if k2 else F.lit(None)).cast("bigint").alias("key2"),
                        F.lit("duplicate").alias("reason"), F.col("n")))

    def nulls(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
        any_null = F.lit(False)
        for k in keys:
            any_null = any_null | F.col(k).isNull()
        return (df.where(any_null).agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 0)
                .select(F.lit(table).alias("table_name"), F.lit(None).cast("bigint").alias("key1"),
                        F.lit(None).cast("bigint").alias("key2"), F.lit("null").alias("reason"), F.col("n")))

    return (dups(movies, "movies", "movieId", None)
            .unionByName(nulls(movies, "movies", ["movieId"]))
            .unionByName(dups(ratings, "ratings", "userId", "movieId"))
            .unionByName(nulls(ratings, "ratings", ["userId", "movieId"]))
            .select(*out_cols))


def referential_violations(movies: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Non-null movie ids of each table that the catalogue lacks, with their row counts."""
    catalogue = movies.select("movieId").where(F.col("movieId").isNotNull()).distinct()
    parts = []
    for name, df in tables.items():
        counts = (df.where(F.col("movieId").isNotNull())
                  .groupBy("movieId").agg(F.count(F.lit(1)).alias("n")))
        parts.append(counts.join(catalogue, "movieId", "left_anti")
                     .select(F.lit(name).alias("table_name"), "movieId", "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def tag_length_violations(tags: DataFrame, max_chars: int = 100) -> DataFrame:
    """Tags longer than the declared column, with their length in code points."""
    return (tags.withColumn("chars", F.length("tag"))
            .where(F.col("chars") > max_chars)
            .select("userId", "movieId", "tag", "timestamp", F.col("chars").cast("int")))


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.

DEDUPE_MOVIES_SQL = """
SELECT movieId, title, genres FROM (
  SELECT *, row_number() OVER (PARTITION BY movieId
                               ORDER BY title DESC NULLS LAST, genres DESC NULLS LAST) AS rn
  FROM movies WHERE movieId IS NOT NULL) WHERE rn = 1
"""

DEDUPE_RATINGS_SQL = """
SELECT userId, movieId, rating, "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY userId, movieId
                               ORDER BY "timestamp" DESC NULLS LAST, rating DESC) AS rn
  FROM ratings WHERE movieId IS NOT NULL AND rating IS NOT NULL) WHERE rn = 1
"""

QUARANTINE_BAD_RATINGS_SQL = """
SELECT userId, movieId, rating, "timestamp",
       CASE WHEN movieId IS NULL THEN 'null_movie' ELSE 'null_rating' END AS reason
FROM ratings WHERE movieId IS NULL OR rating IS NULL
UNION ALL
SELECT userId, movieId, rating, "timestamp", 'superseded' FROM (
  SELECT *, row_number() OVER (PARTITION BY userId, movieId
                               ORDER BY "timestamp" DESC NULLS LAST, rating DESC) AS rn
  FROM ratings WHERE movieId IS NOT NULL AND rating IS NOT NULL)
WHERE rn > 1
"""

KEY_VIOLATIONS_SQL = """
SELECT 'movies' AS table_name, movieId AS key1, CAST(NULL AS BIGINT) AS key2, 'duplicate' AS reason, count(*) AS n
FROM movies WHERE movieId IS NOT NULL GROUP BY movieId HAVING count(*) > 1
UNION ALL
SELECT 'movies', NULL, NULL, 'null', count(*) FROM movies WHERE movieId IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'ratings', userId, movieId, 'duplicate', count(*) FROM ratings
WHERE userId IS NOT NULL AND movieId IS NOT NULL GROUP BY userId, movieId HAVING count(*) > 1
UNION ALL
SELECT 'ratings', NULL, NULL, 'null', count(*) FROM ratings
WHERE userId IS NULL OR movieId IS NULL HAVING count(*) > 0
"""

REFERENTIAL_VIOLATIONS_SQL = """
SELECT 'ratings' AS table_name, movieId, count(*) AS n FROM ratings
WHERE movieId IS NOT NULL AND movieId NOT IN (SELECT movieId FROM movies WHERE movieId IS NOT NULL) GROUP BY movieId
UNION ALL
SELECT 'tags', movieId, count(*) FROM tags
WHERE movieId IS NOT NULL AND movieId NOT IN (SELECT movieId FROM movies WHERE movieId IS NOT NULL) GROUP BY movieId
UNION ALL
SELECT 'rating_events', movieId, count(*) FROM rating_events
WHERE movieId IS NOT NULL AND movieId NOT IN (SELECT movieId FROM movies WHERE movieId IS NOT NULL) GROUP BY movieId
"""

TAG_LENGTH_VIOLATIONS_SQL = """
SELECT userId, movieId, tag, "timestamp", CAST(length(tag) AS INT) AS chars FROM tags WHERE length(tag) > 100
"""
