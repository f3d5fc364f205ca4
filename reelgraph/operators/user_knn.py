"""User-to-user neighbourhoods: activity, norms, agreement scores and the k-NN graph.

The score of two users is the sum of r*r over movies both rated with exactly the
same value, divided by the product of their squared norms (sums of squared
ratings over *all* their ratings, no square root).  It is symmetric, so each
unordered pair is scored once and mirrored after aggregation.

Only active users (strictly more ratings than ``more_than``) take part, and the
filter is applied before the pair join, so the quadratic step only ever sees
active users' ratings.  The pair join splits hot (movie, rating) groups into
blocks (see :mod:`reelgraph.operators.pairs`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelgraph.operators.cleaning import DEDUPE_RATINGS_SQL
from reelgraph.operators.pairs import DEFAULT_BLOCK_ROWS, blocked_join, mirror, self_pairs
from reelgraph.plans.sizing import by_key

DEFAULT_MORE_THAN = 4000
DEFAULT_K = 10
#: Ratings of active users that are sent to every executor, about 160 MB; beyond that they are shuffled.
BROADCAST_RATINGS = 10_000_000


def user_stats(ratings: DataFrame) -> DataFrame:
    """(userId, n, s): rating count and sum of squared ratings per user, in one aggregate."""
    return ratings.groupBy("userId").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("rating") * F.col("rating")).alias("s"),
    )


def user_rating_counts(ratings: DataFrame) -> DataFrame:
    """(userId, s): number of ratings per user."""
    return ratings.groupBy("userId").agg(F.count(F.lit(1)).alias("s"))


def user_squared_norms(ratings: DataFrame) -> DataFrame:
    """(userId, s): sum of squared ratings per user (no square root)."""
    return ratings.groupBy("userId").agg(F.sum(F.col("rating") * F.col("rating")).alias("s"))


def active_users(ratings: DataFrame, more_than: int = DEFAULT_MORE_THAN) -> DataFrame:
    """(userId): users with strictly more than ``more_than`` ratings."""
    return user_rating_counts(ratings).where(F.col("s") > more_than).select("userId")


def active_ratings(ratings: DataFrame, more_than: int = DEFAULT_MORE_THAN) -> DataFrame:
    """Ratings of active users only."""
    return ratings.join(active_users(ratings, more_than), "userId", "left_semi")


def _agreeing_triangle(ratings: DataFrame, more_than: int, block_rows: int) -> DataFrame:
    act = active_ratings(ratings, more_than).select("userId", "movieId", "rating")
    return self_pairs(act, ["movieId", "rating"], "userId", block_rows=block_rows)


def agreeing_ratings(ratings: DataFrame, more_than: int = DEFAULT_MORE_THAN,
                     block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """(userId1, userId2, movieId, rating): distinct active users who gave a movie the same rating."""
    tri = _agreeing_triangle(ratings, more_than, block_rows)
    return mirror(tri, "userId1", "userId2", ["movieId", "rating"])


def user_similarity(ratings: DataFrame, more_than: int = DEFAULT_MORE_THAN,
                    block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """(userId1, userId2, similarity) for every ordered pair of active users with an equal rating."""
    tri = (_agreeing_triangle(ratings, more_than, block_rows)
           .groupBy("userId1", "userId2")
           .agg(F.sum(F.col("rating") * F.col("rating")).alias("num")))
    norms = user_squared_norms(active_ratings(ratings, more_than))
    scored = (tri
              .join(norms.select(F.col("userId").alias("userId1"), F.col("s").alias("s1")), "userId1")
              .join(norms.select(F.col("userId").alias("userId2"), F.col("s").alias("s2")), "userId2")
              .where((F.col("s1") * F.col("s2")) != 0)
              .select("userId1", "userId2", (F.col("num") / (F.col("s1") * F.col("s2"))).alias("similarity")))
    return mirror(scored, "userId1", "userId2", ["similarity"])


def top_k_neighbours(similarity: DataFrame, k: int = DEFAULT_K, src: str = "userId1",
                     dst: str = "userId2", score: str = "similarity") -> DataFrame:
    """The k highest-scoring rows per ``src``, ties broken by smaller ``dst``.

    ``row_number() <= k`` right after the window lets Spark insert a partial
    group limit before the shuffle, so each task ships at most k rows per key.
    """
    w = Window.partitionBy(src).orderBy(F.col(score).desc(), F.col(dst).asc())
    return (similarity.withColumn("_r", F.row_number().over(w))
            .where(F.col("_r") <= k).drop("_r"))


def users_relation(ratings: DataFrame, k: int = DEFAULT_K, more_than: int = DEFAULT_MORE_THAN,
                   block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """(userId1, userId2, similarity): each active user's k most similar active users."""
    return top_k_neighbours(user_similarity(ratings, more_than, block_rows), k)


def neighbours_for_users(ratings: DataFrame, users: DataFrame, k: int = DEFAULT_K,
                         more_than: int = DEFAULT_MORE_THAN,
                         block_rows: int = DEFAULT_BLOCK_ROWS,
                         broadcast_ratings: int = BROADCAST_RATINGS) -> DataFrame:
    """The k most similar active users of each user in ``users`` (active or not).

    Same score as :func:`user_similarity`; the requested user's own norm runs
    over all of its ratings.  Requested users without ratings give no rows.

    Nearly every requested user agrees with nearly every active one somewhere, so their pairs far outnumber the ratings.
    Up to ``broadcast_ratings`` ratings of active users are therefore sent to the requested users' tasks, where each
    pair is summed up and ranked without a shuffle.
    """
    wanted = users.select("userId").distinct()
    right = (active_ratings(ratings, more_than)
             .select(F.col("userId").alias("userId2"), "movieId", "rating").checkpoint())
    size = right.agg(F.count("*").alias("rows"), F.count_distinct("userId2").alias("users")).first()
    left = by_key(ratings.join(wanted, "userId", "left_semi").select(F.col("userId").alias("userId1"), "movieId", "rating"),
                  "userId1", wanted.count() * size["users"])
    if size["rows"] <= broadcast_ratings:
        raters = right.groupBy("movieId", "rating").agg(F.collect_list("userId2").alias("raters"))
        pairs = (left.join(F.broadcast(raters), ["movieId", "rating"])
                 .select("userId1", F.explode("raters").alias("userId2"), "rating"))
    else:
        pairs = blocked_join(left, right, ["movieId", "rating"], "userId1", "userId2", block_rows)
    num = (pairs.where(F.col("userId1") != F.col("userId2"))
           .groupBy("userId1", "userId2")
           .agg(F.sum(F.col("rating") * F.col("rating")).alias("num")))

    def norms(side: DataFrame, n: int) -> DataFrame:
        return side.groupBy(f"userId{n}").agg(F.sum(F.col("rating") * F.col("rating")).alias(f"s{n}"))

    scored = (num.join(norms(left, 1), "userId1").join(F.broadcast(norms(right, 2)), "userId2")
              .where((F.col("s1") * F.col("s2")) != 0)
              .select("userId1", "userId2", (F.col("num") / (F.col("s1") * F.col("s2"))).alias("similarity")))
    return top_k_neighbours(scored, k)


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.

USER_SIMILARITY_SQL = """
WITH ratings_clean AS (""" + DEDUPE_RATINGS_SQL + """),
norms AS (SELECT userId, sum(rating * rating) AS s, count(*) AS n FROM ratings_clean GROUP BY userId),
act AS (SELECT r.* FROM ratings_clean r JOIN norms USING (userId) WHERE norms.n > 4000),
num AS (SELECT a.userId AS userId1, b.userId AS userId2, sum(a.rating * b.rating) AS num
        FROM act a JOIN act b ON a.movieId = b.movieId AND a.rating = b.rating AND a.userId <> b.userId
        GROUP BY 1, 2)
SELECT userId1, userId2, num / (n1.s * n2.s) AS similarity
FROM num JOIN norms n1 ON n1.userId = userId1 JOIN norms n2 ON n2.userId = userId2
WHERE n1.s * n2.s <> 0
"""

USERS_RELATION_SQL = """
SELECT userId1, userId2, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY userId1 ORDER BY similarity DESC, userId2) AS r
  FROM (""" + USER_SIMILARITY_SQL + """)) WHERE r <= 10
"""

USER_RATING_COUNTS_SQL = ("WITH ratings_clean AS (" + DEDUPE_RATINGS_SQL + ")\n"
                          "SELECT userId, count(*) AS s FROM ratings_clean GROUP BY userId")

USER_SQUARED_NORMS_SQL = ("WITH ratings_clean AS (" + DEDUPE_RATINGS_SQL + ")\n"
                          "SELECT userId, sum(rating * rating) AS s FROM ratings_clean GROUP BY userId")
