"""Batch recommenders: every user of a table gets a list at once.

Item-based: a user's 3 best-rated movies (seeds), each seed's 5 nearest items,
in (seed rank, neighbour rank) order.  User-based: the user's 3 chosen stored
peers, each peer's 5 best-rated movies, in (peer rank, favourite rank) order.
Either list then loses the movies the user already rated and is numbered
``pos`` 1, 2, ...; titles come from the title dictionary.

Every per-user step is keyed on the dense user id, so the seed window, the
candidate numbering and the final list assembly share one hash partitioning.
Candidate lists hold at most ``seeds x k`` (or ``peers x n``) entries, which
bounds the per-user list that :func:`finish_lists` assembles.

Two list finishers exist: the default removes every seen movie and keeps a
repeated movie at its first place; ``as_written`` reproduces an in-place
removal that skips the element after each removal, so some seen movies and
all repeats survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelgraph.operators.evidence import mean_shifts
from reelgraph.operators.item_knn import ItemModel, residuals, training_slice
from reelgraph.plans.sizing import by_key

DEFAULT_SEEDS = 3
DEFAULT_ITEM_K = 5
DEFAULT_PEERS = 3
DEFAULT_FAVOURITES = 5
DEFAULT_EVIDENCE = 40


def top_rated(users_movies: DataFrame, n: int) -> DataFrame:
    """(users_ind, rank, movies_ind, rating): each user's n best-rated movies, ties by smaller movies_ind."""
    w = Window.partitionBy("users_ind").orderBy(F.col("rating").desc(), F.col("movies_ind").asc())
    return (users_movies.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("users_ind", F.col("rank").cast("int"), "movies_ind", "rating"))


def top_rated_movies(users_movies: DataFrame, users_index: DataFrame, n: int) -> DataFrame:
    """(userId, rank, movies_ind, rating) for every user of ``users_index``."""
    return (top_rated(users_movies, n)
            .join(users_index.select("userId", F.col("ind").alias("users_ind")), "users_ind")
            .select("userId", "rank", "movies_ind", "rating"))


def pick_peers(relation: DataFrame, n: int = DEFAULT_PEERS, as_written: bool = False) -> DataFrame:
    """(userId1, rank, userId2): n stored neighbours per user, most similar first.

    ``as_written`` sorts ascending instead and so picks the least similar ones.
    """
    order = F.col("similarity").asc() if as_written else F.col("similarity").desc()
    w = Window.partitionBy("userId1").orderBy(order, F.col("userId2").asc())
    return (relation.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("userId1", F.col("rank").cast("int"), "userId2"))


def item_candidates(users_movies: DataFrame, neighbours: DataFrame, seeds: int = DEFAULT_SEEDS,
                    users: DataFrame | None = None) -> DataFrame:
    """(users_ind, pos, seed_rank, movies_ind): neighbours of each user's seed movies, in order.

    ``users`` (a table of ``users_ind``) restricts the work to those users.
    Seeds that are not trained items have no neighbour rows and add nothing.
    A user has many times more candidates than seeds, so the number of users in a task is bounded before they are listed.
    """
    if users is None:
        um = by_key(users_movies, "users_ind", users_movies.count())
    else:
        um = users_movies.join(users, "users_ind", "left_semi")
    seed = top_rated(um, seeds).select("users_ind", F.col("rank").alias("seed_rank"), F.col("movies_ind").alias("item"))
    nb = neighbours.select("item", F.col("rank").alias("nb_rank"), F.col("neighbour").alias("movies_ind"))
    cand = seed.join(nb, "item")
    w = Window.partitionBy("users_ind").orderBy("seed_rank", "nb_rank")
    return cand.select("users_ind", F.row_number().over(w).cast("int").alias("pos"),
                       F.col("seed_rank").cast("int"), "movies_ind")


def user_candidates(users_movies: DataFrame, users_index: DataFrame, relation: DataFrame,
                    peers: int = DEFAULT_PEERS, favourites: int = DEFAULT_FAVOURITES,
                    as_written: bool = False, users: DataFrame | None = None) -> DataFrame:
    """(users_ind, pos, peer_rank, movies_ind): favourites of each user's chosen peers, in order.

    ``users`` (a table of ``userId``) restricts the work to those users.
    """
    rel = relation if users is None else relation.join(
        users.select(F.col("userId").alias("userId1")), "userId1", "left_semi")
    chosen = pick_peers(rel, peers, as_written)
    idx = users_index.select("userId", F.col("ind").alias("users_ind"))
    # Only peers' favourites are needed: restrict the matrix to peers before ranking.
    peer_ids = chosen.select(F.col("userId2").alias("userId")).distinct().join(idx, "userId")
    fav = (top_rated(users_movies.join(peer_ids.select("users_ind"), "users_ind", "left_semi"), favourites)
           .join(peer_ids, "users_ind")
           .select(F.col("userId").alias("userId2"), F.col("rank").alias("fav_rank"), "movies_ind"))
    cand = (chosen.join(fav, "userId2")
            .join(idx.select(F.col("userId").alias("userId1"), "users_ind"), "userId1"))
    w = Window.partitionBy("users_ind").orderBy("rank", "fav_rank")
    return cand.select("users_ind", F.row_number().over(w).cast("int").alias("pos"),
                       F.col("rank").cast("int").alias("peer_rank"), "movies_ind")


def _with_own(candidates: DataFrame, users_movies: DataFrame, how: str) -> DataFrame:
    """Candidates joined with the matrix row (``rater``, ``rated``) that their user has for the movie.

    The range condition stands for equality. It leaves the user as the only join key, so candidates, which are
    already dealt by user, aren't shuffled again, neither here nor when a user's list is put together.
    """
    own = users_movies.select(F.col("users_ind").alias("rater"), F.col("movies_ind").alias("rated"))
    return candidates.join(own, (F.col("users_ind") == F.col("rater")) & F.col("movies_ind").between(F.col("rated"), F.col("rated")), how)


def flag_seen(candidates: DataFrame, users_movies: DataFrame) -> DataFrame:
    """Candidates with ``seen`` = the user has a matrix row for that movie."""
    return _with_own(candidates, users_movies, "left").withColumn("seen", F.col("rated").isNotNull()).drop("rater", "rated")


def seen_candidates(candidates: DataFrame, users_movies: DataFrame) -> DataFrame:
    """Candidate rows the user already rated (any rating)."""
    return _with_own(candidates, users_movies, "left_semi")


def _fold_as_written(items: F.Column) -> F.Column:
    """Replays removal from a list while iterating over it.

    State ``(out, skip)``: append the candidate; if ``skip`` is set, clear it;
    otherwise, if the candidate was seen, delete its first occurrence from
    ``out`` and set ``skip``.
    """
    start = F.struct(F.array().cast("array<int>").alias("out"), F.lit(False).alias("skip"))

    def step(acc, c):
        appended = F.concat(acc["out"], F.array(c["movies_ind"]))
        at = F.array_position(appended, c["movies_ind"]).cast("int")
        removed = F.concat(F.slice(appended, 1, at - 1),
                           F.slice(appended, at + 1, F.greatest(F.size(appended) - at, F.lit(0))))
        return (F.when(acc["skip"], F.struct(appended.alias("out"), F.lit(False).alias("skip")))
                .when(c["seen"], F.struct(removed.alias("out"), F.lit(True).alias("skip")))
                .otherwise(F.struct(appended.alias("out"), F.lit(False).alias("skip"))))

    return F.aggregate(items, start, step)["out"]


def finish_lists(candidates: DataFrame, users_movies: DataFrame, as_written: bool = False) -> DataFrame:
    """(users_ind, pos, movies_ind): the final list per user, numbered from 1.

    Default: seen movies removed, repeats kept at their first place.
    ``as_written``: the in-place removal described in :func:`_fold_as_written`.
    The per-user list is bounded by the candidate count (seeds x k).
    """
    rows = candidates.select("users_ind", "pos", "movies_ind")
    if as_written:
        flagged = flag_seen(rows, users_movies)
    else:
        flagged = _with_own(rows, users_movies, "left_anti").withColumn("seen", F.lit(False))
    lists = (flagged.groupBy("users_ind")
             .agg(F.sort_array(F.collect_list(F.struct("pos", F.col("movies_ind").cast("int").alias("movies_ind"),
                                                       "seen"))).alias("c")))
    if as_written:
        final = _fold_as_written(F.col("c"))
    else:
        final = F.array_distinct(F.transform(F.col("c"), lambda x: x["movies_ind"]))
    return (lists.select("users_ind", F.posexplode(final).alias("p0", "movies_ind"))
            .select("users_ind", (F.col("p0") + 1).cast("int").alias("pos"), "movies_ind"))


def with_user_ids(df: DataFrame, users_index: DataFrame) -> DataFrame:
    """Replace ``users_ind`` with the raw ``userId``."""
    idx = users_index.select("userId", F.col("ind").alias("users_ind"))
    return df.join(idx, "users_ind").drop("users_ind")


def resolve_titles(df: DataFrame, titles: DataFrame) -> DataFrame:
    """Attach ``title`` by dense movie id; rows whose id has no dictionary entry are dropped."""
    return df.join(titles.select("movies_ind", "title"), "movies_ind")


def recommend_by_items(users_movies: DataFrame, users_index: DataFrame, titles: DataFrame,
                       neighbours: DataFrame, seeds: int = DEFAULT_SEEDS, as_written: bool = False,
                       users: DataFrame | None = None) -> DataFrame:
    """(userId, pos, movies_ind, title): item-based lists for every user (or only ``users``' userIds)."""
    sel = None
    if users is not None:
        sel = users_index.join(users.select("userId").distinct(), "userId", "left_semi") \
            .select(F.col("ind").alias("users_ind"))
    cand = item_candidates(users_movies, neighbours, seeds, sel)
    lists = finish_lists(cand, users_movies, as_written)
    return (resolve_titles(with_user_ids(lists, users_index), titles)
            .select("userId", "pos", "movies_ind", "title"))


def recommend_by_users(users_movies: DataFrame, users_index: DataFrame, titles: DataFrame,
                       relation: DataFrame, peers: int = DEFAULT_PEERS, favourites: int = DEFAULT_FAVOURITES,
                       as_written: bool = False, users: DataFrame | None = None) -> DataFrame:
    """(userId, pos, movies_ind, title): user-based lists for every user (or only ``users``' userIds)."""
    cand = user_candidates(users_movies, users_index, relation, peers, favourites, as_written, users)
    lists = finish_lists(cand, users_movies, as_written)
    return (resolve_titles(with_user_ids(lists, users_index), titles)
            .select("userId", "pos", "movies_ind", "title"))


def limited(value: F.Column) -> F.Column:
    """A predicted rating, kept between 1 and 5."""
    return F.round(F.least(F.greatest(value, F.lit(1.0)), F.lit(5.0)), 6)


def predict_ratings(pairs: DataFrame, users_movies: DataFrame, model: ItemModel,
                    evidence: int = DEFAULT_EVIDENCE, mean: str | None = None) -> DataFrame:
    """Add ``baseline`` and ``predicted`` ratings, from 1 to 5, to ``pairs`` (users_ind, movies_ind, ...).

    The prediction moves the baseline by the similarity-weighted mean residual of the ``evidence`` most similar
    movies that the user rated in ``users_movies``.  Null or untrained users and movies have no bias.  ``mean`` names a
    column of ``pairs`` to add to both, for a model of distances from a mean.
    """
    rated = (residuals(training_slice(users_movies, None), model.mu, model.user_bias, model.item_bias)
             .select(F.col("userID").alias("users_ind"), F.col("itemID").alias("other"), "residual"))
    shift = mean_shifts(pairs, rated, model.similarity, evidence)
    user_bias = model.user_bias.select(F.col("userID").alias("users_ind"), "bu")
    item_bias = model.item_bias.select(F.col("itemID").alias("movies_ind"), "bi")
    zero = F.lit(0.0)
    base = F.lit(model.mu) + F.coalesce("bu", zero) + F.coalesce("bi", zero) + (F.col(mean) if mean else zero)
    return (pairs.join(user_bias, "users_ind", "left").join(item_bias, "movies_ind", "left")
            .join(shift, ["users_ind", "movies_ind"], "left")
            .withColumns({"baseline": limited(base), "predicted": limited(base + F.coalesce("shift", zero))})
            .drop("bu", "bi", "shift"))


def order_by_prediction(recommended: DataFrame, users_index: DataFrame, users_movies: DataFrame,
                        model: ItemModel) -> DataFrame:
    """(userId, pos, movies_ind, title, predicted): each user's recommended movies, best predicted rating first."""
    idx = users_index.select("userId", F.col("ind").alias("users_ind"))
    w = Window.partitionBy("userId").orderBy(F.col("predicted").desc(), "movies_ind")
    return (predict_ratings(recommended.drop("pos").join(idx, "userId"), users_movies, model)
            .select("userId", F.row_number().over(w).cast("int").alias("pos"), "movies_ind", "title", "predicted"))
