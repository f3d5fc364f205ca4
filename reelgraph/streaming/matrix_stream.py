"""The user-movie matrix, kept current by the change feed as it streams in.

A user who is new to the export's index gets a dense id with their first valid event that gives a rating, in the order
of arrival.  Ids are never changed or used again, also if all ratings of a user are withdrawn.

Each micro-batch appends the ids that it gives out and the deciding event of every pair that it touches, both tagged
with the batch.  The next free id follows from the parts of earlier batches alone, so a batch that is replayed after a
crash gives the same users the same ids.  The stream's files must come in the order of ``arrival_ts``, with equal times
in one batch; how they are cut into batches then doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelgraph.operators import feed
from reelgraph.operators.dense_ids import dense_ids
from reelgraph.sources.tables import TableStore
from reelgraph.streaming.feed_stream import (DEFAULT_COMPACT_EVERY, LATEST_BASE, LATEST_PARTS, current_ratings, folded_paths,
                                             latest_events, read_feed_stream)

USERS_PARTS = "users_index_parts"
USERS_BASE = "users_index_parts_compacted"


def known_users(store: TableStore, index: DataFrame, before: str | None = None) -> DataFrame:
    """(userId, ind) of the export's index and of every batch tagged before ``before`` (all when None)."""
    paths = folded_paths(store, USERS_BASE, USERS_PARTS, before)
    index = index.select("userId", "ind")
    return index.unionByName(store.spark.read.parquet(*paths).select("userId", "ind")) if paths else index


def new_users(known: DataFrame, batch: DataFrame) -> DataFrame:
    """(userId, ind) of users outside ``known`` who rate in ``batch``, numbered on by ``(arrival_ts, event_id)``."""
    first = F.min(F.struct("arrival_ts", "event_id", "userId")).alias("first")
    rated = feed.classify_events(batch).where(F.col("reason").isNull() & (F.col("act") != "remove"))
    newcomers = rated.groupBy("userId").agg(first).join(known.select("userId"), "userId", "left_anti")
    top = known.agg(F.max("ind")).first()[0] or 0
    return dense_ids(newcomers, "first", start=top + 1).select("first.userId", "ind")


def matrix_batch(store: TableStore, index: DataFrame, batch: DataFrame, batch_id: int,
                 compact_every: int = DEFAULT_COMPACT_EVERY) -> None:
    """Append one micro-batch's new users and deciding events."""
    tag = f"b{batch_id:012d}"
    batch = batch.persist()
    store.write(USERS_PARTS, new_users(known_users(store, index, before=tag), batch), tag=tag)
    store.write(LATEST_PARTS, feed.latest_valid_events(batch), tag=tag)
    batch.unpersist()
    if compact_every and (batch_id + 1) % compact_every == 0:
        upto = tag + "~"  # sorts after this tag and before the next one
        store.write(USERS_BASE, store.spark.read.parquet(*folded_paths(store, USERS_BASE, USERS_PARTS, upto)), tag=tag)
        store.write(LATEST_BASE, latest_events(store, before=upto), tag=tag)


def keep_users_movies(spark: SparkSession, index: DataFrame, source_dir: str, checkpoint_dir: str, store: TableStore,
                      files_per_batch: int | None = None, available_now: bool = True,
                      compact_every: int = DEFAULT_COMPACT_EVERY) -> StreamingQuery:
    """Start the stream; ``index`` is the export's (userId, ind), the same at every start."""
    writer = (read_feed_stream(spark, source_dir, files_per_batch).writeStream
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda df, batch_id: matrix_batch(store, index, df, batch_id, compact_every)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_users_movies(store: TableStore, export: DataFrame, index: DataFrame, movies_index: DataFrame) -> DataFrame:
    """(userId, users_ind, movies_ind, rating): the matrix as of the last batch.

    It is written as ``users_movies``, and all ids given so far as ``users_index``.
    """
    users = store.write("users_index", known_users(store, index))
    return store.write("users_movies", current_ratings(store, export)
                       .join(users.select("userId", F.col("ind").alias("users_ind")), "userId")
                       .join(movies_index.select("movieId", F.col("ind").alias("movies_ind")), "movieId")
                       .select("userId", "users_ind", "movies_ind", "rating"))
