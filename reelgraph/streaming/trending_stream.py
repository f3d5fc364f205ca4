"""The movies that most users rated in each week, kept current by the change feed as it streams in.

Each micro-batch appends who rated what in which week, once each, tagged with the batch.  Readers count distinct users
over all parts, so late records, repeated deliveries, replayed batches and any cut into batches give the same ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelgraph.operators import feed
from reelgraph.sources.tables import TableStore
from reelgraph.streaming.feed_stream import DEFAULT_COMPACT_EVERY, folded_paths, read_feed_stream

RATERS_PARTS = "weekly_raters"
RATERS_BASE = "weekly_raters_compacted"


def weekly_raters(events: DataFrame) -> DataFrame:
    """(week, movieId, userId) of valid events that give a rating, once each; a week is named by its Monday."""
    rated = feed.classify_events(events).where(F.col("reason").isNull() & (F.col("act") != "remove"))
    monday = F.date_sub(F.next_day(F.to_date("event_ts"), "Mon"), 7)
    return rated.select(monday.alias("week"), "movieId", "userId").distinct()


def trending_batch(store: TableStore, batch: DataFrame, batch_id: int, compact_every: int = DEFAULT_COMPACT_EVERY) -> None:
    """Append one micro-batch's raters; every ``compact_every`` batches the parts so far are folded into one."""
    tag = f"b{batch_id:012d}"
    store.write(RATERS_PARTS, weekly_raters(batch), tag=tag)
    if compact_every and (batch_id + 1) % compact_every == 0:
        paths = folded_paths(store, RATERS_BASE, RATERS_PARTS, tag + "~")  # sorts after this tag and before the next one
        store.write(RATERS_BASE, store.spark.read.parquet(*paths).distinct(), tag=tag)


def keep_trending_movies(spark: SparkSession, source_dir: str, checkpoint_dir: str, store: TableStore,
                         files_per_batch: int | None = None, available_now: bool = True,
                         compact_every: int = DEFAULT_COMPACT_EVERY) -> StreamingQuery:
    """Start the stream over the feed's files."""
    writer = (read_feed_stream(spark, source_dir, files_per_batch).writeStream
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda df, batch_id: trending_batch(store, df, batch_id, compact_every)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def trending_movies(store: TableStore, n: int = 10) -> DataFrame:
    """(week, rank, movieId, users): each week's ``n`` movies with the most users as of the last batch, ties by smaller id."""
    raters = store.spark.read.parquet(*folded_paths(store, RATERS_BASE, RATERS_PARTS))
    users = raters.distinct().groupBy("week", "movieId").agg(F.count("*").alias("users"))
    best = Window.partitionBy("week").orderBy(F.col("users").desc(), "movieId")
    return (users.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
            .select("week", "rank", "movieId", "users"))
