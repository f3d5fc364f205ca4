"""Structured Streaming jobs over the rating change feed.

* :func:`ingest_rating_events` -- the feed as a stream with its declared schema,
  repeated deliveries dropped, late records kept, appended exactly once to an
  events table (file sink + checkpoint).
* :func:`merge_rating_events` -- keeps the current ratings up to date.  Each
  micro-batch only *appends*: its per-pair latest valid events (``max`` over
  ``(event_ts, event_id)``), its quarantined events, and per-user changes of
  rating count and squared norm, worked out from each touched pair's state
  before the batch.  Readers fold the parts: the current ratings are the
  export overlaid with the max over all event parts; the statistics are the
  export's plus the sum of all deltas.  No batch rewrites state it did not
  touch, so a batch costs what it carries, not what the stream has seen.

Repeated deliveries share an ``event_id``.  The ingest job drops them with a
streaming ``dropDuplicates`` on ``event_id`` and **no watermark**: a watermark
would make Spark discard every record older than it, and a copy may arrive at
any time, so the seen-id state is kept for the life of the checkpoint.  That
state is one key per event, hash-partitioned over
``spark.sql.shuffle.partitions`` state partitions; on a cluster use the RocksDB
state store provider so it lives on disk rather than in executor heaps.
Lateness of ``event_ts`` plays no part and nothing is dropped for it.
The merge is order-insensitive and idempotent (a max), so an out-of-order
event, a repeated delivery or a micro-batch replayed after a restart cannot
change the result.  Every ``compact_every`` batches the parts so far are folded into one compacted
version tagged with the last batch it covers; readers take the newest
compacted version and only the parts after it, so neither the number of files
nor the bytes a batch reads keep growing with the stream's age.

Every part is a committed version tagged with its batch id (see
:class:`reelgraph.sources.tables.TableStore`): a batch that dies mid-write
leaves nothing visible, and a replayed batch writes the same parts again under
the same tag, of which readers keep one -- deltas are computed against parts of
*earlier* tags only, so a replay cannot count a change twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelgraph.operators import feed, user_knn
from reelgraph.plans.sizing import fits_broadcast
from reelgraph.sources.tables import RATING_EVENTS_SCHEMA, TableStore

LATEST_PARTS = "rating_events_latest"
LATEST_BASE = "rating_events_latest_compacted"
QUARANTINE_PARTS = "rating_events_quarantine"
STATS_DELTAS = "user_stats_deltas"
STATS_BASE = "user_stats_deltas_compacted"
DEFAULT_COMPACT_EVERY = 50
# A (userId, movieId) pair in a broadcast hash relation, with its hash-table overhead.
PAIR_ROW_BYTES = 64

_EVENT = ("event_ts", "event_id", "removed", "rating", "timestamp")


def read_feed_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The change feed as a stream of Parquet files, with the declared schema."""
    reader = spark.readStream.schema(RATING_EVENTS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def ingest_rating_events(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                         files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream: de-duplicated events appended to ``table_dir``.

    The first delivery of each ``event_id`` is appended once; later copies,
    however late, are dropped by the checkpointed seen-id state.
    """
    events = read_feed_stream(spark, source_dir, files_per_batch).dropDuplicates(["event_id"])
    writer = (events.writeStream.format("parquet")
              .option("checkpointLocation", checkpoint_dir)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(table_dir)


def fold_latest(parts: DataFrame) -> DataFrame:
    """Per (userId, movieId) the deciding event over any number of event parts (partial-aggregated)."""
    return (parts.groupBy("userId", "movieId").agg(F.max(F.struct(*_EVENT)).alias("e"))
            .select("userId", "movieId", *[f"e.{c}" for c in _EVENT]))


def folded_paths(store: TableStore, base: str, parts: str, before: str | None = None) -> list[str]:
    """The newest compacted version of ``base`` before ``before``, then the ``parts`` after it."""
    bases = store.tagged_parts(base, before=before)
    base_tag, base_paths = (bases[-1][0], [bases[-1][1]]) if bases else (None, [])
    return base_paths + [path for _, path in store.tagged_parts(parts, after=base_tag, before=before)]


def latest_events(store: TableStore, before: str | None = None) -> DataFrame | None:
    """The deciding event per pair over every batch tagged before ``before`` (all when None)."""
    paths = folded_paths(store, LATEST_BASE, LATEST_PARTS, before)
    return fold_latest(store.spark.read.parquet(*paths)) if paths else None


def summed_deltas(store: TableStore, before: str | None = None) -> DataFrame | None:
    """(userId, n, s): the statistics changes of every batch tagged before ``before``."""
    paths = folded_paths(store, STATS_BASE, STATS_DELTAS, before)
    if not paths:
        return None
    return (store.spark.read.parquet(*paths).select("userId", "n", "s")
            .groupBy("userId").agg(F.sum("n").alias("n"), F.sum("s").alias("s")))


def stats_deltas(export: DataFrame, previous: DataFrame | None, fresh: DataFrame) -> DataFrame:
    """(userId, n, s): change of each touched user's rating count and squared norm.

    A touched pair's state before the batch is its latest earlier event, else
    its exported row, else nothing; after the batch it is the later of that
    event and the batch's own.  Only pairs the batch touches are looked up;
    when their count proves them small they are broadcast, so the export is
    scanned but never shuffled.
    """
    keys = ["userId", "movieId"]
    pairs = fresh.select(*keys)
    if fits_broadcast(fresh.sparkSession, fresh.count(), PAIR_ROW_BYTES):
        pairs = F.broadcast(pairs)
    new = fresh.select(*keys, F.struct(*_EVENT).alias("f"))
    exported = (export.join(pairs, keys, "left_semi")
                .select(*keys, F.col("rating").alias("x_rating")))
    rows = new.join(exported, keys, "left")
    if previous is not None:
        rows = rows.join(previous.select(*keys, F.struct(*_EVENT).alias("p")), keys, "left")
    else:
        rows = rows.withColumn("p", F.lit(None).cast(new.schema["f"].dataType))
    after = F.greatest(F.col("p"), F.col("f"))
    had_event = F.col("p").isNotNull()
    old_present = F.when(had_event, ~F.col("p.removed")).otherwise(F.col("x_rating").isNotNull())
    old_rating = F.when(had_event, F.col("p.rating")).otherwise(F.col("x_rating"))
    new_present = ~after["removed"]

    def square(present: F.Column, r: F.Column) -> F.Column:
        return F.when(present, r * r).otherwise(F.lit(0.0))

    return (rows.select(
                "userId",
                (new_present.cast("long") - old_present.cast("long")).alias("dn"),
                (square(new_present, after["rating"]) - square(old_present, old_rating)).alias("ds"))
            .groupBy("userId").agg(F.sum("dn").alias("n"), F.sum("ds").alias("s")))


def merge_batch(store: TableStore, export: DataFrame, batch: DataFrame, batch_id: int,
                compact_every: int = DEFAULT_COMPACT_EVERY) -> None:
    """Append one micro-batch's latest events, quarantined events and statistics deltas."""
    tag = f"b{batch_id:012d}"
    batch = batch.persist()
    fresh = feed.latest_valid_events(batch).persist()
    previous = latest_events(store, before=tag)
    if previous is not None:
        previous = previous.join(fresh.select("userId", "movieId"), ["userId", "movieId"], "left_semi")
    store.write(STATS_DELTAS, stats_deltas(export, previous, fresh), tag=tag)
    store.write(QUARANTINE_PARTS, feed.quarantine_bad_events(batch).withColumn("batch_id", F.lit(batch_id)), tag=tag)
    # The events part goes last: a later batch treats a committed part as applied.
    store.write(LATEST_PARTS, fresh, tag=tag)
    fresh.unpersist()
    batch.unpersist()
    if compact_every and (batch_id + 1) % compact_every == 0:
        compact(store, tag)


def compact(store: TableStore, tag: str) -> None:
    """Fold every part up to and including ``tag`` into one compacted version tagged ``tag``."""
    upto = tag + "~"   # sorts after ``tag`` and before the next batch's tag
    store.write(STATS_BASE, summed_deltas(store, before=upto), tag=tag)
    store.write(LATEST_BASE, latest_events(store, before=upto), tag=tag)


def merge_rating_events(spark: SparkSession, export: DataFrame, source_dir: str, checkpoint_dir: str,
                        store: TableStore, files_per_batch: int | None = None,
                        available_now: bool = True, compact_every: int = DEFAULT_COMPACT_EVERY) -> StreamingQuery:
    """Start the merge stream; ``export`` is the cleaned ratings export the feed applies to."""
    stream = read_feed_stream(spark, source_dir, files_per_batch)
    writer = (stream.writeStream
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda df, batch_id: merge_batch(store, export, df, batch_id, compact_every)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_ratings(store: TableStore, export: DataFrame) -> DataFrame:
    """Current ratings: the export overlaid with the deciding event of every pair the feed touched."""
    latest = latest_events(store)
    if latest is None:
        return export.select("userId", "movieId", "rating", "timestamp")
    return feed.apply_latest(export, latest)


def current_user_stats(store: TableStore, export: DataFrame) -> DataFrame:
    """(userId, n, s) of users with at least one current rating: the export's plus every delta."""
    stats = user_knn.user_stats(export)
    deltas = summed_deltas(store)
    if deltas is not None:
        stats = (stats.unionByName(deltas)
                 .groupBy("userId").agg(F.sum("n").alias("n"), F.sum("s").alias("s")))
    return stats.where(F.col("n") > 0).select("userId", F.col("n").cast("bigint"), F.col("s").cast("double"))
