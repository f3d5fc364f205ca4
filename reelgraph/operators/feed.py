"""The rating change feed: validation, de-duplication and merging into current ratings.

An event is valid when both ids are present, its action (trimmed, any case) is
``rate``, ``update`` or ``remove``, and it carries a rating unless it removes
one.  Repeated deliveries share an ``event_id`` and are identical, so each id
counts once.  Per (userId, movieId) the valid event that is last by
``(event_ts, event_id)`` decides -- regardless of arrival order -- and wins over
the exported row: ``remove`` deletes the pair, anything else sets the rating and
a timestamp of the event time in whole epoch seconds.

The last event per pair is a grouped ``max`` of a struct, so repeated and late
deliveries fold map-side before the shuffle; the merge with the export is one
full outer join on the pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.functions.columns import normalised_action, ntz_to_epoch_seconds
from reelgraph.operators.cleaning import DEDUPE_RATINGS_SQL

VALID_ACTIONS = ("rate", "update", "remove")


def classify_events(events: DataFrame) -> DataFrame:
    """Events with ``act`` (normalised action) and ``reason`` (null when valid)."""
    act = normalised_action("action")
    reason = (F.when(F.col("userId").isNull() | F.col("movieId").isNull(), "null_key")
              .when(~act.isin(*VALID_ACTIONS) | act.isNull(), "bad_action")
              .when((act != "remove") & F.col("rating").isNull(), "null_rating"))
    return events.withColumn("act", act).withColumn("reason", reason)


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event_id (copies are identical, so any copy)."""
    return events.dropDuplicates(["event_id"])


def quarantine_bad_events(events: DataFrame) -> DataFrame:
    """(event_id, userId, movieId, action, reason) for each distinct invalid event."""
    return (classify_events(distinct_events(events))
            .where(F.col("reason").isNotNull())
            .select("event_id", "userId", "movieId", "action", "reason"))


def latest_valid_events(events: DataFrame) -> DataFrame:
    """(userId, movieId, removed, rating, timestamp, event_ts, event_id): the deciding event per pair.

    ``max`` over ``(event_ts, event_id, ...)`` is insensitive to repeats and to
    arrival order, so it needs no prior de-duplication.
    """
    valid = classify_events(events).where(F.col("reason").isNull())
    best = F.max(F.struct(
        F.col("event_ts"), F.col("event_id"),
        (F.col("act") == "remove").alias("removed"), F.col("rating"),
    )).alias("e")
    return (valid.groupBy("userId", "movieId").agg(best)
            .select("userId", "movieId", "e.removed", "e.rating",
                    ntz_to_epoch_seconds("e.event_ts").alias("timestamp"), "e.event_ts", "e.event_id"))


def apply_latest(ratings: DataFrame, latest: DataFrame) -> DataFrame:
    """Current ratings: exported rows overridden (or deleted) by each pair's deciding event."""
    ev = latest.select("userId", "movieId", F.col("removed"),
                       F.col("rating").alias("ev_rating"), F.col("timestamp").alias("ev_ts"),
                       F.lit(True).alias("has_event"))
    merged = ratings.select("userId", "movieId", "rating", "timestamp").join(ev, ["userId", "movieId"], "full")
    return (merged.where(F.col("has_event").isNull() | ~F.col("removed"))
            .select("userId", "movieId",
                    F.when(F.col("has_event"), F.col("ev_rating")).otherwise(F.col("rating")).alias("rating"),
                    F.when(F.col("has_event"), F.col("ev_ts")).otherwise(F.col("timestamp")).alias("timestamp")))


def upsert_rating_events(ratings: DataFrame, events: DataFrame) -> DataFrame:
    """(userId, movieId, rating, timestamp): cleaned export merged with the change feed."""
    return apply_latest(ratings, latest_valid_events(events))


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.

QUARANTINE_BAD_EVENTS_SQL = """
SELECT event_id, userId, movieId, action, reason FROM (
  SELECT *, CASE WHEN userId IS NULL OR movieId IS NULL THEN 'null_key'
                 WHEN action IS NULL OR lower(trim(action)) NOT IN ('rate', 'update', 'remove') THEN 'bad_action'
                 WHEN lower(trim(action)) <> 'remove' AND rating IS NULL THEN 'null_rating' END AS reason
  FROM (SELECT * FROM rating_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_ts) = 1))
WHERE reason IS NOT NULL
"""

UPSERT_RATING_EVENTS_SQL = """
WITH ratings_clean AS (""" + DEDUPE_RATINGS_SQL + """),
valid AS (
  SELECT *, lower(trim(action)) AS act FROM rating_events
  WHERE userId IS NOT NULL AND movieId IS NOT NULL
    AND lower(trim(action)) IN ('rate', 'update', 'remove')
    AND (rating IS NOT NULL OR lower(trim(action)) = 'remove')),
last AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY userId, movieId ORDER BY event_ts DESC, event_id DESC) = 1)
SELECT r.userId, r.movieId, r.rating, r."timestamp" FROM ratings_clean r
WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.userId = r.userId AND l.movieId = r.movieId)
UNION ALL
SELECT userId, movieId, rating, CAST(floor(epoch_us(event_ts) / 1000000) AS INTEGER) FROM last WHERE act <> 'remove'
"""
