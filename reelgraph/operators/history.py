"""Ratings over time: what a user's ratings were at a given moment, and which movies are rated after each other.

:func:`rating_periods` turns the export and the change feed into periods in which one rating was in force, so "as of"
becomes a join on the user with a time condition.  A user's requests and periods meet in blocks, so one who holds a
large share of either is spread over many tasks.

:func:`next_movie_transitions` only looks back as far as a sitting allows.  Each user's ratings are therefore cut into
days, and what lies close enough to midnight is copied into the next day.  No task gets all ratings of a heavy user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelgraph.operators import feed
from reelgraph.operators.cleaning import DEDUPE_RATINGS_SQL
from reelgraph.operators.console import PARSE_CONSOLE_INPUTS_SQL
from reelgraph.operators.pairs import DEFAULT_BLOCK_ROWS, blocked_join

DAY_SECONDS = 86_400
#: Longest pause within one sitting.
DEFAULT_PAUSE_SECONDS = 1_800


def rating_periods(ratings: DataFrame, events: DataFrame) -> DataFrame:
    """(userId, movieId, rating, since, until): each rating with the time in which it was in force.

    ``since`` is null for exported ratings, which hold until the pair's first event; ``until``, exclusive, is null for
    what still holds.  Withdrawn ratings leave a gap.  Of events at one moment the largest ``event_id`` counts.
    """
    valid = feed.classify_events(events).where(F.col("reason").isNull())
    moments = (valid.groupBy("userId", "movieId", "event_ts")
               .agg(F.max(F.struct("event_id", (F.col("act") == "remove").alias("removed"), "rating")).alias("e"))
               .select("userId", "movieId", F.col("event_ts").alias("since"), "e.removed", "e.rating"))
    exported = ratings.select("userId", "movieId", F.lit(None).cast("timestamp_ntz").alias("since"),
                              F.lit(False).alias("removed"), "rating")
    by_pair = Window.partitionBy("userId", "movieId").orderBy(F.col("since").asc_nulls_first())
    return (moments.unionByName(exported).withColumn("until", F.lead("since").over(by_pair))
            .where(~F.col("removed")).select("userId", "movieId", "rating", "since", "until"))


def ratings_as_of(requests: DataFrame, periods: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """(request_id, userId, movieId, rating) in force at each request's ``at`` (request_id, userId, at)."""
    started = F.col("since").isNull() | (F.col("since") <= F.col("at"))
    going_on = F.col("until").isNull() | (F.col("until") > F.col("at"))
    return (blocked_join(requests.select("request_id", "userId", "at"), periods, ["userId"], "request_id", "movieId", block_rows)
            .where(F.col("at").isNotNull() & started & going_on).select("request_id", "userId", "movieId", "rating"))


def next_movie_transitions(ratings: DataFrame, pause: int = DEFAULT_PAUSE_SECONDS) -> DataFrame:
    """(movie1, movie2, n, share): how often a user rated ``movie2`` next after ``movie1``, at most ``pause`` seconds later.

    A user's ratings are ordered by time, then movie; those without a time are left out.  ``share`` is the part of all
    transitions from ``movie1``.
    """
    if pause > DAY_SECONDS:
        raise ValueError("a pause can't be longer than a day")
    rated = ratings.where(F.col("timestamp").isNotNull()).select("userId", "movieId", F.col("timestamp").cast("long").alias("ts"))
    day = F.floor(F.col("ts") / DAY_SECONDS)
    next_day = F.floor((F.col("ts") + pause) / DAY_SECONDS)
    days = rated.select("*", day.alias("own"), F.explode(F.array_distinct(F.array(day, next_day))).alias("day"))
    before = Window.partitionBy("userId", "day").orderBy("ts", "movieId")
    pairs = (days.select("own", "day", "ts", F.lag("ts").over(before).alias("last"), F.lag("movieId").over(before).alias("movie1"),
                         F.col("movieId").alias("movie2"))
             .where((F.col("own") == F.col("day")) & (F.col("ts") - F.col("last") <= pause)))
    counts = pairs.groupBy("movie1", "movie2").agg(F.count("*").alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("movie1")))


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.

RATING_AS_OF_SQL = """
WITH ratings_clean AS (""" + DEDUPE_RATINGS_SQL + """),
served AS (SELECT request_id, user_id AS userId FROM (""" + PARSE_CONSOLE_INPUTS_SQL + """) WHERE status = 'served'),
asked AS (SELECT request_id, s.userId, typed_at FROM served s JOIN rec_requests USING (request_id)),
valid AS (
  SELECT DISTINCT event_id, userId, movieId, rating, event_ts, lower(trim(action)) AS act FROM rating_events
  WHERE lower(trim(action)) IN ('rate', 'update', 'remove') AND (rating IS NOT NULL OR lower(trim(action)) = 'remove')),
last AS (
  SELECT a.request_id, a.userId, v.movieId, v.rating, v.act FROM asked a JOIN valid v ON v.userId = a.userId AND v.event_ts <= a.typed_at
  QUALIFY row_number() OVER (PARTITION BY a.request_id, v.movieId ORDER BY v.event_ts DESC, v.event_id DESC) = 1)
SELECT a.request_id, a.userId, r.movieId, r.rating FROM asked a JOIN ratings_clean r ON r.userId = a.userId
WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.request_id = a.request_id AND l.movieId = r.movieId)
UNION ALL SELECT request_id, userId, movieId, rating FROM last WHERE act <> 'remove'
"""

NEXT_MOVIE_TRANSITIONS_SQL = """
WITH ordered AS (
  SELECT movieId AS movie2, "timestamp" AS ts, lag(movieId) OVER w AS movie1, lag("timestamp") OVER w AS last
  FROM (""" + DEDUPE_RATINGS_SQL + """) WHERE "timestamp" IS NOT NULL
  WINDOW w AS (PARTITION BY userId ORDER BY "timestamp", movieId))
SELECT movie1, movie2, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY movie1) AS share
FROM ordered WHERE CAST(ts AS BIGINT) - last <= 1800 GROUP BY movie1, movie2
"""
