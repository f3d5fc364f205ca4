"""The change-feed merge, micro-batch by micro-batch, against the one-shot batch upsert.

The export and events below are made up for the test: repeated deliveries, a
late event older than one already applied, a removal of a pair the export
lacks, an invalid action, and a micro-batch replayed after a simulated crash.
"""

import datetime as dt

import pytest

from reelgraph.operators import feed, user_knn
from reelgraph.sources.tables import RATING_EVENTS_SCHEMA, RATINGS_SCHEMA, TableStore
from reelgraph.streaming import feed_stream

EXPORT = [(1, 10, 4.0, 100), (1, 11, 2.5, 100), (2, 10, 5.0, 100), (3, 12, 1.0, 100)]


def _ts(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, day, 12, 0, 0)


BATCHES = [
    [(1, 1, 10, 3.0, "update", _ts(5), _ts(6)),      # changes a rating
     (2, 2, 11, 4.5, "rate", _ts(5), _ts(6)),        # a new pair
     (2, 2, 11, 4.5, "rate", _ts(5), _ts(6)),        # repeated delivery
     (3, 3, 12, None, " REMOVE ", _ts(5), _ts(6)),   # removes a user's only rating
     (4, 4, 10, 2.0, "like", _ts(5), _ts(6))],       # invalid action
    [(5, 1, 10, 1.0, "update", _ts(2), _ts(7)),      # late: older than event 1, must lose
     (6, 2, 11, None, "remove", _ts(8), _ts(8)),     # removes the pair added in batch 0
     (7, 5, 13, None, "remove", _ts(8), _ts(8)),     # removes a pair nobody has
     (8, 5, 14, 3.5, "rate", _ts(8), _ts(8))],       # a new user
    [(9, 2, 11, 0.5, "rate", _ts(9), _ts(9)),        # the pair comes back
     (2, 2, 11, 4.5, "rate", _ts(5), _ts(9))],       # a very late copy of event 2
]


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("compact_every", [0, 1, 2])
def test_merge_parts_match_the_batch_upsert_with_a_replayed_batch(spark, tmp_path, compact_every):
    export = spark.createDataFrame(EXPORT, RATINGS_SCHEMA)
    store = TableStore(spark, root=str(tmp_path / "tables"))
    frames = [spark.createDataFrame(b, RATING_EVENTS_SCHEMA) for b in BATCHES]

    feed_stream.merge_batch(store, export, frames[0], 0, compact_every)
    feed_stream.merge_batch(store, export, frames[1], 1, compact_every)
    # Batch 1 replayed by a restarted job: a new store object, the same batch id.
    store = TableStore(spark, root=store.root)
    feed_stream.merge_batch(store, export, frames[1], 1, compact_every)
    feed_stream.merge_batch(store, export, frames[2], 2, compact_every)

    everything = frames[0].unionByName(frames[1]).unionByName(frames[2])
    want = feed.upsert_rating_events(export, everything)
    cols = ["userId", "movieId", "rating", "timestamp"]
    assert _rows(feed_stream.current_ratings(store, export), cols) == _rows(want, cols)

    want_stats = user_knn.user_stats(want).where("n > 0")
    got_stats = feed_stream.current_user_stats(store, export)
    assert _rows(got_stats, ["userId", "n", "s"]) == _rows(want_stats, ["userId", "n", "s"])
    assert {r.userId for r in got_stats.collect()} == {1, 2, 5}


def test_no_parts_means_the_export(spark, tmp_path):
    export = spark.createDataFrame(EXPORT, RATINGS_SCHEMA)
    store = TableStore(spark, root=str(tmp_path / "empty"))
    cols = ["userId", "movieId", "rating", "timestamp"]
    assert _rows(feed_stream.current_ratings(store, export), cols) == sorted(EXPORT)
    assert len(feed_stream.current_user_stats(store, export).collect()) == 3
