"""Weekly ranks over a streamed feed don't depend on batches, replays or late records.  The events are made up."""

import datetime as dt

import pytest

from reelgraph.sources.tables import RATING_EVENTS_SCHEMA, TableStore
from reelgraph.streaming import trending_stream


def _event(event_id, user, movie, day, action="rate", rating=3.0):
    when = dt.datetime(2024, 1, day, 23, 59)  # 1 January 2024 was a Monday
    return event_id, user, movie, rating, action, when, when


EVENTS = [_event(1, 1, 10, 1), _event(2, 2, 10, 7, " Update"), _event(3, 1, 10, 3), _event(4, 1, 11, 8), _event(5, 3, 9, 7),
          _event(6, 3, 9, 7, "remove", None), _event(7, 4, 9, 7, "rate", None), _event(2, 2, 10, 7, " Update"),
          _event(8, 5, 12, 2), _event(9, 6, 12, 2), _event(10, 7, 12, 2)]  # late


@pytest.mark.parametrize("cuts,compact_every", [([11], 0), ([2, 6, 9, 11], 2), ([5, 11], 1)])
def test_ranks_do_not_depend_on_batches(spark, tmp_path, cuts, compact_every):
    begin = 0
    for batch_id, end in enumerate(cuts):
        batch = spark.createDataFrame(EVENTS[begin:end], RATING_EVENTS_SCHEMA)
        for _ in range(1 + (batch_id == 1)):  # the second batch is replayed by a restarted job
            trending_stream.trending_batch(TableStore(spark, root=str(tmp_path)), batch, batch_id, compact_every)
        begin = end
    got = trending_stream.trending_movies(TableStore(spark, root=str(tmp_path)), n=2).collect()
    one, two = dt.date(2024, 1, 1), dt.date(2024, 1, 8)
    assert sorted(map(tuple, got)) == [(one, 1, 12, 3), (one, 2, 10, 2), (two, 1, 11, 1)]
