"""User ids and the matrix over a streamed feed: any cut into batches, replays and repeated deliveries give the same.

The export and events are made up for the test.
"""

import datetime as dt

import pytest

from reelgraph.sources.tables import RATING_EVENTS_SCHEMA, RATINGS_SCHEMA, TableStore
from reelgraph.streaming import matrix_stream


def _ts(hour):
    return dt.datetime(2024, 1, 1, hour)


# (event_id, userId, movieId, rating, action, event_ts, arrival_ts), in order of arrival
EVENTS = [(9, 70, 10, 3.0, "rate", _ts(1), _ts(1)),     # a new user, before a smaller id
          (4, 60, 10, None, "remove", _ts(1), _ts(2)),  # gives no id
          (5, 50, 99, 2.0, " RATE", _ts(1), _ts(2)),    # a movie outside the catalogue still gives one
          (6, 40, 10, None, "rate", _ts(1), _ts(2)),    # without a rating: not valid
          (7, 60, 11, 4.0, "update", _ts(1), _ts(3)),
          (8, 70, 10, None, "remove", _ts(5), _ts(4)),  # the user keeps the id without any rating
          (7, 60, 11, 4.0, "update", _ts(1), _ts(3)),   # delivered again
          (10, 1, 10, 1.5, "update", _ts(6), _ts(6)),
          (11, 70, 11, 5.0, "rate", _ts(7), _ts(7)),
          (12, 30, 11, 5.0, "rate", _ts(7), _ts(8))]


@pytest.mark.parametrize("cuts,compact_every", [([10], 0), ([1, 5, 7, 10], 2), ([4, 8, 10], 1)])
def test_ids_do_not_depend_on_batches(spark, tmp_path, cuts, compact_every):
    export = spark.createDataFrame([(1, 10, 4.0, 5), (2, 11, 3.0, 5)], RATINGS_SCHEMA)
    index = spark.createDataFrame([(1, 1), (2, 2)], "userId long, ind int")
    movies = spark.createDataFrame([(10, 1), (11, 2)], "movieId long, ind int")
    begin = 0
    for batch_id, end in enumerate(cuts):
        batch = spark.createDataFrame(EVENTS[begin:end], RATING_EVENTS_SCHEMA)
        for _ in range(1 + (batch_id == 1)):  # the second batch is replayed by a restarted job
            matrix_stream.matrix_batch(TableStore(spark, root=str(tmp_path)), index, batch, batch_id, compact_every)
        begin = end
    store = TableStore(spark, root=str(tmp_path))
    matrix = matrix_stream.current_users_movies(store, export, index, movies)
    assert sorted(map(tuple, matrix.collect())) == [(1, 1, 1, 1.5), (2, 2, 2, 3.0), (30, 6, 2, 5.0), (60, 5, 2, 4.0), (70, 3, 2, 5.0)]
    assert sorted(map(tuple, store.read("users_index").collect())) == [(1, 1), (2, 2), (30, 6), (50, 4), (60, 5), (70, 3)]
