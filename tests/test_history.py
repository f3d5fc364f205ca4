"""Ratings over time against plain Python loops, with rows made up for the test."""

import datetime as dt
import random
from collections import Counter

import pytest

from reelgraph.operators import history
from reelgraph.sources.tables import RATING_EVENTS_SCHEMA, RATINGS_SCHEMA


def at(hour):
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour)


@pytest.mark.parametrize("block_rows", [3, 4096])
def test_ratings_as_of_equal_a_replay_of_the_events(spark, block_rows):
    rng = random.Random(4)
    export = [(u, m, rng.choice([1.0, 4.5]), None) for u in (1, 2, 3) for m in range(6) if rng.random() < 0.7]
    events = [(k, rng.choice([1, 2, 4]), rng.randrange(8), rng.choice([2.0, 3.0, None]), rng.choice(["rate", " Update", "remove", "like"]),
               at(rng.randrange(12)), at(rng.randrange(30))) for k in range(120)]
    events += rng.sample(events, 20)  # delivered twice
    requests = [(k, rng.choice([1, 2, 3, 4, 5]), at(rng.randrange(-1, 14))) for k in range(40)]
    want = []
    for request_id, user, moment in requests:
        held = {m: r for u, m, r, _ in export if u == user}
        for _, u, m, r, action, when, _ in sorted(events, key=lambda e: (e[5], e[0])):
            action = action.strip().lower()
            if u == user and when <= moment:
                if action == "remove":
                    held.pop(m, None)
                elif action != "like" and r is not None:
                    held[m] = r
        want += [(request_id, user, m, r) for m, r in held.items()]
    periods = history.rating_periods(spark.createDataFrame(export, RATINGS_SCHEMA), spark.createDataFrame(events, RATING_EVENTS_SCHEMA))
    asked = spark.createDataFrame(requests, "request_id long, userId long, at timestamp_ntz")
    got = history.ratings_as_of(asked, periods, block_rows).collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_transitions_equal_a_loop_over_sorted_ratings(spark):
    rng = random.Random(5)
    times = [-1, 0, 2147483647, 86_399, 86_400] + [86_400 * 3 + rng.randint(-4000, 4000) for _ in range(60)]
    rows = {(rng.choice([1, 1, 1, 2, 3]), rng.randrange(40)): rng.choice(times) for _ in range(150)}
    pairs = Counter()
    for user in (1, 2, 3):
        own = sorted((t, m) for (u, m), t in rows.items() if u == user)
        pairs.update((a[1], b[1]) for a, b in zip(own, own[1:]) if b[0] - a[0] <= 1800)
    out = Counter()
    for (a, _), n in pairs.items():
        out[a] += n
    ratings = [(u, m, 3.0, t) for (u, m), t in rows.items()] + [(1, 99, 3.0, None)]
    got = history.next_movie_transitions(spark.createDataFrame(ratings, RATINGS_SCHEMA)).collect()
    assert {(r.movie1, r.movie2): (r.n, r.share) for r in got} == {p: (n, n / out[p[0]]) for p, n in pairs.items()}
