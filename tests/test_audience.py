"""Genre audiences from merged monthly summaries against a count over all ratings, with rows made up for the test."""

import datetime as dt
import random

from reelgraph.operators import audience


def test_spans_equal_counts_over_all_ratings(spark):
    rng = random.Random(7)
    tokens = [(m, g) for m in range(12) for g in rng.sample(["Drama", "drama", "", "War"], 2)]
    ratings = [(m, u, rng.randint(1, 10) / 2, dt.datetime(2020, 11, 3) + dt.timedelta(days=rng.choice([0, 20, 200, 380, 800])))
               for u in range(60) for m in range(12) if rng.random() < 0.4] + [(1, 5, 3.0, None), (99, 5, 3.0, dt.datetime(2020, 1, 1))]
    genres = spark.createDataFrame(tokens + tokens[:4], "movieId long, genres string")  # repeated tokens count once
    timed = spark.createDataFrame(ratings, "movieId long, userId long, rating double, times timestamp_ntz")
    got = {(r.genres, r.month): r for r in audience.audience_by_month(audience.genre_months(genres, timed), 12).collect()}

    rows = [(g, t.year * 12 + t.month - 1, u, r) for m, u, r, t in ratings if t for m2, g in tokens if m == m2]
    assert set(got) == {(g, dt.date(k // 12, k % 12 + 1, 1)) for g, k, _, _ in rows}
    for (genre, month), r in got.items():
        last = month.year * 12 + month.month - 1
        own = [(u, x) for g, k, u, x in rows if g == genre and last - 12 < k <= last]
        values = [x for _, x in own]
        assert r.n == len(own) and r.raters == len({u for u, _ in own})
        assert r.median_rating in values
        assert sum(x < r.median_rating for x in values) <= 0.52 * r.n >= sum(x > r.median_rating for x in values)
