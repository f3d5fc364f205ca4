"""Who rates each genre, over any span of months, from summaries that are written once.

A month's summary holds an exact count, a HyperLogLog sketch of its raters and a KLL sketch of its ratings.  Summaries
of several months merge into one of the same kind, so a user who is active in many of them counts once, and no span
needs the ratings again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2^13 registers: a standard error of about 1.2 percent.
RATERS_LOG_REGISTERS = 13
#: Ranks are off by about 0.4 percent of the ratings.
RATINGS_SKETCH_SIZE = 800


def genre_months(genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """(genres, month, n, raters, ratings): one summary per genre token and calendar month with a rating.

    ``genres`` has (movieId, genres) tokens and ``ratings`` their ``times``; ratings without a time are left out.  A
    rating counts once for each distinct token of its movie.  Tasks summarise their own rows before the shuffle.
    """
    timed = (ratings.where(F.col("times").isNotNull())
             .select("movieId", "userId", "rating", F.trunc(F.to_date("times"), "month").alias("month")))
    return (timed.join(genres.select("movieId", "genres").distinct(), "movieId").groupBy("genres", "month")
            .agg(F.count("*").alias("n"), F.hll_sketch_agg("userId", RATERS_LOG_REGISTERS).alias("raters"),
                 F.kll_sketch_agg_double("rating", RATINGS_SKETCH_SIZE).alias("ratings")))


def audience_by_month(summaries: DataFrame, months: int = 12) -> DataFrame:
    """(genres, month, n, raters, median_rating) over the ``months`` calendar months that end with each summary's own."""
    ahead = F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("ahead")
    return (summaries.select("genres", "month", "n", "raters", "ratings", ahead)
            .groupBy("genres", F.add_months("month", F.col("ahead")).alias("month"))
            .agg(F.sum("n").alias("n"), F.hll_union_agg("raters").alias("raters"),
                 F.kll_merge_agg_double("ratings").alias("ratings"), F.min("ahead").alias("nearest"))
            .where(F.col("nearest") == 0)
            .select("genres", "month", "n", F.hll_sketch_estimate("raters").alias("raters"),
                    F.kll_sketch_get_quantile_double("ratings", F.lit(0.5)).alias("median_rating")))
