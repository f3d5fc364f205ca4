"""Ratings preparation and neighbourhood recommendation as Spark DataFrame jobs.

The package turns a raw movie catalogue, a ratings export, free-text tags, a
rating change feed and console requests into clean, keyed tables, computes
user-to-user and item-to-item similarities, and recommends unseen movies to
whole tables of users at once.

Layout:

* ``sources``   -- typed readers (Parquet, CSV with quarantine, JDBC) and the
                   versioned table store every job writes through.
* ``functions`` -- column expressions (years, titles, epoch times, console lines).
* ``operators`` -- DataFrame -> DataFrame jobs: cleaning, catalogue, dense ids,
                   user and item neighbourhoods, recommenders, change feed.
* ``plans``     -- multi-table runs: full preparation, resumable preparation,
                   item model fit, refresh after the change feed, matrix layout.
* ``streaming`` -- Structured Streaming versions of the feed and console jobs.
* ``jobs``      -- one function per named job, taking ``(spark, data_dir)``.
"""

__all__ = ["jobs"]
