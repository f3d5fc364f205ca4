"""Gap-free dense ids 1..N in ascending key order, without a single-task window.

``row_number()`` over an unpartitioned window would pull every key into one
task.  Instead the distinct keys are range-partitioned and sorted inside each
partition, then checkpointed: the range bounds come from sampling, and the
checkpoint pins one partitioning for both passes below.  Each row's position in
its partition comes from ``monotonically_increasing_id`` (partition index in
the high bits, row index in the low 33 bits); the per-partition row counts are
tiny (one row per partition) and give each partition its starting offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelgraph.sources.tables import shared_folder


def dense_ids(keys: DataFrame, key: str, out: str = "ind", start: int = 1,
              num_partitions: int | None = None) -> DataFrame:
    """Number the distinct non-null values of ``key`` as start, start+1, ... in ascending order."""
    spark = keys.sparkSession
    shared_folder(spark)
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    ranged = (distinct.repartitionByRange(num_partitions, F.col(key))
              .sortWithinPartitions(key)
              .checkpoint(eager=True))
    tagged = ranged.select(
        key,
        F.spark_partition_id().alias("_pid"),
        (F.monotonically_increasing_id()
         - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)).alias("_local"),
    )
    # One row per partition: the number of partitions bounds this table.
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    ).fillna(0, ["_before"])
    return (tagged.join(F.broadcast(offsets), "_pid")
            .select(key, (F.col("_before") + F.col("_local") + F.lit(start)).cast("int").alias(out)))


def movies_index(movies: DataFrame) -> DataFrame:
    """(movieId, ind): every catalogue movie, rated or not, numbered 1..N by movieId."""
    return dense_ids(movies, "movieId")


def users_index(ratings: DataFrame) -> DataFrame:
    """(userId, ind): every rater numbered 1..N by userId."""
    return dense_ids(ratings, "userId")


def extend_users_index(existing: DataFrame, current_ratings: DataFrame) -> DataFrame:
    """Keep every existing (userId, ind); number users new in ``current_ratings`` after the largest ind.

    Existing ids are never changed or reused.  The largest existing ind is one
    scalar, read once.
    """
    top = existing.agg(F.max("ind").alias("m")).first()["m"] or 0
    newcomers = (current_ratings.select("userId").where(F.col("userId").isNotNull()).distinct()
                 .join(existing.select("userId"), "userId", "left_anti"))
    return existing.select("userId", "ind").unionByName(dense_ids(newcomers, "userId", start=top + 1))
