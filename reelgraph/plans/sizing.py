"""Size checks that decide when a join side may be broadcast, and into how many partitions rows are dealt.

A side is broadcast only when its row count, known exactly, times a stated
per-row size fits under the session's ``spark.sql.autoBroadcastJoinThreshold``;
otherwise the join stays a shuffle join.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

#: Rows that one task sorts or groups, on average at most.
ROWS_PER_PARTITION = 1_000_000
_SIZE_UNITS = {"": 1, "b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20,
               "g": 1 << 30, "gb": 1 << 30, "t": 1 << 40, "tb": 1 << 40}


def fits_broadcast(spark: SparkSession, rows: int, row_bytes: int) -> bool:
    """True when ``rows`` rows of ``row_bytes`` fit under the session's broadcast threshold."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    digits = limit.lstrip("-0123456789")
    limit_bytes = int(limit[:len(limit) - len(digits)]) * _SIZE_UNITS[digits.strip()]
    return limit_bytes > 0 and rows * row_bytes <= limit_bytes


def by_key(df: DataFrame, key: str, rows: int, per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """``df``, which has ``rows`` rows, hash-partitioned by ``key`` with about ``per_partition`` rows each at most.

    The number is fixed for large tables: adaptive execution merges partitions by their compressed size, and narrow rows
    need many times that once a task groups them.
    """
    if rows <= per_partition:
        return df.repartition(key)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(parts, math.ceil(rows / per_partition)), key)
