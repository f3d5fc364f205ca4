"""The broadcast size check reads the threshold in any of Spark's notations; large tables get partitions of bounded size."""

import pytest

from reelgraph.plans.sizing import by_key, fits_broadcast


@pytest.mark.parametrize("threshold,rows,expected", [
    ("10485760b", 1000, True),
    ("10485760b", 1_000_000, False),
    ("-1", 1, False),
    ("100MB", 1_000_000, True),
    ("10m", 163_840, True),
    ("10m", 163_841, False),
])
def test_fits_broadcast(spark, threshold, rows, expected):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        assert fits_broadcast(spark, rows, 64) is expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_partitions_grow_with_the_rows(spark):
    df = spark.range(400)
    assert by_key(df, "id", 400, per_partition=4).rdd.getNumPartitions() == 100
    assert by_key(df, "id", 400).count() == 400
