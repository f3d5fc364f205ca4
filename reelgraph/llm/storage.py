"""Intermediate tables in the folder that every executor shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from reelgraph.sources.tables import shared_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once as Parquet under the shared folder and return it read back.

    Later steps then neither repeat its work nor depend on an executor that may be lost.
    Every call takes a new folder.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
