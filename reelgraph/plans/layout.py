"""Storing the rating matrix twice, laid out for access by user and by movie.

Each copy is range-partitioned on both columns, its key first, and sorted within
files, so every Parquet file and row group covers a narrow, disjoint range and a
key with very many rows is spread over several files.  A lookup such
as ``users_ind = 42`` is pushed into the scan, and the footer min/max
statistics let the reader skip every file and row group that cannot hold the
key -- the job the two secondary indexes do in a database, without a catalog
or index structure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelgraph.sources.tables import TableStore


def clustered(df: DataFrame, key: str, then: str, num_files: int) -> DataFrame:
    """``df`` range-partitioned on (key, then) into ``num_files`` parts, each sorted; a hot key spans several parts."""
    return df.repartitionByRange(num_files, key, then).sortWithinPartitions(key, then)


def keyed_matrix_layout(matrix: DataFrame, store: TableStore, num_files: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Write the matrix clustered by users_ind and by movies_ind; return both copies read back."""
    if num_files is None:
        num_files = int(matrix.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_user = store.write("users_movies_by_user",
                          clustered(matrix, "users_ind", "movies_ind", num_files))
    by_movie = store.write("users_movies_by_movie",
                           clustered(matrix, "movies_ind", "users_ind", num_files))
    return by_user, by_movie
