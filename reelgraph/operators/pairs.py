"""Skew-safe equi-joins whose output is quadratic in the key's group size.

Similarity jobs join a table with itself on a key (a movie and a rating value,
or a user) and emit one row per pair of group members.  A hot key -- one movie
holding a large share of all ratings -- makes that group's output quadratic, and
a plain shuffle join would compute it in a single task.  Adaptive execution
splits skewed partitions by *input* size only, so it cannot see a small group
with a huge output.

:func:`blocked_join` therefore splits every large group into a grid of blocks:
each left row of a hot key is hashed to one block row and copied to every block
column, each right row to one block column and every block row.  Each cell of
the grid is its own join key, so one task handles at most about
``block_rows`` x ``block_rows`` candidate pairs, and every pair of rows still
meets in exactly one cell -- nothing is dropped, capped or sampled.  Keys below
the threshold keep a single cell and join as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BLOCK_ROWS = 4096


def blocked_join(left: DataFrame, right: DataFrame, keys: list[str], left_id: str, right_id: str,
                 block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Inner equi-join of ``left`` and ``right`` on ``keys``, with hot keys split into blocks.

    ``left_id`` / ``right_id`` spread a hot key's rows over its blocks; rows of
    one side must not share column names with the other side except ``keys``.
    """
    lc = left.groupBy(*keys).agg(F.count(F.lit(1)).alias("_nl"))
    rc = right.groupBy(*keys).agg(F.count(F.lit(1)).alias("_nr"))
    # Keys large on either side; at most (|left| + |right|) / block_rows rows.
    hot = (lc.join(rc, keys)
           .where((F.col("_nl") > block_rows) | (F.col("_nr") > block_rows))
           .select(*keys,
                   F.ceil(F.col("_nl") / block_rows).cast("int").alias("_bl"),
                   F.ceil(F.col("_nr") / block_rows).cast("int").alias("_br")))

    def with_blocks(df: DataFrame) -> DataFrame:
        return df.join(hot, keys, "left").fillna(1, ["_bl", "_br"])

    lb = (with_blocks(left)
          .withColumn("_i", F.pmod(F.xxhash64(F.col(left_id)), F.col("_bl")).cast("int"))
          .withColumn("_j", F.explode(F.sequence(F.lit(0), F.col("_br") - 1)))
          .drop("_bl", "_br"))
    rb = (with_blocks(right)
          .withColumn("_j", F.pmod(F.xxhash64(F.col(right_id)), F.col("_br")).cast("int"))
          .withColumn("_i", F.explode(F.sequence(F.lit(0), F.col("_bl") - 1)))
          .drop("_bl", "_br"))
    return lb.join(rb, keys + ["_i", "_j"]).drop("_i", "_j")


def self_pairs(df: DataFrame, keys: list[str], id_col: str, payload: list[str] | None = None,
               block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Every unordered pair of distinct ``id_col`` values sharing ``keys``, once, as id1 < id2.

    Output columns: ``keys``, ``<id_col>1``, ``<id_col>2`` and ``<p>1`` / ``<p>2``
    for each payload column.
    """
    payload = payload or []
    left = df.select(*keys, F.col(id_col).alias(f"{id_col}1"), *[F.col(p).alias(f"{p}1") for p in payload])
    right = df.select(*keys, F.col(id_col).alias(f"{id_col}2"), *[F.col(p).alias(f"{p}2") for p in payload])
    pairs = blocked_join(left, right, keys, f"{id_col}1", f"{id_col}2", block_rows)
    return pairs.where(F.col(f"{id_col}1") < F.col(f"{id_col}2"))


def mirror(df: DataFrame, a: str, b: str, carry: list[str]) -> DataFrame:
    """Both orders of each (a, b) row: the row itself and the row with a and b swapped."""
    both = F.explode(F.array(
        F.struct(F.col(a).alias(a), F.col(b).alias(b)),
        F.struct(F.col(b).alias(a), F.col(a).alias(b)),
    )).alias("_m")
    return df.select(both, *carry).select(f"_m.{a}", f"_m.{b}", *carry)
