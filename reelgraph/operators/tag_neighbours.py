"""Movies that users describe with the same tags, so that movies hardly anyone rated can be recommended as well."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelgraph.operators.dense_ids import dense_ids
from reelgraph.operators.item_knn import DEFAULT_NEIGHBOURS, SIMILARITY_DECIMALS

DEFAULT_BLOCK_ROWS = 16_384
# Tags of a block that are multiplied as a matrix; rarer ones are added tag by tag.
MATRIX_TAGS = 512
ROWS_AT_ONCE = 256


def plain_tag(tag: str) -> Column:
    """The tag in lower case, without white space at its ends and with single spaces inside."""
    return F.trim(F.regexp_replace(F.lower(tag), "[ \t\r\n]+", " "))


def tag_weights(tags: DataFrame, movies_index: DataFrame) -> DataFrame:
    """(movies_ind, tag, weight): users who gave the tag, times the logarithm of how rare it is among tagged movies.

    Null and empty tags and movies outside the index don't count; a user's repeated tag counts once.
    """
    given = (tags.select("userId", "movieId", plain_tag("tag").alias("tag")).where(F.col("tag") != "")
             .join(movies_index.select("movieId", F.col("ind").alias("movies_ind")), "movieId")
             .select("userId", "movies_ind", "tag").distinct())
    users = given.groupBy("movies_ind", "tag").agg(F.count("*").alias("users"))
    movies = users.select(F.count_distinct("movies_ind").alias("all"))
    holders = users.groupBy("tag").agg(F.count("*").alias("holders"))
    return (users.join(holders, "tag").crossJoin(F.broadcast(movies))  # one row
            .select("movies_ind", "tag", (F.col("users") * F.ln(F.col("all") / F.col("holders"))).alias("weight")))


def tag_neighbours(weights: DataFrame, k: int = DEFAULT_NEIGHBOURS, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """(item, rank, neighbour, similarity): each movie's ``k`` most similar others by the cosine of their tag weights.

    Only similarities above 0 are listed, ties by smaller id.  Movies are dealt to blocks of about ``block_rows``, and one
    task compares two blocks.  Only each movie's ``k`` best of a block leave it, however many movies share a tag.
    """
    telling = weights.where(F.col("weight") > 0)
    tags = dense_ids(telling.select("tag").distinct(), "tag", out="tag_id")
    movies = (telling.join(tags, "tag").groupBy("movies_ind")
              .agg(F.sort_array(F.collect_list(F.struct("tag_id", "weight"))).alias("t"))
              .select(F.col("movies_ind").cast("long").alias("item"), F.col("t.tag_id").cast("array<long>").alias("tags"),
                      F.col("t.weight").alias("weights"))
              .checkpoint())
    blocks = max(math.ceil(movies.count() / block_rows), 1)
    own, every = F.pmod(F.xxhash64("item"), F.lit(blocks)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    rows = movies.withColumn("one", own).withColumn("two", every).groupBy("one", "two")
    columns = movies.withColumn("two", own).withColumn("one", every).groupBy("one", "two")

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        return _best_of_block(left, right, k)

    best = Window.partitionBy("item").orderBy(F.col("similarity").desc(), "neighbour")
    kind = weights.schema["movies_ind"].dataType
    return (rows.cogroup(columns).applyInArrow(run, "item long, neighbour long, similarity double")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(F.col("item").cast(kind), "rank", F.col("neighbour").cast(kind), "similarity"))


def _entries(movies: pa.Table) -> tuple[np.ndarray, ...]:
    """Movie ids in order, and of each tag that they have: the movie's place, the tag and its share of the movie's length."""
    movies = movies.sort_by("item").combine_chunks()
    place = np.repeat(np.arange(len(movies)), pc.list_value_length(movies["tags"]).to_numpy())
    weight = pc.list_flatten(movies["weights"]).to_numpy()
    length = np.sqrt(np.bincount(place, weight * weight, len(movies)))
    return movies["item"].to_numpy(), place, pc.list_flatten(movies["tags"]).to_numpy(), weight / length[place]


def _best_of_block(left: pa.Table, right: pa.Table, k: int) -> pa.Table:
    """The ``k`` movies of ``right`` that are most similar to each movie of ``left``."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(left) and len(right):
        item, row, tag, weight = _entries(left)
        other, column, other_tag, other_weight = _entries(right)
        # Tags of the right side, numbered from the most frequent one.
        names, code, holders = np.unique(other_tag, return_inverse=True, return_counts=True)
        number = np.argsort(np.argsort(-holders, kind="stable"))
        common = np.isin(tag, names)
        row, tag, weight = row[common], number[np.searchsorted(names, tag[common])], weight[common]
        other_tag = number[code]
        by_tag = np.argsort(other_tag, kind="stable")
        other_tag, column, other_weight = other_tag[by_tag], column[by_tag], other_weight[by_tag]
        ends = np.cumsum(np.sort(holders)[::-1])
        wide = np.zeros((min(len(names), MATRIX_TAGS), len(other)))
        often = slice(0, ends[len(wide) - 1])
        wide[other_tag[often], column[often]] = other_weight[often]
        groups = np.arange(0, len(other), max(len(other) // (8 * k), 1))
        for begin in range(0, len(item), ROWS_AT_ONCE):
            ids = item[begin:begin + ROWS_AT_ONCE]
            some = slice(*np.searchsorted(row, [begin, begin + len(ids)]))
            r, t, w = row[some] - begin, tag[some], weight[some]
            narrow, often = np.zeros((len(ids), len(wide))), t < len(wide)
            narrow[r[often], t[often]] = w[often]
            score = narrow @ wide
            for rare in np.unique(t[~often]):
                mine, theirs = t == rare, slice(ends[rare - 1], ends[rare])
                score[np.ix_(r[mine], column[theirs])] += np.outer(w[mine], other_weight[theirs])
            score[ids[:, None] == other] = 0
            # The k-th best of the groups' maxima is at most the k-th best score.
            top = np.maximum.reduceat(score, groups, axis=1)
            least = np.partition(top, -k, axis=1)[:, -k] if len(groups) >= k else np.zeros(len(ids))
            r, c = np.nonzero((score > 0) & (score >= least[:, None] - 10.0 ** -SIMILARITY_DECIMALS))
            similarity = np.round(score[r, c], SIMILARITY_DECIMALS)
            order = np.lexsort((c, -similarity, r))
            r, c, similarity = r[order], c[order], similarity[order]
            kept = (np.arange(len(r)) - np.searchsorted(r, r) < k) & (similarity > 0)
            found.append((ids[r[kept]], other[c[kept]], similarity[kept]))
    return pa.table(dict(zip(("item", "neighbour", "similarity"), map(np.concatenate, zip(*found)))))
