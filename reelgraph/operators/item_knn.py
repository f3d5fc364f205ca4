"""Item-to-item model: baseline biases, shrunk Pearson-baseline similarity, neighbours.

The model is fitted on the training slice (matrix rows of the first ``below``
dense user ids, or all rows when ``below`` is None):

* ``mu`` is the mean rating; user and item biases start at 0 and are refined by
  ``epochs`` alternating passes, items first::

      b_i = sum_u (r - mu - b_u) / (reg_item + raters of i)
      b_u = sum_i (r - mu - b_i) / (reg_user + items of u)

* residual ``d(u,i) = r - mu - b_u - b_i``;
* for items i < j with n >= 2 common raters::

      rho = sum d(u,i) d(u,j) / sqrt(sum d(u,i)^2 * sum d(u,j)^2)   (over common raters)
      sim = rho * (n - 1) / (n - 1 + shrinkage), rounded to 9 places

* neighbours rank every other trained item by similarity, unrelated items
  counting as 0, ties by smaller item id.

Each bias pass is one scan of the slice joined with the other side's biases,
and the new biases are checkpointed so 20 passes never build a 20-deep plan.
The slice is shuffled **once**, by user, and kept partitioned that way: the
item pass joins it with the user biases by shuffling only the (much smaller)
user-bias table, then ships partial per-item sums; the user pass joins the
item biases by broadcast when their row count proves them small (else by a
shuffle join) and aggregates per user without another exchange.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelgraph.operators.dense_ids import dense_ids
from reelgraph.operators.pairs import DEFAULT_BLOCK_ROWS, mirror
from reelgraph.plans.sizing import fits_broadcast
from reelgraph.sources.tables import TableStore, shared_folder

DEFAULT_BELOW = 5000
DEFAULT_EPOCHS = 10
DEFAULT_REG_ITEM = 10
DEFAULT_REG_USER = 15
DEFAULT_SHRINKAGE = 100
DEFAULT_MIN_SUPPORT = 2
DEFAULT_NEIGHBOURS = 5
SIMILARITY_DECIMALS = 9
#: Common ratings of item pairs that one part of the items sums up, on average at most.
DEFAULT_PART_PAIRS = 60_000_000


def training_slice(users_movies: DataFrame, below: int | None = DEFAULT_BELOW) -> DataFrame:
    """(userID, itemID, rating): matrix rows with ``users_ind < below`` (a prefix of dense ids)."""
    rows = users_movies if below is None else users_movies.where(F.col("users_ind") < below)
    return rows.select(F.col("users_ind").alias("userID"), F.col("movies_ind").alias("itemID"), "rating")


def baseline_biases(train: DataFrame, epochs: int = DEFAULT_EPOCHS, reg_user: float = DEFAULT_REG_USER,
                    reg_item: float = DEFAULT_REG_ITEM) -> DataFrame:
    """(kind, id, value): one ``global`` row (id null), then one row per slice user and item."""
    mu, bu, bi = fit_biases(train, epochs, reg_user, reg_item)
    return biases_table(mu, bu, bi)


def biases_table(mu: float, bu: DataFrame, bi: DataFrame) -> DataFrame:
    """Biases as one (kind, id, value) table."""
    glob = bu.sparkSession.range(1).select(
        F.lit("global").alias("kind"), F.lit(None).cast("int").alias("id"), F.lit(mu).cast("double").alias("value"))
    return (glob
            .unionByName(bu.select(F.lit("user").alias("kind"), F.col("userID").cast("int").alias("id"),
                                   F.col("bu").alias("value")))
            .unionByName(bi.select(F.lit("item").alias("kind"), F.col("itemID").cast("int").alias("id"),
                                   F.col("bi").alias("value"))))


def fit_biases(train: DataFrame, epochs: int = DEFAULT_EPOCHS, reg_user: float = DEFAULT_REG_USER,
               reg_item: float = DEFAULT_REG_ITEM) -> tuple[float, DataFrame, DataFrame]:
    """Alternating least-squares baselines; returns ``(mu, (userID, bu), (itemID, bi))``.

    The slice and every pass's biases are checkpointed to the shared
    checkpoint folder.  That keeps each pass's plan one join and one aggregate
    deep (nested adaptive plans otherwise grow with every pass) and bounds what
    a lost executor has to recompute.
    """
    spark = train.sparkSession
    shared_folder(spark)
    slice_ = train.select("userID", "itemID", "rating").checkpoint(eager=True)
    stats = slice_.agg(F.avg("rating").alias("mu"), F.count_distinct("itemID").alias("items")).first()
    mu = stats["mu"]
    # Cached blocks lost with an executor are rebuilt from the reliable checkpoint above.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_user = slice_.repartition(parts, "userID").persist(StorageLevel.MEMORY_AND_DISK)
    item_join = F.broadcast if fits_broadcast(spark, stats["items"], ITEM_BIAS_ROW_BYTES) else (lambda df: df)
    bu = None
    bi = None
    for _ in range(epochs):
        with_bu = by_user.withColumn("bu", F.lit(0.0)) if bu is None else by_user.join(bu, "userID")
        bi = (with_bu.groupBy("itemID")
              .agg((F.sum(F.col("rating") - F.lit(mu) - F.col("bu"))
                    / (F.lit(float(reg_item)) + F.count(F.lit(1)))).alias("bi"))
              .checkpoint(eager=True))
        bu = (by_user.join(item_join(bi), "itemID")
              .groupBy("userID")
              .agg((F.sum(F.col("rating") - F.lit(mu) - F.col("bi"))
                    / (F.lit(float(reg_user)) + F.count(F.lit(1)))).alias("bu"))
              .checkpoint(eager=True))
    by_user.unpersist()
    if bi is None:
        bi = slice_.select("itemID").distinct().withColumn("bi", F.lit(0.0))
        bu = slice_.select("userID").distinct().withColumn("bu", F.lit(0.0))
    return mu, bu, bi


# An (itemID INT, bi DOUBLE) row in a broadcast hash relation, with its hash-table overhead.
ITEM_BIAS_ROW_BYTES = 64
# Items whose least telling similarity is sent to every executor, about 160 MB; all pairs are shuffled beyond that.
BROADCAST_ITEMS = 4_000_000


def residuals(train: DataFrame, mu: float, bu: DataFrame, bi: DataFrame) -> DataFrame:
    """(userID, itemID, residual) = rating - mu - b_u - b_i for every slice row."""
    return (train.join(bu, "userID").join(bi, "itemID")
            .select("userID", "itemID",
                    (F.col("rating") - F.lit(mu) - F.col("bu") - F.col("bi")).alias("residual")))


def item_similarity(resid: DataFrame, shrinkage: float = DEFAULT_SHRINKAGE,
                    min_support: int = DEFAULT_MIN_SUPPORT,
                    block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """(item1, item2, support, similarity) for item1 < item2 with enough common raters."""
    return score_sums(pair_sums(resid, min_support, block_rows), shrinkage, min_support)


def pair_sums(resid: DataFrame, min_support: int = DEFAULT_MIN_SUPPORT, block_rows: int = DEFAULT_BLOCK_ROWS,
              part_pairs: int = DEFAULT_PART_PAIRS) -> DataFrame:
    """(item1, item2, support, sxy, sxx, syy) for item1 < item2 with at least ``min_support`` common raters.

    Items are dealt to parts, and each part gets the lists of the users who rated one of its items.  A pair is summed
    up where its less rated item is, so a hot item's raters are hardly ever gathered, and pairs with too few common
    raters, most of them, never leave their task.  A task sums at most ``block_rows`` squared / 4 common ratings at once.
    """
    rated = resid.where("userID IS NOT NULL AND itemID IS NOT NULL").select("userID", "itemID", "residual")
    pairs = rated.groupBy("userID").count().agg(F.sum(F.col("count") * F.col("count") / 2)).first()[0] or 0
    parts = max(int(resid.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(pairs / part_pairs))
    raters = rated.groupBy("itemID").agg(F.count("*").alias("raters"))
    lists = (rated.join(raters, "itemID").groupBy("userID")
             .agg(F.sort_array(F.collect_list(F.struct("raters", "itemID", "residual"))).alias("r"))
             .where(F.size("r") > 1)
             .select(F.col("r.itemID").cast("array<long>").alias("items"), F.col("r.residual").alias("residuals")))
    lists = lists.withColumn("parts", F.transform("items", lambda i: F.pmod(i, F.lit(parts)).cast("int")))
    # The last item of a list has no partner left.
    sent = lists.withColumn("part", F.explode(F.array_distinct(F.slice("parts", F.lit(1), F.size("parts") - 1))))
    start = F.array_position("parts", F.col("part")).cast("int")
    sent = sent.select("part", F.slice("items", start, F.size("items")).alias("items"),
                       F.slice("residuals", start, F.size("items")).alias("residuals"))
    at_once = max(block_rows * block_rows // 4, 1)

    def run(table: pa.Table) -> pa.Table:
        return _part_sums(table, parts, min_support, at_once)

    kind = resid.schema["itemID"].dataType
    return (sent.groupBy("part").applyInArrow(run, "item1 long, item2 long, support long, sxy double, sxx double, syy double")
            .withColumns({"item1": F.col("item1").cast(kind), "item2": F.col("item2").cast(kind)}))


def _part_sums(table: pa.Table, parts: int, min_support: int, at_once: int) -> pa.Table:
    """Sums over common raters for the items of one part, each with those that follow it in a user's list."""
    lists = table["items"].combine_chunks()
    ends = np.cumsum(pc.list_value_length(lists).to_numpy())
    item = lists.flatten().to_numpy()
    residual = table["residuals"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    own = np.flatnonzero(item % parts == table["part"][0].as_py())
    own = own[np.argsort(item[own], kind="stable")]
    followers = ends[np.searchsorted(ends, own, "right")] - own - 1
    total = np.cumsum(followers)
    ids, code = np.unique(item, return_inverse=True)
    done, begin = [], 0
    while begin < len(own):
        stop = max(int(np.searchsorted(total, total[begin] - followers[begin] + at_once, "right")), begin + 1)
        n = followers[begin:stop]
        one = np.repeat(own[begin:stop], n)
        two = one + 1 + np.arange(len(one)) - np.repeat(np.cumsum(n) - n, n)
        pair = code[one] * len(ids) + code[two]
        order = np.argsort(pair)
        pair = pair[order]
        new = np.flatnonzero(np.append(True, pair[1:] != pair[:-1])[:len(pair)])
        support = np.diff(np.append(new, len(pair)))
        # The first and last item of these rows may have more of them before or after.
        inner = (pair[new] // len(ids) != code[own[begin]]) & (pair[new] // len(ids) != code[own[stop - 1]])
        kept = ~inner | (support >= min_support)
        order, pair, support = order[np.repeat(kept, support)], pair[new[kept]], support[kept]
        if len(pair):
            x, y, new = residual[one[order]], residual[two[order]], np.cumsum(support) - support
            done.append((pair, support, *(np.add.reduceat(c, new) for c in (x * y, x * x, y * y))))
        begin = stop
    pair, support, sxy, sxx, syy = map(np.concatenate, zip(*done)) if done else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)] * 3
    if len(pair):
        order = np.argsort(pair, kind="stable")
        new = np.flatnonzero(np.append(True, np.diff(pair[order]) != 0))
        support, sxy, sxx, syy = (np.add.reduceat(c[order], new) for c in (support, sxy, sxx, syy))
        pair = pair[order][new]
    one, two = ids[pair // len(ids)], ids[pair % len(ids)]
    kept, turned = (support >= min_support) & (one != two), one > two
    return pa.table({"item1": np.minimum(one, two), "item2": np.maximum(one, two), "support": support, "sxy": sxy,
                     "sxx": np.where(turned, syy, sxx), "syy": np.where(turned, sxx, syy)}).filter(pa.array(kept))


def score_sums(sums: DataFrame, shrinkage: float, min_support: int) -> DataFrame:
    """Similarity of item pairs from their (support, sxy, sxx, syy) over common raters."""
    denom = F.sqrt(F.col("sxx") * F.col("syy"))
    sim = (F.col("sxy") / denom) * (F.col("support") - 1) / (F.col("support") - 1 + F.lit(float(shrinkage)))
    return (sums.where((F.col("support") >= min_support) & (denom != 0))
            .select("item1", "item2", F.col("support").cast("bigint"),
                    F.round(sim, SIMILARITY_DECIMALS).alias("similarity")))


def telling_pairs(similarity: DataFrame, k: int, n_items: int) -> tuple[DataFrame, DataFrame]:
    """(item, neighbour, similarity) in both orders, without pairs that can't be among the item's ``k`` best, and
    (item, deg, positive): how many pairs each item has, and how many of them are above 0.

    An item's other items are dealt to ``k`` groups.  The least of the groups' maxima is at most the item's k-th best
    similarity, so what is below it is dropped where it is read.  Items with fewer than ``k`` positive pairs keep all.
    """
    both = (mirror(similarity.select("item1", "item2", "similarity"), "item1", "item2", ["similarity"])
            .select(F.col("item1").alias("item"), F.col("item2").alias("neighbour"), "similarity"))
    maxima = [F.max(F.when(F.pmod("neighbour", F.lit(k)) == g, F.col("similarity"))) for g in range(k)]
    per_item = (both.groupBy("item")
                .agg(F.count(F.lit(1)).alias("deg"), F.count_if(F.col("similarity") > 0).alias("positive"),
                     F.array_min(F.array(*[F.coalesce(m, F.lit(-2.0)) for m in maxima])).alias("least"))
                .checkpoint())
    bounds = per_item.select("item", F.when(F.col("positive") < k, -2.0).otherwise(F.col("least")).alias("least"))
    if n_items <= BROADCAST_ITEMS:
        bounds = F.broadcast(bounds)
    return both.join(bounds, "item").where("similarity >= least").drop("least").checkpoint(), per_item.drop("least")


def item_neighbours(similarity: DataFrame, items: DataFrame, k: int = DEFAULT_NEIGHBOURS) -> DataFrame:
    """(item, rank, neighbour, similarity): each trained item's k best other trained items.

    Items without a stored pair count as similarity 0, so they outrank negative
    pairs.  Instead of scoring all N x N pairs, each item with fewer than k
    positive pairs is padded with the first ``k + deg + 1`` items in id order
    (``deg`` = its stored pairs): after removing itself and its stored partners
    at least k of those remain, and they are exactly the best-ranked zeros.
    """
    # Trained items numbered 1..N by id; the table has one row per trained item.
    ranked = dense_ids(items.select(F.col("itemID").alias("item")), "item", out="item_rank")
    n_items = ranked.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    both, per_item = telling_pairs(similarity, k, n_items)
    needs = (ranked.select("item").join(per_item, "item", "left").fillna(0, ["deg", "positive"])
             .where(F.col("positive") < k))
    pad = (needs
           .withColumn("item_rank", F.explode(F.sequence(
               F.lit(1), F.least(F.lit(n_items), F.lit(k + 1) + F.col("deg")).cast("int"))))
           .join(ranked.select(F.col("item").alias("neighbour"), "item_rank"), "item_rank")
           .where(F.col("neighbour") != F.col("item"))
           .join(both.select("item", "neighbour"), ["item", "neighbour"], "left_anti")
           .select("item", "neighbour", F.lit(0.0).alias("similarity")))
    cand = both.unionByName(pad)
    w = Window.partitionBy("item").orderBy(F.col("similarity").desc(), F.col("neighbour").asc())
    return (cand.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select(F.col("item").cast("int"), F.col("rank").cast("int"),
                    F.col("neighbour").cast("int"), F.col("similarity").cast("double")))


class ItemModel:
    """A fitted item model: biases, pair similarities and neighbour lists, all DataFrames."""

    def __init__(self, mu: float, user_bias: DataFrame, item_bias: DataFrame,
                 similarity: DataFrame, neighbours: DataFrame):
        self.mu = mu
        self.user_bias = user_bias
        self.item_bias = item_bias
        self.similarity = similarity
        self.neighbours = neighbours

    def biases(self) -> DataFrame:
        return biases_table(self.mu, self.user_bias, self.item_bias)


def fit_item_model(train: DataFrame, epochs: int = DEFAULT_EPOCHS, reg_user: float = DEFAULT_REG_USER,
                   reg_item: float = DEFAULT_REG_ITEM, shrinkage: float = DEFAULT_SHRINKAGE,
                   k: int = DEFAULT_NEIGHBOURS, min_support: int = DEFAULT_MIN_SUPPORT,
                   block_rows: int = DEFAULT_BLOCK_ROWS) -> ItemModel:
    """Fit biases, similarities and neighbours once; the similarities, by far the largest table, are written once."""
    mu, bu, bi = fit_biases(train, epochs, reg_user, reg_item)
    sim = TableStore(train.sparkSession).write(
        "item_similarity", item_similarity(residuals(train, mu, bu, bi), shrinkage, min_support, block_rows))
    neigh = item_neighbours(sim, bi.select("itemID"), k).checkpoint(eager=True)
    return ItemModel(mu, bu, bi, sim, neigh)
