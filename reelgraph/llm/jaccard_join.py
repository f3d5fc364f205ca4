"""Exact n-gram Jaccard join of all documents, as a blocked product of the document by n-gram incidence matrix.

1. Each document becomes its set of word n-grams.  The n-gram space is cut into column blocks, more than two
   linked documents can differ in, so linked documents agree on at least one whole block; a hash of each such
   block is a signature.  Documents that share a signature are candidates; equal sets are merged beforehand.
2. Candidates are gathered into row blocks of bounded size, and pairs of row blocks are multiplied column block by
   column block.  Overlap counts accumulate, and pairs that can no longer reach the overlap which their two sizes
   demand are dropped.
3. The links found, at most a spanning forest from each pair of row blocks, are joined into components.

No step caps partners or candidates, so no link between two different texts is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelgraph.llm.components import connected_components
from reelgraph.llm.hashing import WordHashes, mix, shingles
from reelgraph.llm.storage import written

#: Upper ends of the classes of set sizes; sets of one class share the cut of the n-gram space.
CLASS_ENDS = np.unique(np.ceil(8 * 1.4 ** np.arange(90))).astype(np.int64)


def shingle_set(text: str | None, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the text's distinct n-grams; ASCII letters are lower-cased, ASCII white space splits words."""
    return shingles(hashes.of((text or "").encode("utf-8", "surrogatepass").lower().split()), width)


def signatures(grams: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of whole column blocks such that any two sets linked at `percent` share at least one.

    Linked sets of sizes a and b differ in at most (100-p)(a+b)/(100+p) n-grams, so at most that many blocks differ.
    Each set therefore needs only one block more than that, taken in an order that depends on a block's content
    alone: full blocks first, as they are the most telling.  There are half as many blocks again as that, so that empty
    and nearly empty ones, which unrelated sets have in common, are left out.
    """
    n = len(grams)
    if not n:
        return grams
    own = int(np.searchsorted(CLASS_ENDS, n))
    out = []
    hashed = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams))])
    for size_class in (own, own + 1):
        end = int(CLASS_ENDS[size_class])
        if size_class > own and n * 100 < percent * (int(CLASS_ENDS[own]) + 1):
            break  # too small for any partner in the next class
        blocks = 3 * ((100 - percent) * 2 * end // (100 + percent) + 1) // 2 + 4
        edges = np.searchsorted(grams, np.arange(1, blocks, dtype=np.uint64) * np.uint64(2**64 // blocks))
        edges = np.concatenate([[0], edges, [n]])
        counts = np.diff(edges)
        sums = hashed[edges[1:]] - hashed[edges[:-1]]
        tag = np.arange(blocks, dtype=np.uint64) + np.uint64(size_class << 40)
        sums = mix(sums + mix(tag))
        partner = min(end, n * 100 // percent)
        needed = (100 - percent) * (n + partner) // (100 + percent) + 1
        out.append(sums[np.lexsort((sums, -counts))[:needed]])
    return np.concatenate(out)


def linked_pairs(sets: list[np.ndarray], percent: int, columns: int = 4096) -> np.ndarray:
    """Index pairs (i < j) of `sets` whose Jaccard similarity is at least `percent`."""
    sizes = np.array([len(s) for s in sets], np.int64)
    rows = np.repeat(np.arange(len(sets)), sizes)
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held > 1
    place = np.cumsum(shared) - 1
    rows, column = rows[shared[column]], place[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    # 100 * overlap >= percent * (a + b - overlap)
    need = -(-percent * (sizes[:, None] + sizes[None, :]) // (100 + percent))
    left = np.bincount(rows, minlength=len(sets))
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    alive = np.triu(need <= np.minimum(left[:, None], left[None, :]), 1)
    for start in range(0, int(shared.sum()), columns):
        a, b = np.searchsorted(column, [start, start + columns])
        live = np.flatnonzero(alive.any(0) | alive.any(1))
        if not len(live):
            break
        index = np.full(len(sets), -1)
        index[live] = np.arange(len(live))
        use = index[rows[a:b]] >= 0
        block = np.zeros((len(live), columns), np.float32)
        block[index[rows[a:b][use]], column[a:b][use] - start] = 1
        overlap[np.ix_(live, live)] += block @ block.T
        left = left - np.bincount(rows[a:b], minlength=len(sets))
        alive &= overlap + np.minimum(left[:, None], left[None, :]) >= need
    return np.argwhere(alive)


def spanning_forest(pairs: np.ndarray, n: int) -> list[tuple[int, int]]:
    """The pairs that first connect two groups of the indices 0..n-1."""
    parent = list(range(n))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    kept = []
    for a, b in pairs.tolist():
        if (x := root(a)) != (y := root(b)):
            parent[y] = x
            kept.append((a, b))
    return kept


def _sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, content, signatures); copies within one batch carry their signatures once."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            seen, rows = set(), []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                grams = shingle_set(text, width, hashes)
                content = xxhash.xxh3_128_digest(grams.tobytes())
                signs = grams[:0] if content in seen else signatures(grams, percent)
                seen.add(content)
                rows.append((doc_id, len(grams), content, signs.view(np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "content", "signatures"])
    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, n_shingles long, content binary, signatures array<long>")


def _row_blocks(members: DataFrame, block_docs: int, block_grams: int) -> DataFrame:
    """(doc_id, pair): the pairs of row blocks each candidate takes part in.

    Small groups of candidates are one block.  Larger ones are cut by size, as sizes must be close, and then
    at random; a pair of blocks is made only if some of their sizes can match.
    """
    total = members.groupBy("component").agg(F.count("*").alias("docs"), F.sum("n_shingles").alias("grams"))
    small = (F.col("docs") <= block_docs) & (F.col("grams") <= block_grams)
    members = members.join(total.select("component", small.alias("small")), "component")
    members = members.withColumn("band", F.when(F.col("small"), 0).otherwise(F.col("size_band"))).drop("size_band")
    bands = members.groupBy("component", "band").agg(
        F.ceil(F.greatest(F.count("*") / block_docs, F.sum("n_shingles") / block_grams)).cast("int").alias("cuts"))
    near = (bands.select("component", F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1)).alias("band"),
                         F.struct(F.col("band").alias("other"), "cuts").alias("near"))
            .groupBy("component", "band").agg(F.collect_list("near").alias("near")))
    own = F.filter("near", lambda x: x["other"] == F.col("band"))[0]["cuts"]
    members = (members.join(near, ["component", "band"])
               .withColumn("cut", F.pmod(F.xxhash64("doc_id"), own).cast("int"))
               .select("doc_id", "component", "band", "cut", F.explode("near").alias("near")))
    members = members.select("doc_id", "component", F.struct("band", "cut").alias("mine"),
                             F.explode(F.transform(F.sequence(F.lit(0), F.col("near.cuts") - 1),
                                                   lambda c: F.struct(F.col("near.other").alias("band"), c.alias("cut")))).alias("with"))
    return members.select("doc_id", F.struct("component", F.least("mine", "with").alias("first"),
                                             F.greatest("mine", "with").alias("second")).alias("pair"))


def jaccard_components(docs: DataFrame, width: int = 5, percent: int = 80, block_docs: int = 500,
                       block_grams: int = 1_000_000, broadcast_ids: int = 4_000_000) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of `docs` (doc_id, text; other columns are ignored).

    Documents are linked when 100 * |A and B| >= percent * |A or B| for their sets of `width`-word n-grams; a text
    with fewer words is one n-gram, and a null or blank text has none and is linked with nothing.  `component_id`
    is the smallest doc_id reachable over links.  Rows that repeat a doc_id should not differ in text.  The ids of
    candidates are broadcast up to `broadcast_ids` of them and shuffled beyond.
    """
    sets = written(_sets(docs, width, percent), "shingles")
    firsts = sets.where("n_shingles > 0").groupBy("content").agg(F.min("doc_id").alias("first"))
    classes = written(sets.select("doc_id", "n_shingles", "content").join(firsts, "content", "left")
                      .select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first")), "classes")

    by_sign = Window.partitionBy("sign").orderBy("doc_id")
    edges = (sets.select("doc_id", F.explode("signatures").alias("sign"))
             .select(F.first("doc_id").over(by_sign).alias("a"), F.col("doc_id").alias("b"))
             .where("a <> b").distinct())
    firsts_of = classes.select("doc_id", "first").distinct()
    edges = (edges.join(firsts_of.toDF("a", "x"), "a").join(firsts_of.toDF("b", "y"), "b")
             .select(F.col("x").alias("a"), F.col("y").alias("b")))
    # A band spans the sizes that one set can be linked to, so linked sets are at most one band apart.
    band = F.floor(F.log("n_shingles") / F.log(F.lit(100.0 / percent)) * (1 - 1e-9)).cast("int")
    members = (connected_components(edges).withColumnRenamed("node", "doc_id")
               .join(classes.select("doc_id", "n_shingles").distinct(), "doc_id").withColumn("size_band", band))
    blocks = written(_row_blocks(members, block_docs, block_grams), "blocks")

    def multiply(batch: pd.DataFrame) -> pd.DataFrame:
        hashes = WordHashes()
        ids = batch["doc_id"].to_numpy()
        grams = [shingle_set(text, width, hashes) for text in batch["text"]]
        kept = spanning_forest(linked_pairs(grams, percent), len(ids))
        return pd.DataFrame([(ids[i], ids[j]) for i, j in kept], columns=["a", "b"]).astype("int64")

    wanted = blocks.select("doc_id").distinct()
    if wanted.count() <= broadcast_ids:  # then only the candidates' texts are shuffled
        wanted = F.broadcast(wanted)
    texts = docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    links = texts.join(blocks, "doc_id").groupBy("pair").applyInPandas(multiply, "a long, b long")
    components = connected_components(links)
    return (classes.join(components.withColumnRenamed("node", "first"), "first", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id")))


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of `docs`, all columns, whose doc_id is the smallest of its group of near copies."""
    copies = jaccard_components(docs, width, percent).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
