"""Near copies by a multi-index Hamming join of MinHash signatures.

1. Each set of word n-grams gets a signature of 40 short numbers; two signatures differ in about as large a share of
   them as the sets do.
2. Signatures are cut into chunks.  By the pigeonhole principle, signatures within the distance threshold have a chunk
   with at most `ERRORS` differing numbers, so every chunk is indexed once for each way to leave that many numbers out.
3. Documents of a shared key are first held against one representative.  This joins large groups of copies without
   comparing their members with each other.
4. What isn't joined yet is compared in blocks, by signature.  At first, each document is held against its nearest one
   of another group only, which joins most of what belongs together.  After that, all pairs of different groups within
   the threshold are compared by sketches of their sets, and those that pass by their full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.llm.components import connected_components
from reelgraph.llm.hashing import WordHashes, mix, shingles
from reelgraph.llm.storage import written

CHUNKS, CHUNK, ERRORS = 10, 4, 1
NUMBERS = CHUNKS * CHUNK
#: Signatures that differ in at most this many numbers share a key.  At a similarity of 0.8 one pair in 27 million
#: shares none.
DISTANCE = CHUNKS * (ERRORS + 1) - 1
_SEEDS = mix(np.arange(1, 2 * NUMBERS + 1, dtype=np.uint64))
_XOR, _FACTORS = _SEEDS[:NUMBERS, None], _SEEDS[NUMBERS:, None] | np.uint64(1)
_TAGS = mix(np.arange(101, 101 + NUMBERS, dtype=np.uint64)).reshape(CHUNKS, CHUNK)
#: Most n-grams in a sketch.
SKETCH = 256
#: Most ids of compared documents that are sent to all tasks, about 64 MB; beyond that their texts are found by a shuffle.
BROADCAST_IDS = 1_000_000


def gram_set(text: str | None, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the text's distinct n-grams; ASCII letters are lower-cased, ASCII white space splits words."""
    return shingles(hashes.of((text or "").encode("utf-8", "surrogatepass").lower().split()), width)


def signature(grams: np.ndarray) -> np.ndarray:
    """16 bits of the smallest of all n-grams in each of 40 pseudo-random orders."""
    least = np.full(NUMBERS, np.uint64(2**64 - 1))
    for k in range(0, len(grams), 4096):
        least = np.minimum(least, ((grams[k:k + 4096] ^ _XOR) * _FACTORS).min(axis=1))
    return (mix(least) >> np.uint64(48)).astype(np.uint16)


def index_keys(numbers: np.ndarray) -> np.ndarray:
    """Keys of a signature: each chunk without each choice of `ERRORS` of its numbers."""
    parts = mix(numbers.reshape(CHUNKS, CHUNK) + _TAGS)
    out = [mix(parts.sum(axis=1) - parts[:, left_out].sum(axis=1) + _TAGS[:, left_out].sum(axis=1))
           for left_out in map(list, combinations(range(CHUNK), ERRORS))]
    return np.concatenate(out)


def sketch(grams: np.ndarray) -> bytes:
    """The start of a sorted set, three bytes for each n-gram."""
    return (grams[:SKETCH] >> np.uint64(40)).astype(">u4").view(np.uint8).reshape(-1, 4)[:, 1:].tobytes()


def promising(one: np.ndarray, two: np.ndarray, sketches: pd.Series, percent: int) -> np.ndarray:
    """Which pairs of sketches may belong to linked sets.

    A sketch is the start of a set in sorted order.  Up to where both sketches reach, the sets are known, which is a
    fair sample of them; a pair is refused five and a half standard deviations below `percent`, and at once if both
    sketches hold their whole sets.
    """
    good = np.zeros(len(one), bool)
    if not len(one):
        return good
    sizes = sketches.map(len).to_numpy() // 3
    starts = np.cumsum(sizes) - sizes
    high, middle, low = np.frombuffer(b"".join(sketches), np.uint8).reshape(-1, 3).T.astype(np.uint32)
    values, ids = np.unique((high << 16) + (middle << 8) + low, return_inverse=True)
    reach = np.where(sizes < SKETCH, len(values), ids[starts + sizes - 1])
    held = np.zeros(len(values), bool)
    order = np.argsort(one, kind="stable")
    for pairs in np.split(order, np.flatnonzero(np.diff(one[order])) + 1):
        a, b = one[pairs[0]], two[pairs]
        own = ids[starts[a]:starts[a] + sizes[a]]
        held[own] = True
        ends = np.cumsum(sizes[b])
        at = np.arange(ends[-1]) + np.repeat(starts[b] - ends + sizes[b], sizes[b])
        end = np.minimum(reach[a], reach[b])
        known = ids[at] <= np.repeat(end, sizes[b])
        shared = np.add.reduceat(known & held[ids[at]], ends - sizes[b], dtype=np.int64)
        union = np.add.reduceat(known, ends - sizes[b], dtype=np.int64) + np.searchsorted(own, end, "right") - shared
        slack = np.where(end < len(values), 5.5 * np.sqrt(union * percent * (100 - percent)), 0)
        good[pairs] = 100 * shared + slack >= percent * union
        held[own] = False
    return good


def linked(one: np.ndarray, two: np.ndarray, percent: int) -> bool:
    """Whether two n-gram sets have at least `percent` of their n-grams in common."""
    if 100 * min(len(one), len(two)) < percent * max(len(one), len(two)):
        return False
    shared = len(one) + len(two) - len(np.union1d(one, two))
    return 100 * shared >= percent * (len(one) + len(two) - shared)


def _signed(docs: DataFrame, width: int) -> DataFrame:
    """(node, doc_id, text_hash, n_shingles, content, signature, sketch, keys); copies in one batch are signed once."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            seen, rows = {b""}, []
            for doc_id, text_hash, text in batch.itertuples(index=False):
                grams = gram_set(text, width, hashes)
                content = xxhash.xxh3_128_digest(grams.tobytes()) if len(grams) else b""
                signed = None, None, None
                if content not in seen:
                    numbers = signature(grams)
                    signed = numbers.tobytes(), sketch(grams), index_keys(numbers).view(np.int64)
                seen.add(content)
                rows.append((doc_id, text_hash, len(grams), content, *signed))
            frame = pd.DataFrame(rows, columns=["doc_id", "text_hash", "n_shingles", "content", "signature", "sketch", "keys"])
            yield frame.astype({"doc_id": "Int64"})

    return (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
            .mapInPandas(run, "doc_id long, text_hash long, n_shingles long, content binary, signature binary, sketch binary, keys array<long>")
            .select(F.monotonically_increasing_id().alias("node"), "*"))


def _confirmed(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose full n-gram sets are linked."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        last, grams = None, None  # rows of one `a` mostly follow each other
        for batch in batches:
            good = []
            for a, one, two in zip(batch["a"], batch["text_a"], batch["text_b"]):
                if a != last:
                    last, grams = a, gram_set(one, width, hashes)
                good.append(linked(grams, gram_set(two, width, hashes), percent))
            yield batch.loc[good, ["a", "b"]]

    pairs = written(pairs, "pairs")
    wanted = nodes.join(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node").select("node", "doc_id", "text_hash")
    wanted = written(wanted, "wanted")
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    texts = written(docs.select(F.col("doc_id").alias("id"), "text")
                    .join(wanted, F.col("id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("text") == F.col("text_hash")))
                    .select("node", "text").dropDuplicates(["node"]), "texts")
    return written(pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")
                   .mapInPandas(run, "a long, b long"), "links")


def _first_shared_key(differ: np.ndarray) -> np.ndarray:
    """Number of the first key that two signatures share, by the places in which they differ."""
    differ = differ.reshape(-1, CHUNKS, CHUNK)
    shared = [~np.delete(differ, left_out, axis=2).any(axis=2) for left_out in map(list, combinations(range(CHUNK), ERRORS))]
    return np.concatenate(shared, axis=1).argmax(axis=1)


def close_pairs(rows: pd.DataFrame, percent: int, nearest: bool) -> pd.DataFrame:
    """(a, b, far): pairs of rows of one block, in different groups, whose signatures are within the threshold.

    Rows have block, crossing, side, slot (the number of the block's key), node, joined, n_shingles, signature and,
    unless `nearest`, sketch.  Rows of a crossing block are only compared with the other side.  A pair is given in the block of its first shared key
    alone.  With `nearest`, each `a` has its closest `b` only, and pairs are given both ways.
    """
    rows = rows.sort_values(["block", "n_shingles"], kind="stable")
    block, crossing, side, slot, node, group, size = (rows[c].to_numpy() for c in ("block", "crossing", "side", "slot", "node", "joined", "n_shingles"))
    numbers = np.frombuffer(b"".join(rows["signature"]), np.uint16).reshape(-1, NUMBERS)
    out = [np.zeros((3, 0), np.int64)]
    at, step = np.arange(len(rows)), 0
    while len(at):
        step += 1
        at = at[at + step < len(rows)]
        at = at[(block[at] == block[at + step]) & (100 * size[at] >= percent * size[at + step])]
        one = at[(group[at] != group[at + step]) & (~crossing[at] | (side[at] != side[at + step]))]
        differ = numbers[one] != numbers[one + step]
        # True is the byte 1, so eight places are added at once.
        far = (differ.view(np.uint64).sum(axis=1) * np.uint64(0x0101010101010101) >> np.uint64(56)).astype(np.int64)
        close = far <= DISTANCE
        close[close] = _first_shared_key(differ[close]) == slot[one[close]]
        out.append(np.stack([one[close], one[close] + step, far[close]]))
    one, two, far = np.concatenate(out, axis=1)
    if not nearest:
        good = promising(one, two, rows["sketch"], percent)
        one, two, far = one[good], two[good], far[good]
    found = pd.DataFrame({"a": node[one], "b": node[two], "far": far})
    if nearest:
        found = pd.concat([found, found.rename(columns={"a": "b", "b": "a"})])
        found = found.sort_values("far", kind="stable").drop_duplicates("a")
    return found[["a", "b", "far"]]


def _open_pairs(shared: DataFrame, nodes: DataFrame, groups: DataFrame, percent: int, nearest: bool, block_rows: int) -> DataFrame:
    """Pairs (a, b) of nodes that share a key, are within the threshold and aren't in one group yet."""
    rows = written(shared.join(groups, "node", "left").select("key", "slot", "node", F.coalesce("component", "node").alias("joined")), "joined")
    mixed = (rows.groupBy("key").agg(F.count("*").alias("n"), F.min("joined").alias("low"), F.max("joined").alias("high"))
             .where("low < high").select("key", F.ceil(F.col("n") / block_rows).cast("int").alias("cuts")))
    # A large key's rows are dealt to sides; each two sides make a block, and so does each side alone.
    rows = (rows.join(mixed, "key").withColumn("side", F.pmod(F.xxhash64("node"), "cuts").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)))
            .select(F.xxhash64("key", F.least("side", "other"), F.greatest("side", "other")).alias("block"),
                    (F.col("side") != F.col("other")).alias("crossing"), "side", "slot", "node", "joined"))
    rows = written(rows, "blocks")
    parts = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(rows.count() / (10 * block_rows)))
    found = (rows.join(nodes.select("node", "n_shingles", "signature", *[] if nearest else ["sketch"]), "node").withColumn("part", F.pmod("block", F.lit(parts)))
             .groupBy("part").applyInPandas(lambda group: close_pairs(group, percent, nearest), "a long, b long, far long"))
    if nearest:
        found = found.groupBy("a").agg(F.min(F.struct("far", "b")).alias("best")).select("a", "best.b")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80, block_rows: int = 2000) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of `docs` (doc_id, text; other columns are ignored).

    Documents are linked when 100 * |A and B| >= percent * |A or B| for their sets of `width`-word n-grams, with
    `percent` at least 80; a text with fewer words is one n-gram, and a null or blank text has none and is linked with
    nothing.  `component_id` is the smallest doc_id reachable over links, and `kept` marks the row that has it.  Rows
    are compared by their texts, whatever their ids: rows that repeat an id are linked like any others, and a null id is
    never the smallest unless its group has no other.
    """
    if percent < 80:
        raise ValueError("signatures are made for similarities of at least 80 percent")
    signed = written(_signed(docs, width), "signatures")
    firsts = signed.where("signature is not null").groupBy("content").agg(F.min("node").alias("first"))
    classes = written(signed.select("node", "doc_id", "n_shingles", "content").join(firsts, "content", "left")
                      .select("node", "doc_id", "n_shingles", F.coalesce("first", "node").alias("first")), "classes")
    nodes = signed.join(firsts.select(F.col("first").alias("node")), "node", "left_semi")

    keyed = nodes.select("node", F.posexplode("keys").alias("slot", "key"))
    common = keyed.groupBy("key").agg(F.min("node").alias("representative"), F.count("*").alias("n")).where("n > 1").drop("n")
    shared = written(keyed.join(common, "key"), "shared")
    star = (shared.where("node <> representative").groupBy("node", "representative").agg(F.count("*").alias("n"))
            .where(f"n >= {CHUNKS // 2}").groupBy("node").agg(F.max(F.struct("n", -F.col("representative"))).alias("best"))
            .select((-F.col("best.col2")).alias("a"), F.col("node").alias("b")))
    links = _confirmed(docs, nodes, star, width, percent)
    for nearest in (True, False):
        found = _open_pairs(shared.drop("representative"), nodes, connected_components(links), percent, nearest, block_rows)
        links = links.union(_confirmed(docs, nodes, found, width, percent))
    groups = connected_components(links).withColumnRenamed("node", "first")
    rows = classes.join(groups, "first", "left").withColumn("group", F.coalesce("component", "first"))
    smallest = rows.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return (rows.join(smallest, "group")
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))
