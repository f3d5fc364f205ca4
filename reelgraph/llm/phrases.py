"""Phrases whose words belong together, by Toivonen's sampling method.

1. A sample proposes phrases, size by size, at a lowered threshold.
2. One pass over all documents counts the proposed phrases and their negative border exactly.  The border holds every
   phrase that wasn't proposed although both phrases one word shorter were, so a frequent phrase can only be missed if
   the border holds a frequent one as well.
3. If it does, an expansion pass counts every phrase that the first pass left out and whose parts can all be frequent.
   Phrases that hold a newly found one are counted in the same pass, at every size, so nothing is left open after it.
4. Frequent phrases are scored by their weakest cut and dropped where a longer one explains them.

Tasks know the proposed phrases as a bit table of fixed size.  A clash in it lets a phrase be counted for nothing, so it
costs time but changes no result; counts are those of 64-bit hashes of the words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelgraph.llm.hashing import WordHashes, mix
from reelgraph.llm.repeated_text import portions
from reelgraph.llm.storage import written

#: Most words in a phrase.
LONGEST = 4
#: Characters that end a piece of text; phrases don't cross them.
BREAKS = b".,;:!?\n\x0b\x0c\r"
TO_DOT = bytes.maketrans(BREAKS, b"." * len(BREAKS))
NO_ID = -2**63


def tokens(text: str | None) -> list[bytes]:
    """Words of a text with ASCII letters in lower case, and a dot for the end of each piece."""
    raw = (text or "").encode("utf-8", "surrogatepass").lower().translate(TO_DOT)
    return raw.replace(b".", b" . ").split() + [b"."]


def language(lang: str | None) -> str:
    return "und" if lang is None else lang


def seed(lang: str | None) -> np.uint64:
    """A number that keeps the phrases of each language apart."""
    return np.uint64(xxhash.xxh3_64_intdigest(language(lang).encode(), 7))


def phrase_keys(words: np.ndarray, ends: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each size: the key of the phrase that starts at each word, and whether it lies within one piece."""
    key, whole = words, ~ends
    out = [(mix(key), whole)]
    for size in range(2, LONGEST + 1):
        key = mix(key[:-1] + np.uint64(size)) + words[size - 1:]
        whole = whole[:-1] & ~ends[size - 1:]
        out.append((mix(key), whole))
    return out


class BitTable:
    """A set of keys of which it may wrongly hold some more, in a fixed number of bits."""

    def __init__(self, bits: int) -> None:
        self.slots = np.zeros(1 << (bits - 6), np.uint64)

    def add(self, keys: DataFrame) -> BitTable:
        """Add the `key` column; the bits are joined by Spark, so at most one row for each slot comes back."""
        rows = (keys.groupBy(F.shiftrightunsigned("key", 6).bitwiseAND(F.lit(len(self.slots) - 1)).alias("slot"))
                .agg(F.bit_or(F.expr("shiftleft(1L, cast(key & 63 as int))")).alias("bits")).toArrow())
        self.slots[rows["slot"].to_numpy()] |= rows["bits"].to_numpy().view(np.uint64)
        return self

    def holds(self, keys: np.ndarray) -> np.ndarray:
        slot = (keys >> np.uint64(6)) & np.uint64(len(self.slots) - 1)
        return (self.slots[slot] >> (keys & np.uint64(63))) & np.uint64(1) != 0


def counted(keys: list[tuple[np.ndarray, np.ndarray]], proposed: BitTable, frequent: BitTable | None) -> list[np.ndarray]:
    """For each size, which phrases a pass counts: proposed ones and their border, or what that left out."""
    out = []
    parts = alive = None
    for size, (key, whole) in enumerate(keys, 1):
        first = whole if size == 1 else whole & parts[:-1] & parts[1:]
        parts = first & proposed.holds(key)
        if frequent is None:
            out.append(first)
            continue
        reached = whole if size == 1 else whole & alive[:-1] & alive[1:]
        out.append(reached & ~first)
        alive = np.where(first, frequent.holds(key), reached)
    return out


def _counts(docs: DataFrame, proposed: BitTable, frequent: BitTable | None = None, sizes: tuple[int, ...] = (1, 2, 3, 4)) -> DataFrame:
    """(key, size, n, doc_id, proposed) of the phrases that a pass counts; `doc_id` is one that holds the phrase.

    Rows of size 0 count all words of a language.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        end = np.uint64(hashes[b"."])
        for batch in portions(batches, 1_000_000):
            words = [hashes.of(tokens(text)) for text in batch["text"]]
            lengths = [len(w) for w in words]
            doc = np.repeat(batch["doc_id"].to_numpy(np.int64), lengths)
            seeds = np.array([seed(lang) for lang in batch["lang"]], np.uint64)
            words = np.concatenate(words)
            ends = words == end
            keys = phrase_keys(words + np.repeat(seeds, lengths), ends)
            parts = []
            for size, ((key, _), chosen) in enumerate(zip(keys, counted(keys, proposed, frequent)), 1):
                if size in sizes:
                    at = np.flatnonzero(chosen)
                    at = at[np.argsort(key[at])]
                    first = np.flatnonzero(np.append(True, key[at[1:]] != key[at[:-1]])[:len(at)])
                    n, at = np.diff(np.append(first, len(at))), at[first]
                    parts.append((key[at], np.full(len(at), size), n, doc[at], proposed.holds(key[at])))
            if 1 in sizes and frequent is None:
                key, group = np.unique(np.repeat(seeds, lengths)[~ends], return_counts=True)
                parts.append((key, np.zeros(len(key), int), group, np.zeros(len(key), int), np.ones(len(key), bool)))
            key, size, n, doc, known = map(np.concatenate, zip(*parts))
            yield pd.DataFrame({"key": key.view(np.int64), "size": size, "n": n, "doc_id": doc, "proposed": known})

    return (docs.mapInPandas(run, "key long, size int, n long, doc_id long, proposed boolean")
            .groupBy("key").agg(F.max("size").alias("size"), F.sum("n").alias("n"), F.min("doc_id").alias("doc_id"), F.max("proposed").alias("proposed")))


def _proposals(docs: DataFrame, min_count: int, fraction: float, bits: int) -> BitTable:
    """Phrases that are frequent in a sample, at six tenths of the threshold that its size suggests."""
    sample = written(docs.sample(fraction, seed=1), "sample")
    least = max(2, math.floor(0.6 * min_count * fraction))
    table = BitTable(bits)
    for size in range(1, LONGEST):
        table.add(_counts(sample, table, sizes=(size,)).where((F.col("n") >= least) & (F.col("size") == size)))
    return table


def frequent_phrases(docs: DataFrame, min_count: int, fraction: float, bits: int) -> DataFrame:
    """(key, size, n, doc_id) of every phrase of up to four words that occurs at least `min_count` times."""
    proposed = _proposals(docs, min_count, fraction, bits)
    often = (F.col("n") >= min_count) | (F.col("size") == 0)
    found = written(_counts(docs, proposed).where(often), "phrases")
    if not found.where(~F.col("proposed") & (F.col("size") < LONGEST)).isEmpty():
        more = _counts(docs, proposed, BitTable(bits).add(found)).where(often)
        found = found.union(written(more, "phrases"))
    return found.drop("proposed")


def _with_words(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """Language, text and the keys of all parts of each phrase, read from the document that it names."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        end = np.uint64(hashes[b"."])
        for batch in batches:
            rows = []
            for text, lang, wanted in zip(batch["text"], batch["lang"], batch["wanted"]):
                words, own = tokens(text), seed(lang)
                hashed = hashes.of(words)
                keys = phrase_keys(hashed + own, hashed == end)
                wanted = np.asarray(wanted).view(np.uint64)
                for size in range(2, LONGEST + 1):
                    key, whole = keys[size - 1]
                    at = np.flatnonzero(whole & np.isin(key, wanted))
                    for k in at[np.unique(key[at], return_index=True)[1]].tolist():
                        def part(start: int, length: int) -> int:
                            return int(keys[length - 1][0][k + start].view(np.int64))
                        rows.append((part(0, size), language(lang), int(own.view(np.int64)),
                                     b" ".join(words[k:k + size]).decode("utf-8", "replace"),
                                     [part(0, cut) for cut in range(1, size)],
                                     [part(cut, size - cut) for cut in range(1, size)],
                                     [part(s, n) for n in range(2, size) for s in range(size - n + 1)]))
            yield pd.DataFrame(rows, columns=["key", "lang", "of_lang", "phrase", "heads", "rests", "inside"])

    wanted = phrases.groupBy("doc_id").agg(F.collect_list("key").alias("wanted"))
    return (docs.join(wanted, "doc_id").select("text", "lang", "wanted")
            .mapInPandas(run, "key long, lang string, of_lang long, phrase string, heads array<long>, rests array<long>, inside array<long>")
            .dropDuplicates(["key"]))


def mine_phrases(docs: DataFrame, min_count: int = 30, top: int = 2000, fraction: float = 0.1, filter_bits: int = 26) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the `top` phrases of two to four words of each language.

    `docs` has doc_id, text and lang; other columns are ignored.  A phrase occurs `a` times, at least `min_count`.  Cut
    in two, its parts occur `l` and `r` times, and floor(2000000 a / (l + r)) is the score; the weakest cut counts, the
    earliest of equal ones.  Phrases inside a longer one with at least 80 percent of their count are dropped.  `n`
    counts all words of the language.  Null texts are empty, null languages are `und`, rows count as often as they are
    repeated, whatever their id, and an empty table gives an empty result.
    """
    docs = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text", "lang")
    found = frequent_phrases(docs, min_count, fraction, filter_bits)
    counts = found.where("size > 0").select("key", F.col("n").cast("decimal(20,0)").alias("n"))
    named = written(_with_words(docs, found.where("size > 1")).join(counts.withColumnRenamed("n", "a"), "key"), "named")

    cuts = (named.select("key", "a", F.posexplode(F.arrays_zip("heads", "rests")).alias("cut", "parts"))
            .select("key", "a", "cut", F.col("parts.heads").alias("head"), F.col("parts.rests").alias("rest"))
            .join(counts.toDF("head", "l"), "head").join(counts.toDF("rest", "r"), "rest")
            .withColumn("score", F.expr("(a * 2000000) div (l + r)")))
    weakest = cuts.groupBy("key").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
    longer = named.select(F.explode("inside").alias("key"), F.col("a").alias("longer")).groupBy("key").agg(F.max("longer").alias("longer"))
    totals = found.where("size = 0").select(F.col("key").alias("of_lang"), "n")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (named.join(longer, "key", "left").where("longer is null or 5 * longer < 4 * a")
            .join(weakest, "key").select("lang", "of_lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .join(totals, "of_lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", *[F.col(c).cast("long").alias(c) for c in "alrn"],
                    F.col("score").cast("long").alias("score")))
