"""Search of training text for benchmark items: every passage queries a BM25 index of the items.

The inverted index holds each word's items with their BM25 impact as a share of the item's own total, so 1 means
that a passage holds all of the item.  Block-max WAND returns every item above the threshold, and the item's
question and answer must then both overlap with the passage.

Word frequencies and the mean length are those of the whole benchmark, and an item is searched in passages that fit its
own length.  A verdict therefore depends on the document, the item and the benchmark, not on how the items are sharded.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.llm.storage import written

WORD = re.compile(r"\w+")
HITS = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double, first_word long, last_word long"


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """Lower-case words before and in the last sentence; a single sentence is cut after two thirds of its words."""
    sentences = [w for part in re.split(r"[.!?\n]+", text.lower()) if (w := WORD.findall(part))]
    if len(sentences) > 1:
        return [w for s in sentences[:-1] for w in s], sentences[-1]
    words = sentences[0] if sentences else []
    cut = max(1, 2 * len(words) // 3)
    return words[:cut], words[cut:]


def overlap(part: list[str], passage: list[str]) -> float:
    """Share of the part's word pairs found in the passage; of its words if it has only one, 1 for no words."""
    width = min(2, len(part))
    if not width:
        return 1.0
    runs = set(zip(*[part[k:] for k in range(width)]))
    return len(runs & set(zip(*[passage[k:] for k in range(width)]))) / len(runs)


def passage_step(words: int) -> int:
    """Half the length of the passages that an item of so many words is searched in: a power of two, 64 at least."""
    return max(64, 1 << (words - 1).bit_length())


class ItemIndex:
    """Inverted index of test items (item_id, text) that have words.

    `held` says how many of the benchmark's `n_items` items hold each word; `mean` is the mean number of words of an item.
    """

    def __init__(self, items: list[tuple[int, str]], threshold: float, held: dict[str, int], n_items: int, mean: float,
                 block: int = 64, k1: float = 1.2, b: float = 0.75) -> None:
        self.items = [(item_id, *question_and_answer(text)) for item_id, text in items]
        self.threshold = threshold
        bags = [Counter(q + a) for _, q, a in self.items]
        self.terms = {word: k for k, word in enumerate(dict.fromkeys(word for bag in bags for word in bag))}
        postings: list[list[tuple[int, float]]] = [[] for _ in self.terms]
        needed = []
        self.rest = np.zeros(len(bags))
        for item, bag in enumerate(bags):
            norm = k1 * (1 - b + b * sum(bag.values()) / mean)
            impact = {w: math.log(1 + (n_items - held[w] + 0.5) / (held[w] + 0.5)) * n * (k1 + 1) / (n + norm)
                      for w, n in bag.items()}
            total = sum(impact.values())
            left = 1.0
            for word in sorted(impact, key=lambda w: (held[w], w)):
                share = impact[word] / total
                postings[self.terms[word]].append((item, share))
                # A passage without any of the rarest words, up to here, can't reach half the threshold.
                if left >= threshold / 2:
                    needed.append((self.terms[word], item, share))
                    left -= share
            self.rest[item] = left
        self.postings = [(np.array([i for i, _ in p]), np.array([s for _, s in p])) for p in postings]
        self.tops = [float(s.max()) for _, s in self.postings]
        self.blocks = [{int(k): float(s[i // block == k].max()) for k in np.unique(i // block)} for i, s in self.postings]
        self.block = block
        needed.sort()
        self.rare_item = np.array([i for _, i, _ in needed], np.int64)
        self.rare_share = np.array([s for _, _, s in needed])
        counts = np.bincount([t for t, _, _ in needed], minlength=len(self.terms)) if needed else np.zeros(len(self.terms), np.int64)
        self.rare_start, self.rare_count = np.cumsum(counts) - counts, counts

    def search(self, terms: list[int]) -> list[tuple[int, float]]:
        """Every (item, score) at or above the threshold for a passage's distinct terms, by block-max WAND."""
        found = []
        lists = [[self.postings[t][0], self.postings[t][1], 0, t] for t in terms]
        while True:
            lists = [x for x in lists if x[2] < len(x[0])]
            lists.sort(key=lambda x: x[0][x[2]])
            bound, pivot = 0.0, None
            for k, x in enumerate(lists):
                bound += self.tops[x[3]]
                if bound >= self.threshold - 1e-9:
                    pivot = k
                    break
            if pivot is None:
                return found
            item = lists[pivot][0][lists[pivot][2]]
            while pivot + 1 < len(lists) and lists[pivot + 1][0][lists[pivot + 1][2]] == item:
                pivot += 1
            block = int(item) // self.block
            if sum(self.blocks[x[3]].get(block, 0.0) for x in lists[:pivot + 1]) < self.threshold - 1e-9:
                # No item of this block can reach the threshold before the next list joins in.
                target = (block + 1) * self.block
                if pivot + 1 < len(lists):
                    target = min(target, lists[pivot + 1][0][lists[pivot + 1][2]])
            elif lists[0][0][lists[0][2]] == item:
                score = sum(x[1][x[2]] for x in lists[:pivot + 1])
                if score >= self.threshold - 1e-9:
                    found.append((int(item), float(score)))
                target = item + 1
            else:
                target = item
            for x in lists[:pivot + 1]:
                x[2] += int(np.searchsorted(x[0][x[2]:], target))

    def passages(self, words: np.ndarray, step: int) -> np.ndarray:
        """Passages, of 2 * step words from every step-th word on, that may reach the threshold for some item.

        Only the rare words of each item are added up; with all its other words a passage must reach the threshold.
        """
        at = np.flatnonzero(words >= 0)
        at = at[self.rare_count[words[at]] > 0]
        if not len(at):
            return at
        terms = words[at]
        keys = np.unique(np.concatenate([at // step, np.maximum(at // step - 1, 0)]) * len(self.terms) + np.tile(terms, 2))
        passage, terms = keys // len(self.terms), keys % len(self.terms)
        n = self.rare_count[terms]
        entry = np.repeat(self.rare_start[terms] - np.cumsum(n) + n, n) + np.arange(n.sum())
        pair, which = np.unique(np.repeat(passage, n) * len(self.items) + self.rare_item[entry], return_inverse=True)
        reach = np.bincount(which, self.rare_share[entry]) + self.rest[pair % len(self.items)]
        return np.unique(pair[reach >= self.threshold - 1e-9] // len(self.items))


def _matches(docs: DataFrame, indexes: dict[int, ItemIndex], question: float, answer: float) -> DataFrame:
    """Hits of every index, given by the step of its passages."""
    shared = docs.sparkSession.sparkContext.broadcast(indexes)

    def hits(index: ItemIndex, step: int, words: list[str]) -> Iterator[tuple]:
        terms = np.fromiter(map(index.terms.get, words, repeat(-1)), np.int64, len(words))
        best: dict[int, tuple] = {}
        for passage in index.passages(terms, step).tolist():
            first, last = passage * step, min((passage + 2) * step, len(words))
            distinct = np.unique(terms[first:last])
            for item, score in index.search(distinct[distinct >= 0].tolist()):
                item_id, q, a = index.items[item]
                q, a = overlap(q, words[first:last]), overlap(a, words[first:last])
                if q >= question and a >= answer and (score, q, a) > best.get(item, (0,))[:3]:
                    best[item] = (score, q, a, first, last)
        return ((index.items[item][0], *hit) for item, hit in sorted(best.items()))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = WORD.findall((text or "").lower())
                rows += [(doc_id, *hit) for step, index in shared.value.items() for hit in hits(index, step, words)]
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in HITS.split(", ")])

    return docs.select("doc_id", "text").mapInPandas(run, HITS)


def _with_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        words = batch["text"].str.lower().map(WORD.findall)
        yield batch.assign(n_words=words.map(len), words=words.map(lambda w: sorted(set(w))))


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.6, question: float = 0.6,
               answer: float = 0.5, shard_chars: int = 8_000_000) -> DataFrame:
    """One row for each document and benchmark item whose question and answer the document's text holds.

    `threshold` is the least BM25 score as a share of the item's own; `question` and `answer` the least shares of
    their word pairs found in the same passage, whose words `first_word` to `last_word` (end exclusive) are the best
    match.  Null or wordless texts match nothing.  The benchmark (item_id, text) is searched in shards of about
    `shard_chars` characters, each broadcast, so a benchmark of any size fits; the documents are read once for each.
    """
    items = written(benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text")
                    .mapInPandas(_with_words, "item_id long, text string, n_words long, words array<string>").where("n_words > 0"), "items")
    total, mean, chars = items.agg(F.count("*"), F.avg("n_words"), F.sum(F.length("text") + 50)).first()
    held = written(items.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n")), "held")
    shards = max(1, math.ceil((chars or 0) / shard_chars))
    found = None
    for shard in range(shards):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)) == shard)
        frequency = dict(held.join(own.select(F.explode("words").alias("word")), "word", "left_semi").collect())
        by_step = defaultdict(list)
        for item_id, text, n_words in sorted(own.select("item_id", "text", "n_words").collect(), key=lambda r: (r[0] is None, r)):
            by_step[passage_step(n_words)].append((item_id, text))
        indexes = {step: ItemIndex(part, threshold, frequency, total, mean) for step, part in sorted(by_step.items())}
        part = _matches(docs, indexes, question, answer)
        found = part if found is None else found.union(part)
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs`, all columns, whose doc_id holds no benchmark item."""
    leaked = find_leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)
