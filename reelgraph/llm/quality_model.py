"""Text quality scores by a factorisation machine.

A text's features are its hashed words, its structure (shares of symbols, capitals, digits, repeated lines and words,
and the like, each cut into bins) and any metadata columns.  Every pair of features interacts through low-rank factors;
the sum-of-squares identity scores all pairs in time linear in the number of features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelgraph.llm.hashing import WordHashes, mix

BITS = 16
BINS = 16
SYMBOLS = np.frombuffer(b"#*$%&|<>{}[]=_~^@\\/", np.uint8)
SENTENCE_ENDS = np.frombuffer(b".!?:;,", np.uint8)


def structure(text: bytes, words: list[bytes], distinct: int) -> list[float]:
    """Numbers that describe a text's shape; 0 wherever there is nothing to divide by."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size, n = max(len(text), 1), max(len(words), 1)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return [np.log1p(len(text)), np.log1p(len(words)), len(text) / n, counts[SYMBOLS].sum() / n, counts[33] / n,
            counts[SENTENCE_ENDS].sum() / n, counts[65:91].sum() / size, counts[48:58].sum() / size,
            counts[128:].sum() / size, distinct / n, len(set(lines)) / max(len(lines), 1), len(lines) / n,
            max(map(len, words), default=0) / 100, sum(map(bytes.__eq__, words, words[1:])) / n]


def text_features(text: str | None, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray, list[float]]:
    """Hashed words, their weights (of square sum 1) and the structure of a whole text."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.lower().split()
    slots, counts = np.unique(hashes.of(words) >> np.uint64(64 - BITS), return_counts=True)
    weights = np.log1p(counts)
    return slots.astype(np.int64), weights / max(np.sqrt((weights ** 2).sum()), 1e-9), structure(raw, words, len(slots))


@dataclass
class Batch:
    """Sparse rows: feature `slots` and `values`, with the first position of each row in `starts`."""
    slots: np.ndarray
    values: np.ndarray
    starts: np.ndarray

    def take(self, rows: np.ndarray) -> Batch:
        ends = np.append(self.starts[1:], len(self.slots))
        sizes = (ends - self.starts)[rows]
        starts = np.cumsum(sizes) - sizes
        at = np.repeat(self.starts[rows] - starts, sizes) + np.arange(sizes.sum())
        return Batch(self.slots[at], self.values[at], starts)


@dataclass
class FactorisationMachine:
    """Weights and factors of all feature slots, and the bin edges of the structure numbers."""
    edges: np.ndarray
    rank: int = 8
    bias: float = 0.0
    table: np.ndarray = field(default=None)  # a column of weights, then `rank` columns of factors

    def __post_init__(self) -> None:
        slots = (1 << BITS) + len(self.edges) * BINS + (1 << 12)
        if self.table is None:
            self.table = np.random.default_rng(0).normal(0, 0.05, (slots, self.rank + 1)).astype(np.float32)
            self.table[:, 0] = 0

    def batch(self, texts: list[tuple], metadata: list[list[int]]) -> Batch:
        slots, values = [], []
        bins = (1 << BITS) + np.arange(len(self.edges)) * BINS
        for (words, weights, shape), extra in zip(texts, metadata):
            own = bins + [np.searchsorted(e, x, "right") for e, x in zip(self.edges, shape)]
            extra = (1 << BITS) + len(self.edges) * BINS + np.array(extra, np.int64)
            slots.append(np.concatenate([words, own, extra]))
            values.append(np.concatenate([weights, np.full(len(own) + len(extra), 0.5)]))
        sizes = np.array([len(s) for s in slots])
        return Batch(np.concatenate(slots), np.concatenate(values).astype(np.float32), np.cumsum(sizes) - sizes)

    def logits(self, rows: Batch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores before the logistic function, with the terms and their sums for each row."""
        terms = self.table[rows.slots] * rows.values[:, None]
        sums = np.add.reduceat(terms, rows.starts)
        squares = np.add.reduceat((terms[:, 1:] ** 2).sum(1), rows.starts)
        return self.bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(1) - squares), terms, sums

    def probabilities(self, rows: Batch) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(rows)[0].astype(float), -30, 30)))

    def fit(self, rows: Batch, labels: np.ndarray, epochs: int = 12, size: int = 128, rate: float = 0.05,
            decay: float = 1e-4, bad_weight: float = 3.0) -> None:
        """Logistic loss by stochastic gradient steps, each slot's scaled by its own past gradients.

        An error on a bad text counts `bad_weight` times, as bad texts are fewer and cost more when kept.
        """
        past = np.full(self.table.shape, 1e-3, np.float32)
        random = np.random.default_rng(0)
        share = min(max(labels.mean(), 0.01), 0.99)
        self.bias = float(np.log(share / (1 - share)))
        for _ in range(epochs):
            order = random.permutation(len(labels))
            for at in range(0, len(order), size):
                chosen = order[at:at + size]
                part = rows.take(chosen)
                logits, terms, sums = self.logits(part)
                error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels[chosen]) / len(chosen)
                error *= np.where(labels[chosen] == 0, bad_weight, 1.0)
                each = np.repeat(np.arange(len(chosen)), np.diff(np.append(part.starts, len(part.slots))))
                slope = sums[each] - terms
                slope[:, 0] = 1
                slope *= (error[each] * part.values)[:, None]
                slots, which = np.unique(part.slots, return_inverse=True)
                gradient = np.stack([np.bincount(which, column, len(slots)) for column in slope.T], 1)
                gradient += decay * self.table[slots]
                past[slots] += gradient ** 2
                self.table[slots] -= rate * gradient / np.sqrt(past[slots])


def _metadata(batch: pd.DataFrame, columns: list[str]) -> list[list[int]]:
    """A slot for each metadata value; numbers share one for each power of two, nulls are a value of their own."""
    out = [[] for _ in range(len(batch))]
    for k, name in enumerate(columns):
        for row, value in zip(out, batch[name]):
            if isinstance(value, (int, float)):
                value = -1 if value != value else int(abs(value)).bit_length()
            hashed = WordHashes()[f"{k} {value}".encode()]
            row.append(int(mix(np.array([hashed], np.uint64))[0] >> np.uint64(52)))
    return out


def fit_quality(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = (), sample: int = 10_000) -> FactorisationMachine:
    """Train on at most `sample` labelled documents, chosen by a hash of their ids.

    `labels` has doc_id and quality (1: good, 0: bad); other values and null ids are ignored.  Without labels of both
    kinds the model gives every text the share of good ones, or one half.
    """
    chosen = (labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    fields = [F.col(name).alias(f"meta{k}") for k, name in enumerate(metadata)]
    rows = docs.select("doc_id", "text", *fields).join(F.broadcast(chosen), "doc_id")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            found = [text_features(text, hashes) for text in batch["text"]]
            yield pd.DataFrame({"slots": [s.astype(np.int32) for s, _, _ in found],
                                "weights": [w.astype(np.float32) for _, w, _ in found],
                                "shape": [np.array(x, float) for _, _, x in found],
                                "extra": _metadata(batch, [f"meta{k}" for k in range(len(metadata))]),
                                "label": batch["label"]})

    got = rows.mapInPandas(run, "slots array<int>, weights array<float>, shape array<double>, extra array<int>, "
                                "label int").toPandas()
    if not len(got):
        return FactorisationMachine(np.zeros((len(structure(b"", [], 0)), BINS - 1)))
    shape = np.stack(got["shape"])
    model = FactorisationMachine(np.quantile(shape, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T)
    texts = list(zip(got["slots"], got["weights"], got["shape"]))
    model.fit(model.batch(texts, got["extra"].tolist()), got["label"].to_numpy(float))
    return model


def score_quality(docs: DataFrame, model: FactorisationMachine, metadata: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, score) for every row of `docs`: the probability, by its whole text, that it is good.

    Null and empty texts are scored by their (empty) structure; repeated rows are scored one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = [F.col(name).alias(f"meta{k}") for k, name in enumerate(metadata)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, model = WordHashes(), shared.value
        for batch in batches:
            scores = []
            for at in range(0, len(batch), 256):
                part = batch.iloc[at:at + 256]
                extra = _metadata(part, [f"meta{k}" for k in range(len(metadata))])
                scores.append(model.probabilities(model.batch([text_features(t, hashes) for t in part["text"]], extra)))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": np.concatenate(scores) if scores else []})

    return docs.select("doc_id", "text", *fields).mapInPandas(run, "doc_id long, score double")
