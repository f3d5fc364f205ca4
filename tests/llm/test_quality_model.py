import random

import numpy as np

from reelgraph.llm.hashing import WordHashes
from reelgraph.llm.quality_model import BINS, FactorisationMachine, fit_quality, score_quality, text_features


def test_linear_time_score_equals_the_sum_over_all_pairs():
    model = FactorisationMachine(np.sort(np.random.default_rng(1).random((14, BINS - 1)), axis=1), rank=3)
    found = [text_features(text, WordHashes()) for text in ("one two two three", "", "ONE #1")]
    rows = model.batch(found, [[5], [5], [9]])
    got, ends = model.logits(rows)[0], [*rows.starts[1:], len(rows.slots)]
    for score, start, end in zip(got, rows.starts, ends):
        weights, factors = model.table[:, 0], model.table[:, 1:]
        slots, x = rows.slots[start:end], rows.values[start:end]
        want = (weights[slots] * x).sum() + sum(factors[slots[i]] @ factors[slots[j]] * x[i] * x[j]
                                                for i in range(len(x)) for j in range(i))
        assert abs(score - want) < 1e-5


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(3)  # made-up texts: bad ones repeat words or are full of symbols
    words = ["river", "stone", "walks", "under", "green", "light", "quiet", "seven", "paper", "north"]

    def text(good):
        chosen = rng.choices(words, k=rng.randint(20, 60))
        return " ".join(chosen if good else [w + "$$" for w in chosen] if rng.random() < 0.5 else sorted(chosen)) + "."

    rows = [(k, text(k % 3 > 0), "clash") for k in range(600)] + [(600, None, None), (601, "", ""), (601, "", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(400)] + [(None, 1), (5, None), (600, 7)],
                                   "doc_id long, quality int")
    scores = score_quality(docs, fit_quality(docs, labels)).collect()
    assert len(scores) == len(rows) and all(0 <= r.score <= 1 for r in scores)
    held_out = [(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in scores if 400 <= r.doc_id < 600]
    assert sum(held_out) >= 0.97 * len(held_out)


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "a", 3), (2, None, None)], "doc_id long, text string, n_chars long")
    model = fit_quality(docs, docs.selectExpr("doc_id", "1 as quality").limit(0), ("n_chars",))
    assert score_quality(docs, model, ("n_chars",)).count() == 2
    assert score_quality(docs.limit(0), model, ("n_chars",)).count() == 0
