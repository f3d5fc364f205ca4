"""Benchmark search against exhaustive scores; the items and documents are made up for the test."""

import math
import random
from collections import Counter

import pytest

from reelgraph.llm import decontaminate
from reelgraph.llm.decontaminate import WORD, overlap, passage_step, question_and_answer

VOCABULARY = [a + b for a in ("ri", "sto", "wal", "gre", "qui", "pa", "clo", "fie", "ne", "mu") for b in ("ver", "ne", "ks", "en", "et", "per", "ud", "ld")]


def prose(rng, n):
    return " ".join(rng.choices(VOCABULARY, weights=range(1, len(VOCABULARY) + 1), k=n))


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(21)
    items = [(k, f"{prose(rng, rng.choice([3, 8, 30]))}. {prose(rng, rng.choice([1, 5, 12]))}.") for k in range(300)]
    items += [(400 + k, f"{prose(rng, 150 * k)}. {prose(rng, 20)}.") for k in (1, 2, 4)]  # far longer than the others
    items += [(500, None), (501, "?!"), (7, items[7][1])]
    docs = [(900, None), (901, ""), (902, prose(rng, 3000))]
    for k in range(80):
        words = rng.choice(items[:303])[1].split()
        for _ in range(rng.randrange(1 + len(words) // 2)):  # partly reworded
            words[rng.randrange(len(words))] = rng.choice(VOCABULARY)
        docs.append((k, f"{prose(rng, rng.randrange(200))} {' '.join(words)} {prose(rng, rng.randrange(100))}"))
    return docs, items


def exhaustive(docs, items, threshold=0.6, question=0.6, answer=0.5):
    """(doc_id, item_id) pairs by scoring every passage for every item."""
    parts = [(i, *question_and_answer(t)) for i, t in items if t and WORD.search(t)]
    held = Counter(w for _, q, a in parts for w in set(q + a))
    mean = sum(len(q + a) for _, q, a in parts) / len(parts)
    found = set()
    for item_id, q, a in parts:
        step, norm = passage_step(len(q + a)), 1.2 * (0.25 + 0.75 * len(q + a) / mean)
        impact = {w: math.log(1 + (len(parts) - held[w] + 0.5) / (held[w] + 0.5)) * n * 2.2 / (n + norm) for w, n in Counter(q + a).items()}
        for doc_id, text in docs:
            words = WORD.findall((text or "").lower())
            for first in range(0, len(words), step):
                passage = words[first:first + 2 * step]
                score = sum(impact.get(w, 0) for w in set(passage)) / sum(impact.values())
                if score >= threshold - 1e-9 and overlap(q, passage) >= question and overlap(a, passage) >= answer:
                    found.add((doc_id, item_id))
    return found


@pytest.mark.parametrize("shard_chars", [8_000_000, 6_000])
def test_verdicts_equal_exhaustive_scores_for_any_shards(spark, tables, shard_chars):
    docs, items = tables
    found = decontaminate.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id long, text string"), shard_chars=shard_chars).collect()
    want = exhaustive(docs, items)
    assert 40 < len(want) and {(r.doc_id, r.item_id) for r in found} == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text", "kept")], "doc_id long, text string, words string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.drop_leaks(docs, none).collect() == docs.collect()
    assert decontaminate.find_leaks(docs.limit(0), none).count() == 0
