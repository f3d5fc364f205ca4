import random

import numpy as np
import pytest

from reelgraph.llm import word_runs


def plain_runs(words, least):
    """Every run by trying all periods in ascending order."""
    out = {}
    for p in range(1, len(words) // 2 + 1):
        k = 0
        while k + p < len(words):
            e = k
            while e + p < len(words) and words[e] == words[e + p]:
                e += 1
            if e - k + p >= max(least, 2 * p):
                out.setdefault((k, e - k + p), p)
            k = e + 1
    return sorted((s, p, n) for (s, n), p in out.items())


def words_of(rng, kind):
    letters = "abc"[:rng.randint(1, 3)] if kind % 3 else "abcdefghijkl"
    words = [rng.choice(letters) for _ in range(rng.randint(0, 60))]
    for _ in range(rng.randint(0, 4)):
        block = [rng.choice("abcdefgh") for _ in range(rng.randint(1, 30))]
        words += (block * 8)[:rng.randint(len(block), 8 * len(block))] + [rng.choice("xyz")]
    return words


@pytest.mark.parametrize("least", [2, 12])
def test_runs_match_all_periods(least):
    rng = random.Random(least)
    texts = [[w.encode() for w in words_of(rng, k)] for k in range(400)] + [[], [b"a"], [b"a"] * 5000]
    for group in (texts[:1], texts[1:200], texts[200:]):
        for words, (runs, left) in zip(group, word_runs.runs_of(group, least)):
            want = plain_runs(words, least) if len(words) < 1000 else [(0, 1, len(words))]
            assert [(r["start"], r["period"], r["length"]) for r in runs] == want
            gone = {k for s, p, n in want for k in range(s + p, s + n)}
            assert left == b" ".join(w for k, w in enumerate(words) if k not in gone)


def test_common_prefixes_match_direct_comparison():
    rng = np.random.default_rng(3)
    ids = np.append(np.tile(rng.integers(0, 2, 90), 6), 9)
    prefixes = word_runs.CommonPrefixes(ids)
    one, two = np.triu_indices(len(ids), 1)
    want = [next(k for k in range(len(ids)) if ids[a + k] != ids[b + k]) for a, b in zip(one, two)]
    assert prefixes.of(one, two).tolist() == want and prefixes.of(two, one).tolist() == want


def test_every_row_gets_a_result(spark):
    rows = [(1, "x " * 20 + "end", 5), (1, None, None), (None, " \n", 5), (2, "Été  été\x0bété\té", 5)]
    got = word_runs.find_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int")).collect()
    assert [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in got] == [
        (1, [(0, 20, 1)], "x end"), (1, [], ""), (None, [], ""), (2, [], "Été été été é")]
    assert word_runs.find_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
