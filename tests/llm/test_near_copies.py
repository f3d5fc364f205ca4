import random

import numpy as np
import pytest

from reelgraph.llm import near_copies

ROW = "doc_id long, text string, component_id string, node int"
WORDS = ["river", "stone", "walks", "under", "green", "light", "quiet", "seven", "paper", "north", "cloud", "field"]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "ly", "er"]) for _ in range(n))


def all_pairs(rows, width, percent):
    """{row number: (set size, smallest id of its group)} by comparing every two texts."""
    sets = []
    for _, text, *_ in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[k:k + width]) for k in range(max(len(words) - width + 1, min(len(words), 1)))})
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    ids = {g: min((rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None), default=None) for g in group}
    return [(len(s), ids[g]) for s, g in zip(sets, group)]


@pytest.mark.parametrize("block_rows", [7, 2000])
def test_groups_match_all_pairs(spark, block_rows):
    rng = random.Random(block_rows)
    common = prose(rng, 60)  # a passage that many otherwise different texts share
    rows = [(k, prose(rng, rng.choice([2, 4, 30, 90])), None, None) for k in range(40)]
    rows += [(k, f"{prose(rng, 30)} {common} {prose(rng, 5)}", None, None) for k in range(50, 90)]
    for k in range(100, 260):
        words = rng.choice(rows[:60] + rows[-20:])[1].split()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = "new"
        rows.append((k, " ".join(words), None, None))
    rows += [(500, None, "x", 1), (501, " ", None, None), (502, "One two", None, None), (503, "one TWO", None, None),
             (7, rows[20][1], None, None), (None, rows[30][1], None, None), (None, "alone without an id", None, None), (None, None, None, None)]
    got = near_copies.near_copies(spark.createDataFrame(rows, ROW).repartition(3), width=4, block_rows=block_rows).collect()
    want = [(r[0], n, g, r[0] == g) for r, (n, g) in zip(rows, all_pairs(rows, 4, 80))]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_signatures_within_the_threshold_share_a_key():
    rng = np.random.default_rng(1)
    for _ in range(500):
        one = rng.integers(0, 1 << 16, near_copies.NUMBERS).astype(np.uint16)
        two = one.copy()
        two[rng.choice(len(one), near_copies.DISTANCE, replace=False)] ^= 1
        assert np.isin(near_copies.index_keys(one), near_copies.index_keys(two)).any()


def test_signatures_differ_as_much_as_the_sets():
    rng = np.random.default_rng(2)
    differing = []
    for n in [5, 50, 1000] * 200:
        grams = rng.integers(0, 2**63, n * 6, dtype=np.uint64)
        differing.append((near_copies.signature(grams[:n * 5]) != near_copies.signature(np.append(grams[n:n * 5], grams[n * 5:n * 6]))).mean())
    assert abs(np.mean(differing) - (1 - 4 / 6)) < 0.02  # four parts of six are shared


def test_empty_table_and_low_similarity(spark):
    empty = spark.createDataFrame([], ROW)
    assert near_copies.near_copies(empty).collect() == []
    with pytest.raises(ValueError):
        near_copies.near_copies(empty, percent=70)
