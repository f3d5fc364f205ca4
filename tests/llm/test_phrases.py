import random
import re
from collections import Counter
from fractions import Fraction
from math import floor

import pytest

from reelgraph.llm import phrases

ROW = "doc_id long, text string, lang string, n long, score string"


def plain(rows, min_count, top):
    """The same definition by counting every phrase in plain Python."""
    out = []
    for lang in {r[2] or "und" for r in rows}:
        count, total = Counter(), 0
        for _, text, own, *_ in rows:
            if (own or "und") != lang:
                continue
            lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
            for piece in re.split("[.,;:!?\n-\r]", lower):
                words = re.findall("[^ \t]+", piece)
                total += len(words)
                count.update(tuple(words[k:k + n]) for n in (1, 2, 3, 4) for k in range(len(words) - n + 1))
        found = {p: a for p, a in count.items() if a >= min_count}
        explained = {p[k:k + n] for p, a in found.items() for n in range(2, len(p)) for k in range(len(p) - n + 1)
                     if 100 * a >= 80 * count[p[k:k + n]]}
        listed = []
        for p, a in found.items():
            if len(p) > 1 and p not in explained:
                cuts = [(floor(Fraction(2000000 * a, count[p[:k]] + count[p[k:]])), k) for k in range(1, len(p))]
                score, k = min(cuts)
                listed.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, total, -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(listed)[:top], 1)]
    return sorted(out)


def texts(rng, n):
    words = ["red", "Green", "blue", "ÉTÉ", "sky", "sea", "a-b", "it", "of", "the"]
    rows = []
    for k in range(n):
        parts = [rng.choice(words) if rng.random() < 0.8 else "over the blue sea" for _ in range(rng.randint(0, 40))]
        text = "".join(p + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b"]) for p in parts)
        rows.append((k, text, rng.choice(["en", "fr", None]), 0, "x"))
    return rows


@pytest.mark.parametrize("fraction,top", [(0.2, 2000), (0.01, 12), (1.0, 12)])
def test_phrases_match_plain_counts(spark, fraction, top):
    rows = texts(random.Random(5), 150)
    rows += [(3, "the same id. the same id", "en", 0, ""), (900, None, "en", 0, None), (None, "no id here, no id here", None, 0, None), (901, "", None, 0, "")]
    rows += [(k, "q q q q q q q", "de", 0, "") for k in range(2)]
    got = phrases.mine_phrases(spark.createDataFrame(rows, ROW).repartition(3), min_count=4, top=top, fraction=fraction).collect()
    assert sorted(map(tuple, got)) == plain(rows, 4, top)


def test_missed_phrases_of_every_size_are_found_by_the_expansion(spark):
    # No row is sampled, so nothing is proposed and every frequent phrase is a failure of the border.
    rows = [(k, "one two three four five", "en", 0, "") for k in range(5)]
    got = phrases.mine_phrases(spark.createDataFrame(rows, ROW), min_count=5, fraction=0.0).collect()
    assert [r.phrase for r in sorted(got, key=lambda r: r["rank"])] == ["one two three four", "two three four five"]


def test_a_full_bit_table_changes_no_result(spark):
    rows = texts(random.Random(6), 60)
    got = phrases.mine_phrases(spark.createDataFrame(rows, ROW), min_count=3, filter_bits=7).collect()
    assert sorted(map(tuple, got)) == plain(rows, 3, 2000)


def test_empty_table(spark):
    got = phrases.mine_phrases(spark.createDataFrame([], ROW))
    assert got.collect() == [] and got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
