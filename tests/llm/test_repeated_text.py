import hashlib
import random

import numpy as np

from reelgraph.llm import repeated_text
from reelgraph.llm.repeated_text import Common, Powers, refined_buckets, remove_repeats, runs_of


def brute_force(rows, length):
    """Results from a table of the smallest document that holds each string."""
    first = {}
    for doc_id, text in rows:
        raw = (text or "").encode()
        for k in range(len(raw) - length + 1):
            part = raw[k:k + length]
            first[part] = min(first.get(part, doc_id), doc_id)
    out = []
    for doc_id, text in rows:
        raw = (text or "").encode()
        gone = set()
        for k in range(len(raw) - length + 1):
            if first[raw[k:k + length]] < doc_id:
                gone.update(range(k, k + length))
        spans = sum(k - 1 not in gone for k in gone)
        left = bytes(b for k, b in enumerate(raw) if k not in gone)
        out.append((doc_id, len(raw), len(gone), spans, hashlib.sha256(left).hexdigest()))
    return sorted(out)


def test_removal_matches_brute_force(spark):
    rng = random.Random(4)
    words = ["ab", "cde", "é", "fgh", "ij", "k", "日本"]
    passage = " ".join(rng.choices(words, k=60))
    rows = []
    for doc_id in range(1, 220):
        text = " ".join(rng.choices(words, k=rng.randint(0, 150)))
        if doc_id % 3 == 0:  # a passage, or a part of it, that many documents share
            text = text[:40] + passage[rng.randint(0, 30):rng.randint(60, 170)] + text[40:]
        if doc_id % 7 == 0 and rows:
            text = rng.choice(rows)[1] or ""
            text = text[:50] + "x" + text[51:] if doc_id % 2 else text
        rows.append((doc_id, text))
    rows += [(300, None), (301, ""), (302, "a" * 3000), (303, "b" + "a" * 700), (304, "ab" * 400), (305, "x" * 49), (306, "x" * 49)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, places string").repartition(7)
    got = sorted(tuple(r) for r in remove_repeats(docs).collect())
    assert got == brute_force(rows, 50)
    assert remove_repeats(docs.limit(0)).count() == 0


def test_texts_longer_than_one_window(spark):
    rng = random.Random(8)
    long = "".join(rng.choices("abcdefghijklmnop ", k=2 * repeated_text.CHUNK + 900))
    edge = repeated_text.CHUNK
    rows = [(1, long), (2, "x" * 30 + long[edge - 400:edge + 300] + "y" * 30), (3, long[90_000:edge + 40] + "z" + long[edge + 41:])]
    assert sorted(tuple(r) for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()) == brute_force(rows, 50)


def test_repeated_ids_and_null_ids(spark):
    text = "0123456789" * 7
    rows = [(1, text), (1, text), (None, text), (2, text)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [(0, 0), (1, 0), (1, 0), (2, 70)]


def test_refined_buckets_are_those_of_whole_prefixes():
    rng = random.Random(5)
    raw = bytes(rng.choices(b"ab", k=4000)) * 2 + b"a" * 300
    starts = np.arange(len(raw) - 50 + 1)
    bucket = refined_buckets(raw, starts, 50)
    strings = {}
    assert all(strings.setdefault(raw[s:s + 50], b) == b for s, b in zip(starts.tolist(), bucket.tolist()))
    assert len(set(bucket.tolist())) == len(strings)


def test_equal_strings_share_a_gram_also_when_some_are_common():
    rng = random.Random(6)
    texts = [bytes(rng.choices(b"abc ", k=3000)) for _ in range(3)]
    texts[1] = texts[1][:1000] + texts[0][500:900] + texts[1][1400:]
    grams = runs_of(texts, 50, Common([]), Powers())[3]
    owner = {}
    for text, start, count, gram, _ in zip(*runs_of(texts, 50, Common(grams[::3].tolist()), Powers())):
        for k in range(start, start + count):
            assert owner.setdefault(texts[text][k:k + 50], gram) == gram


def test_common_passages_are_found_when_every_gram_is_frequent(spark, monkeypatch):
    rng = random.Random(7)
    passage = "".join(rng.choices("abcdefgh ", k=200))
    rows = [(k, "".join(rng.choices("abcdefgh ", k=30)) + passage + "".join(rng.choices("abcdefgh ", k=30))) for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    grams = repeated_text.batch_runs(docs.toPandas(), 50, Common([]), Powers())["gram"].value_counts()
    monkeypatch.setattr(repeated_text, "common_grams", lambda docs, length: grams[grams > 20].index.tolist())
    assert sorted(tuple(r) for r in remove_repeats(docs).collect()) == brute_force(rows, 50)


def test_different_runs_whose_hashes_share_half_their_bits_are_kept(spark):
    rng = random.Random(10)
    pool = [rng.randbytes(8).hex() for _ in range(20_000)]
    gram = pool[int(np.argmin(runs_of([g.encode() for g in pool], 16, Common([]), Powers())[3]))]  # lies in most texts as their first one
    texts = [f"{rng.getrandbits(68):017x}{gram}{rng.getrandbits(68):017x}" for _ in range(250_000)]
    _, _, _, grams, content = runs_of([t.encode() for t in texts], 50, Common([]), Powers())
    seen, pair = {}, None
    for k, key in enumerate(zip(grams.tolist(), (content & np.uint64(0xFFFFFFFF)).tolist())):
        if key in seen:
            pair = [(1, texts[seen[key]]), (2, texts[k])]
            break
        seen[key] = k
    docs = spark.createDataFrame(pair, "doc_id long, text string").repartition(2, "doc_id")
    assert sorted(tuple(r) for r in remove_repeats(docs).collect()) == brute_force(pair, 50)
