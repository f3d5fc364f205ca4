import random

from reelgraph.llm import decontaminate, jaccard_join, packing, quality_rules
from reelgraph.llm.jobs import PACKING_TOKENIZER, tokenizer_path

WORDS = ["river", "stone", "walks", "under", "green", "light", "quiet", "seven", "paper", "north", "cloud", "field"]
ROW = "doc_id long, text string, source string, n_chars long"


def prose(rng, n=80):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "ly", "er"]) for _ in range(n))


def test_packing_is_an_exact_round_trip(spark):
    import numpy as np
    from tokenizers import Tokenizer
    rng = random.Random(13)
    rows = [(k, prose(rng, rng.choice([0, 3, 50, 400, 5000])), None, None) for k in range(80)] + [(900, None, None, None)]
    texts = {r[0]: r[1] or "" for r in rows}
    file = tokenizer_path(PACKING_TOKENIZER)
    pieces = packing.pack(spark.createDataFrame(rows, ROW).repartition(3), file, size=512).toPandas()
    encode = Tokenizer.from_file(file).encode
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        want = encode(texts[doc_id], add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == want and set(own["doc_tokens"]) == {len(want)}
    assert set(pieces["doc_id"]) == set(texts)
    windows = pieces.sort_values("offset").groupby("sequence_id")
    assert (windows["length"].cumsum() - pieces["length"] == pieces["offset"]).all()
    sizes = windows["length"].sum()
    assert sizes.isin([2 ** k for k in range(10)]).all() and (sizes < 512).sum() <= 3 * 9 and sizes.max() == 512


def test_codec_gives_the_ids_of_whole_texts():
    from tokenizers import Tokenizer
    file = tokenizer_path(PACKING_TOKENIZER)
    whole, codec = Tokenizer.from_file(file), packing.Codec(file)
    texts = ["It's HIS dog's. #tag, $$$ a-b: (c)! Don't, 'tis 12.5%", "J\u030cAZZ \u039f\u0394\u039f\u03a3 \u0130stanbul e\u0301t\u00e9!", "\u212b\u00df\u1e9e \u01c5 \ufb01n",
             "tab\tand\r\nline \u00a0 \u3000 end", "x\u00b2. \u0661, \u4f60\u597d! \U0001f600?", "\u1100\u1161 \u0915\u093f. \u2126;", "a.\u0338 b", "", "   ",
             "<|endoftext|> a<|startoftext|>b."]
    for text in texts + [" ".join(texts)]:
        assert codec.encode(text) == b"".join(i.to_bytes(4, "little") for i in whole.encode(text, add_special_tokens=False).ids)


def test_level_choice_minimises_the_sum_of_squares():
    rng = random.Random(14)
    packer = packing.Packer(20, 0)
    for k in range(400):
        n = rng.randint(1, 19)
        before = packer.counts.copy()

        def squares(level):
            after = before.copy()
            after[level] -= level > 0
            if level + n < 20:
                after[level + n] += 1
            return int((after[1:] ** 2).sum())

        options = [level for level in range(20 - n + 1) if level == 0 or before[level]]
        assert squares(packer.level_for(n)) == min(map(squares, options))
        list(packer.add(k, bytes(4 * n)))


def test_near_copies_match_all_pairs(spark):
    rng = random.Random(15)
    rows = [(k, prose(rng, rng.choice([2, 4, 30, 90])), None, None) for k in range(40)]
    for k in range(100, 260):  # a large group of near copies, and some exact ones
        words = rng.choice(rows[:40] + rows[-20:])[1].split()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = "new"
        rows.append((k, " ".join(words), None, None))
    rows += [(500, None, None, None), (501, " ", None, None), (502, "One two", None, None), (503, "one TWO", None, None)]
    sets = {}
    for doc_id, text, _, _ in rows:
        words = (text or "").lower().split()
        sets[doc_id] = {tuple(words[k:k + 4]) for k in range(max(len(words) - 3, min(len(words), 1)))}
    group = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = jaccard_join.jaccard_components(spark.createDataFrame(rows, ROW), width=4, percent=85, block_docs=16).collect()
    assert {r.doc_id: (len(sets[r.doc_id]), r.component_id) for r in got} == {k: (len(sets[k]), g) for k, g in group.items()}


def test_unrelated_sets_share_no_signature():
    import numpy as np
    rng = np.random.default_rng(15)
    sets = [np.unique(rng.integers(0, 2**64, rng.integers(60, 300), np.uint64)) for _ in range(400)]
    signs = np.concatenate([np.unique(jaccard_join.signatures(grams, 80)) for grams in sets])
    assert len(np.unique(signs)) == len(signs)


def test_quality_measures(spark):
    rows = [(1, "a b c d e x a b c d e f\n\n hi\nhi\n hi", "s", 0), (2, None, None, None), (3, "", "s", 0), (3, "#1 <b>", "s", 0)]
    got = {(r.doc_id, r.n_words): r for r in quality_rules.host_quality(spark.createDataFrame(rows, ROW)).collect()}
    one = got[1, 15]
    assert (one.word_chars, one.n_symbols, one.n_dup_lines, one.n_repeat_words) == (18, 0, 1, 10)
    assert got[3, 2].n_symbols == 3 and not any(r.kept for r in got.values()) and len(got) == 4


def test_benchmark_search_matches_plain_scores(spark):
    rng = random.Random(16)
    items = [(k, f"{prose(rng, 15)}. {prose(rng, 8)}.") for k in range(30)] + [(90, None), (91, "?!")]
    rows = [(k, f"{prose(rng, rng.randint(0, 300))} {items[k][1] if k % 2 else items[k][1][:30]} {prose(rng, 20)}", None, None) for k in range(30)]
    rows += [(50, None, None, None), (51, "", None, None)]
    found = decontaminate.find_leaks(spark.createDataFrame(rows, ROW), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(k, k) for k in range(1, 30, 2)}
