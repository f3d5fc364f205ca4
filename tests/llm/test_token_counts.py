import random

from reelgraph.llm.token_counts import SPACE, PieceCounter, count_tokens


def brute_force(text, pieces, unknown):
    """Best (score, pieces) over all cuts; ties go to the longest last piece."""
    scores = dict(pieces)
    best = [(0.0, 0)]
    for end in range(1, len(text) + 1):
        options = []
        for start in range(end):
            part = text[start:end]
            if part in scores:
                options.append((best[start][0] + scores[part], -start, best[start][1] + 1))
            elif len(part) == 1:
                options.append((best[start][0] + unknown, -start, best[start][1] + len(part.encode())))
        top = max(score for score, _, _ in options)
        best.append(next((s, n) for s, _, n in sorted(options, key=lambda x: -x[1]) if s == top))
    return best[-1][1]


def test_counts_match_all_cuts():
    rng = random.Random(1)
    for trial in range(60):
        letters = "ab" + SPACE + "é"
        inner = trial % 2 == 0
        pieces = {"".join(rng.choices(letters if inner else "abé", k=rng.randint(1, 4))) for _ in range(12)}
        pieces = [(p, -float(rng.randint(1, 6))) for p in sorted(pieces)]
        counter = PieceCounter(pieces)
        for _ in range(20):
            text = "".join(rng.choices("ab é☃", k=rng.randint(1, 12)))
            assert counter.count(text) == brute_force(SPACE + text.replace(" ", SPACE), pieces, counter.unknown)


def test_counts_match_the_tokenizer_library():
    from tokenizers import Tokenizer
    from tokenizers.models import Unigram
    pieces = [(SPACE, -4.0), ("a", -3.0), ("b", -3.0), ("ab", -6.0), (SPACE + "a", -7.0), ("ba", -5.0), ("bab", -8.0)]
    model = Tokenizer(Unigram([("<unk>", 0.0), *pieces], 0, False))
    counter = PieceCounter(pieces, byte_fallback=False)
    rng = random.Random(2)
    for _ in range(300):
        text = "".join(rng.choices("ab ", k=rng.randint(1, 14)))
        assert counter.count(text) == len(model.encode(SPACE + text.replace(" ", SPACE)).ids)


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "a" * 5000, "x"), (3, "a a", "x"), (None, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = count_tokens(docs, [("a", -1.0), (SPACE, -1.0)]).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in got) == [(0, 2), (1, 0), (2, 0), (3, 4), (3, 5001)]
    assert count_tokens(docs.limit(0), []).count() == 0
