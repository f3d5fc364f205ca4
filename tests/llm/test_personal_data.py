import random
import re

from reelgraph.llm import personal_data as pd_

# The fixed forms as plain patterns; all personal data in this file are made up.
PLAIN = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def valid(kind, text):
    digits = [int(c) for c in text if c in "0123456789"]
    if kind == 1:
        return all(int(x) <= 255 for x in text.split("."))
    if kind == 2:
        doubled = [d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == 0 or 10 <= len(digits) <= 15


def test_fixed_forms_match_the_plain_patterns():
    rng = random.Random(10)
    parts = ["a", "b.c", "@", "@", ".", "x-1", " ", "+", "1", "23", "255", "4111111111111111", "-", "(", ")", "1.2.3.4", "é", "%"]
    hits = 0
    for _ in range(6000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 16)))
        want = sorted((m.start(), kind, m.end()) for kind, p in enumerate(PLAIN) for m in re.finditer(p, text) if valid(kind, m[0]))
        assert pd_.fixed_forms(text) == want, text
        hits += len(want)
    assert hits > 1000
    long = "a" * 200 + "@b.cd" + "1" * 100_000 + "@" + "x@" * 50_000 + "1." * 50_000
    assert pd_.fixed_forms(long)[0][:2] == (0, 0)


def test_patterns_around_seeds_find_data_of_no_fixed_form(spark):
    rng = random.Random(11)
    words = ["river", "stone", "green", "walks", "under", "seven"]

    def noise():
        return " ".join(rng.choices(words, k=12))

    rows = [(k, f"{noise()} call me on +1 (555) 010-{1000 + k} today {noise()} {rng.randint(10**8, 10**9)} {noise()}", 1) for k in range(40)]
    rows += [(100, f"{noise()} call me on 555 010 7788 today", None), (101, None, None), (102, "", None), (None, "call me on 5550107799 now", 2)]
    docs = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, value long")
    got = pd_.find_personal_data(docs).withColumn("told", pd_.spans_text()).collect()
    assert len(got) == len(rows) + 1
    by_id = {r.doc_id: r for r in got}
    text = rows[40][1]
    start = text.index("555 010")
    assert by_id[100].told == f"phone:{start}:{start + 12}" and by_id[100].n_phone == 0
    assert by_id[None].told == "phone:11:21"
    assert by_id[101].told == by_id[102].told == ""
    assert all(r.n_phone == len(r.spans) == 1 for r in got if r.doc_id is not None and r.doc_id < 100)
    assert pd_.find_personal_data(docs.limit(0)).count() == 0
