import random

from reelgraph.llm import secret_scan

ROW = "doc_id long, text string, source string, value string"


def made_up_secret(rng):
    """A random string in the style of an access key; made up for the test."""
    return "".join(rng.choices("0123456789abcdef", k=40))


def documents(spark, rng, n=120):
    rows = []
    for k in range(n):
        words = " ".join(rng.choices(["river", "stone", "green", "walks", "under"], k=20))
        secret = f'token = "{made_up_secret(rng)}"' if k % 3 == 0 else ""
        number = "".join(rng.choices("0123456789", k=16))
        rows.append((k, f"{words} {number} é {secret} see river.7@mail.green-stone.example {words}", f"src{k % 4}", "clash"))
    return rows


def test_forest_keeps_secrets_and_removes_false_positives(spark):
    rng = random.Random(8)
    rows = documents(spark, rng)
    hidden = made_up_secret(rng)
    rows += [(900, f"the river {hidden} was found", None, None), (901, None, "src1", None), (902, "", None, None)]
    docs = spark.createDataFrame(rows, ROW)
    texts = {r[0]: r[1] for r in rows}
    found = secret_scan.scan(docs).collect()
    assert all(texts[r.doc_id][r.start:r.start + len(r.value)] == r.value for r in found)
    secrets = {r.doc_id for r in found if r.is_secret}
    assert secrets == {k for k in range(120) if k % 3 == 0} | {900}
    assert not any(r.is_secret for r in found if r.value.isdigit())
    clean = {r.doc_id: r for r in secret_scan.redact(docs).collect()}
    assert len(clean) == len(rows) and clean[1].text == texts[1] and clean[901].text is None
    assert 'token = "[secret]"' in clean[0].text and clean[0].value == "clash"


def test_given_labels_and_tables_without_findings(spark):
    rng = random.Random(9)
    docs = spark.createDataFrame(documents(spark, rng, 30), ROW)
    labelled = spark.createDataFrame(
        [(made_up_secret(rng), "x ", " y", "src1", 1.0) for _ in range(30)]
        + [("".join(rng.choices("0123456789", k=16)), "x ", None, None, 0.0) for _ in range(30)],
        "value string, before string, after string, path string, label double")
    found = secret_scan.scan(docs, labelled=labelled).collect()
    assert {r.doc_id for r in found if r.is_secret} == {k for k in range(30) if k % 3 == 0}
    assert secret_scan.scan(docs.limit(0)).count() == 0
    plain = docs.limit(3).selectExpr("doc_id", "'only 1234567890123456' as text", "source")
    assert [r.is_secret for r in secret_scan.scan(plain).collect()] == [False] * 3


def test_long_strings_are_scanned_in_linear_time(spark):
    docs = spark.createDataFrame([(1, "a" * 300_000, None, None), (2, "1" * 300_000, None, None)], ROW)
    assert [(r.doc_id, r.start) for r in secret_scan.candidates(docs).collect()] == [(2, 0)]


def test_short_and_assigned_credentials_are_found_and_replaced(spark):
    rng = random.Random(11)
    key = made_up_secret(rng)
    # All credentials are made up for the test.
    cases = [('password = "Tr0ub4dor&3"', "Tr0ub4dor&3"), ("passwd: hunter2secret1", "hunter2secret1"), (f"API_KEY={key}", key),
             ('secret = "QwErTyUiOpAsDfGhJkLz"', "QwErTyUiOpAsDfGhJkLz"), ("{'pwd': 'x7 q\u00e9'}", "x7 q\u00e9"), (f"build={key}", key),
             ("password=ab=c1.", "ab=c1"), ("pin=ab12cd34ef56g", "pin=ab12cd34ef56g"), (f"{key}={key[::-1]}", key)]
    docs = spark.createDataFrame([(k, f"an x7 river {text} walks", "src1", None) for k, (text, _) in enumerate(cases)], ROW)
    found = {(r.doc_id, r.value) for r in secret_scan.candidates(docs).collect()}
    assert found == {(k, value) for k, (_, value) in enumerate(cases)} | {(len(cases) - 1, key[::-1])}
    clean = {r.doc_id: r.text for r in secret_scan.redact(docs).collect()}
    for k in (0, 1, 2, 3, 4, 6):
        assert clean[k] == f"an x7 river {cases[k][0].replace(cases[k][1], '[secret]')} walks"


def test_starts_are_exact_and_many_candidates_take_linear_time(spark):
    rng = random.Random(12)
    many = " ".join(f"{made_up_secret(rng)[:20]}7" for _ in range(100_000))
    few = f"é {made_up_secret(rng)}1 river {made_up_secret(rng)}2"
    docs = spark.createDataFrame([(1, many, None, None), (2, few, None, None), (2, few, None, None), (2, f"x {few}", None, None),
                                  (None, few, None, None)], ROW)
    found = secret_scan.candidates(docs).collect()
    texts = {1: [many], 2: [few, f"x {few}"], None: [few]}
    assert all(any(t[r.start:r.start + len(r.value)] == r.value for t in texts[r.doc_id]) for r in found)
    assert sorted(r.start for r in found if r.doc_id == 1) == [22 * k for k in range(100_000) if many[22 * k:22 * k + 21]]
    assert sorted(r.start for r in found if r.doc_id == 2) == [2, 2, 4, 50, 50, 52]


def test_short_secrets_are_replaced_as_whole_words(spark):
    # The password is made up for the test.
    docs = spark.createDataFrame([(1, r'password = "a\\E$1" then a\\E$1 and ba\\E$12', None, None)], ROW)
    clean = secret_scan.redact(docs, mark=r"<\1$>").first().text
    assert clean == r'password = "<\1$>" then <\1$> and ba\\E$12'
