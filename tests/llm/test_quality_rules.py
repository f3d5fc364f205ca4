import pytest

from reelgraph.llm import quality_rules

CLEAN = " ".join(f"word{k}" for k in range(40))
#: Symbols per word, as a multiple of the limit of 0.1: 0.75 and 1.5.
MILD, STRONG = CLEAN + " $$$", CLEAN + " $$$$$$"


def test_hosts_are_judged_by_their_distance_from_the_fitted_prior(spark):
    """Twelve ordinary hosts, a careful one and a careless one; rates, prior and verdicts are computed here in plain Python."""
    hosts = {f"host{k}": (100, 8 + k % 5) for k in range(12)} | {"careful": (300, 0), "careless": (60, 40)}
    rows = []
    for host, (n, bad) in hosts.items():
        texts = ["too short"] * bad + [MILD] + [CLEAN] * (n - bad - 1)
        rows += [(host, text) for text in texts]
    rows += [("careful", STRONG), ("host0", STRONG)]
    counts = {host: (n + (host in ("careful", "host0")), bad + (host in ("careful", "host0"))) for host, (n, bad) in hosts.items()}
    docs = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "doc_id long, source string, text string")
    got = quality_rules.host_quality(docs).collect()
    assert len(got) == len(rows)

    n_all = sum(n for n, _ in counts.values())
    mean = sum(bad for _, bad in counts.values()) / n_all
    variance = sum(n * (bad / n - mean) ** 2 for n, bad in counts.values()) / n_all
    weight = mean * (1 - mean) / variance - 1
    deviation = (mean * (1 - mean) / (weight + 1)) ** 0.5
    rates = {host: (bad + mean * weight) / (n + weight) for host, (n, bad) in counts.items()}
    assert {r.host: r.host_rate for r in got} == pytest.approx(rates)

    limits = {host: 2 if rate <= mean - deviation else 0.5 if rate >= mean + 2 * deviation else 1 for host, rate in rates.items()}
    assert limits["careless"] == 0.5 and limits["host3"] == 1
    severity = {"too short": 0, CLEAN: 0, MILD: 3 / 41 / 0.1, STRONG: 6 / 41 / 0.1}
    for r in got:
        host, text = rows[r.doc_id]
        assert r.kept == (text != "too short" and severity[text] <= limits[host])
    assert [r.kept for r in sorted(got, key=lambda r: r.doc_id) if rows[r.doc_id][1] == MILD] == [host != "careless" for host in hosts]


def test_an_empty_table_gives_an_empty_result(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert quality_rules.host_quality(docs).count() == 0 and quality_rules.keep_good(docs).count() == 0
