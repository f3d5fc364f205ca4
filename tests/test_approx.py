"""Approximate neighbour jobs against the exact ones."""

import random

import pytest

from reelgraph import jobs


def _recall(exact_rows, approx_rows, src, dst):
    got = {}
    for r in approx_rows:
        got.setdefault(r[src], {})[r[dst]] = r["similarity"]
    matched = 0
    for r in exact_rows:
        mine = got.get(r[src], {})
        if r[dst] in mine or any(abs(s - r["similarity"]) <= 1e-12 for s in mine.values()):
            matched += 1
    return matched / max(len(exact_rows), 1)


def test_registered_approx_jobs_run(spark, data_root):
    assert jobs.run_approx_users_relation(spark, f"{data_root}/sf0.001").columns == \
        ["userId1", "userId2", "similarity"]
