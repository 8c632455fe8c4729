"""Exact duplicates and the coding of fingerprints. All texts are made up for the tests."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from balmarket.llm import exact_duplicates, golomb


@pytest.mark.parametrize("n", [0, 1, 2, 1000])
@pytest.mark.parametrize("end", [1 << 10, 1 << 40, (1 << 61) + 12345])
def test_golomb_round_trip(n, end):
    numbers = np.sort(np.random.default_rng(n).integers(5, end, n))
    code = golomb.encode(numbers, 5, end)
    assert np.array_equal(golomb.decode(code), numbers)
    if n == 1000 and end == 1 << 40:
        assert len(code) < n * (30 + 2.5) / 8


def test_groups_match_a_plain_reading(spark, monkeypatch):
    monkeypatch.setattr(exact_duplicates, "PER_OWNER", 50)
    monkeypatch.setattr(exact_duplicates, "COMMON_SHARE", 0.05)
    rows = [(i, f"text {i}") for i in range(200)]
    rows += [(1000 + i, "hot") for i in range(150)] + [(2000 + i, None if i % 2 else "") for i in range(4)]
    rows += [(3000, "é"), (3001, "é"), (3002, " text 1"), (3003, "text 1"), (3004, "x" * 300_000), (3005, "x" * 300_000)]
    rows += [(3006, "twice"), (3006, "twice")]
    ids = defaultdict(list)
    for i, text in rows:
        ids[text or ""].append(i)
    table = spark.createDataFrame([(*r, "a", 1) for r in rows], "doc_id bigint, text string, print string, key int")
    found = exact_duplicates.find_duplicates(table.repartition(7)).collect()
    assert sorted(tuple(r) for r in found) == sorted(
        (i, max(ids[t or ""]), len(ids[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows
    )
    kept = exact_duplicates.drop_duplicates(table.where("doc_id != 3006"))
    assert kept.count() == len(ids) - 1 and kept.columns == table.columns


def test_empty_table(spark):
    table = spark.createDataFrame([], "doc_id bigint, text string")
    assert exact_duplicates.find_duplicates(table).count() == 0
