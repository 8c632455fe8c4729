"""Price revisions between a month's file and its revised copies, checked
against a brute-force pairwise comparison in plain Python."""

from __future__ import annotations

import os
import re

import pytest

from balmarket import rules
from balmarket.operators import funnel as funnel_ops
from balmarket.operators.landing import energy_landing, reserves_landing
from balmarket.plans.diagnostics import ENERGY_IDENTITY, RESERVE_IDENTITY

from .helpers import reserve_raw
from .test_golden import RES_FILE, _res

A = rules.AFRR
COPY = RES_FILE.replace(".csv", " (1).csv")


def _copy_line(line: dict) -> dict:
    return {**line, "file_name": COPY}


def brute_force(rows: list[dict], identity: list[str], prices: list[str]) -> set[int]:
    """Row ids of copy lines whose identity occurs in the original with no equal prices."""
    suffix = re.compile(r" \(\d+\)\.csv$")
    originals: dict[tuple, list[tuple]] = {}
    for r in rows:
        if not suffix.search(r["file_name"]):
            key = (r["file_name"],) + tuple(r[c] for c in identity)
            originals.setdefault(key, []).append(tuple(r[c] for c in prices))
    changed = set()
    for r in rows:
        if suffix.search(r["file_name"]):
            key = (suffix.sub(".csv", r["file_name"]),) + tuple(r[c] for c in identity)
            found = originals.get(key)
            if found and tuple(r[c] for c in prices) not in found:
                changed.add(r["row_id"])
    return changed


def test_revisions_on_made_up_lines(spark):
    # Made-up lines: an original month file and its revised copy.
    base = [
        _res("2025-10-01 00:00:00", "PT60M", "CZ", A, "Daily", "Standard", "Up", "10"),
        _res("2025-10-01 01:00:00", "PT60M", "CZ", A, "Daily", "Standard", "Up", "20"),
        _res("2025-10-01 01:00:00", "PT60M", "CZ", A, "Daily", "Standard", "Up", "20"),
        _res("2025-10-01 02:00:00", "PT60M", "CZ", A, "Daily", None, "Up", "n/a"),
    ]
    copy = [
        _copy_line(base[0]),  # unchanged
        _copy_line({**base[1], "price_mw_isp": "25"}),  # changed
        _copy_line({**base[3], "price_mw_isp": "5"}),  # changed: was missing, NULL product matches NULL
        _copy_line(_res("2025-10-01 03:00:00", "PT60M", "CZ", A, "Daily", "Standard", "Up", "1")),  # new line
        _copy_line({**base[0], "price_mw_isp": "11"}),  # changed against the single original price
    ]
    raw = reserve_raw(spark, base + copy)
    landed = reserves_landing(raw)
    got = funnel_ops.copy_price_revisions(landed, RESERVE_IDENTITY, ["price"], "reserves")
    ids = {r.row_id for r in got.collect()}
    assert ids == {6, 7, 9}
    rows = [r.asDict() for r in landed.collect()]
    assert ids == brute_force(rows, RESERVE_IDENTITY, ["price"])


@pytest.mark.parametrize("dataset", ["reserves", "energy"])
def test_revisions_match_brute_force_on_odd_rows(spark, data_dir, dataset):
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("odd tables not present")
    if dataset == "reserves":
        landed = reserves_landing(spark.read.parquet(os.path.join(folder, "reserve_rows.parquet")))
        identity, prices = RESERVE_IDENTITY, ["price"]
    else:
        landed = energy_landing(spark.read.parquet(os.path.join(folder, "energy_rows.parquet")))
        identity, prices = ENERGY_IDENTITY, ["ns_up", "ns_down", "gen_up", "gen_down", "load_up", "load_down"]
    got = funnel_ops.copy_price_revisions(landed, identity, prices, dataset)
    ids = {r.row_id for r in got.select("row_id").collect()}
    rows = [r.asDict() for r in landed.select("row_id", "file_name", *identity, *prices).collect()]
    assert ids == brute_force(rows, identity, prices)


def test_originals_without_a_copy_are_not_compared(spark):
    # Made-up lines: only the first file has a revised copy.
    base = _res("2025-10-01 00:00:00", "PT60M", "CZ", A, "Daily", "Standard", "Up", "10")
    alone = {**base, "file_name": RES_FILE.replace("2025_10", "2025_09")}
    landed = reserves_landing(reserve_raw(spark, [base, alone, _copy_line({**base, "price_mw_isp": "11"})]))
    got = funnel_ops.copy_price_revisions(landed, RESERVE_IDENTITY, ["price"], "reserves")
    assert [(r.row_id, r.original_rows) for r in got.collect()] == [(3, 1)]
    assert "LeftSemi" in got._jdf.queryExecution().optimizedPlan().toString()
