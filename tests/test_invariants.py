"""Relations that must hold between jobs over the same tables."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from balmarket.plans import coverage, diagnostics, landing, reports

from .helpers import collect, energy_raw, reserve_raw
from .test_golden import ENERGY, RESERVES


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return path


def test_file_summary_rejections_match_quarantine(spark, folder):
    summary = diagnostics.file_summary(spark, folder)
    flagged = {(r.dataset, r.file_name) for r in summary.filter("rejected").collect()}
    reserves = {("reserves", r.file_name) for r in landing.reserve_file_quarantine(spark, folder).collect()}
    energy = {
        ("energy", r.file_name)
        for r in landing.energy_file_quarantine(spark, folder).filter(F.col("profile") == "strict").collect()
    }
    assert flagged == reserves | energy


def test_strict_and_tso_agree_outside_germany_when_rejections_agree(spark, folder):
    quarantine = landing.energy_file_quarantine(spark, folder)
    by_profile = {
        p: {r.file_name for r in quarantine.filter(F.col("profile") == p).collect()} for p in ("strict", "tso")
    }
    if by_profile["strict"] != by_profile["tso"]:
        pytest.skip("the profiles reject different files here")
    keep = F.col("country").isin("CZ", "AT", "PL")
    strict = reports.energy_hourly(spark, folder).filter(keep)
    tso = reports.energy_hourly_tso(spark, folder).filter(keep)
    assert collect(strict) == collect(tso)


def test_report_keys_are_unique_and_daily_covers_hourly_days(spark, folder):
    hourly = reports.combined_report_hourly(spark, folder)
    assert hourly.count() == hourly.select("country", "isp_utc").distinct().count()
    days = {(r.country, r.isp_utc.date()) for r in hourly.select("country", "isp_utc").collect()}
    daily = {(r.country, r.day) for r in reports.combined_report_daily(spark, folder).select("country", "day").collect()}
    assert daily == days


def test_hourly_gaps_with_a_period_against_brute_force(spark, tmp_path):
    folder = str(tmp_path / "tables")
    reserve_raw(spark, RESERVES).write.parquet(os.path.join(folder, "reserve_rows.parquet"))
    energy_raw(spark, ENERGY).write.parquet(os.path.join(folder, "energy_rows.parquet"))
    report = collect(reports.combined_report_hourly(spark, folder, "2025-10", "2025-10"))
    present = {(r[0], r[1]) for r in report}
    start = datetime.datetime(2025, 10, 1)
    all_hours = [start + datetime.timedelta(hours=h) for h in range(31 * 24)]
    expected = sorted(
        (c, h) for c in {c for c, _ in present} for h in all_hours if (c, h) not in present
    )
    got = sorted(tuple(r) for r in coverage.hourly_gaps(spark, folder, "2025-10", "2025-10").collect())
    assert got == expected
    assert len(got) == 4 * 744 - len(present)
