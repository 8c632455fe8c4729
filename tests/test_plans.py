"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import os
import re

import pytest

from balmarket.plans import coverage, diagnostics, reports


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _plan(df) -> str:
    """The final adaptive plan after running the query."""
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    if "== Final Plan ==" in text:
        text = text.split("== Final Plan ==", 1)[1].split("== Initial Plan ==", 1)[0]
    return text


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize(
    "job",
    [
        reports.reserves_hourly,
        reports.energy_hourly,
        reports.combined_report_daily,
        coverage.energy_profile_diff,
        diagnostics.duplicate_lines,
        diagnostics.copy_price_revisions,
        diagnostics.price_coercion_failures,
    ],
)
def test_no_python_evaluation(spark, folder, job):
    plan = _plan(job(spark, folder))
    assert not any(node in plan for node in PYTHON_NODES)


def test_one_pruned_scan_per_dataset_with_pushed_filters(spark, folder):
    plan = _plan(reports.combined_report_hourly(spark, folder))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert len(scans) == 2
    reserve_scan = next(s for s in scans if "reserve_rows" in s)
    energy_scan = next(s for s in scans if "energy_rows" in s)
    for scan in (reserve_scan, energy_scan):
        assert "PushedFilters: [IsNotNull(file_name), In(reserve_type" in scan
        read = scan.split("ReadSchema:")[1]
        assert "update_time" not in read and "display_name" not in read
    assert "instance_code" not in reserve_scan and "currency" not in energy_scan


def test_lines_are_aggregated_before_any_hash_shuffle(spark, folder):
    """Walking up from the scan, the first keyed exchange sits on a partial aggregate.

    The only exchange allowed below it spreads a single-split input evenly
    over the task slots by the unique line id.
    """
    plan = _plan(reports.reserves_hourly(spark, folder)).splitlines()
    scan_at = next(i for i, line in enumerate(plan) if "FileScan parquet" in line)
    above = plan[:scan_at][::-1]
    first_hash = next(
        i for i, line in enumerate(above)
        if "Exchange hashpartitioning" in line and "hashpartitioning(row_id" not in line
    )
    between = above[:first_hash]
    assert any(re.search(r"HashAggregate\(keys=\[file_name", line) and "partial_" in line for line in between)


def test_profile_diff_scans_energy_once(spark, folder):
    plan = _plan(coverage.energy_profile_diff(spark, folder))
    assert len([line for line in plan.splitlines() if "FileScan parquet" in line]) == 1
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan


@pytest.mark.parametrize(
    "job",
    [
        diagnostics.area_counts,
        diagnostics.product_counts,
        diagnostics.reserve_type_counts,
        diagnostics.price_completeness,
        diagnostics.area_presence,
        diagnostics.top_area_codes,
    ],
)
def test_window_profiles_push_their_hours_to_the_scan(spark, folder, job):
    # Long filter lists are cut in a plan's text by default.
    length = "spark.sql.maxMetadataStringLength"
    before = spark.conf.get(length)
    spark.conf.set(length, 10_000)
    try:
        plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(length, before)
    pushed = re.search(r"PushedFilters: (.*)", plan)[1]
    assert "GreaterThanOrEqual(isp_utc" in pushed and "LessThanOrEqual(isp_utc" in pushed


def test_repeated_lines_are_counted_without_sorting(spark, folder):
    assert "SortAggregate" not in _plan(diagnostics.duplicate_lines(spark, folder))


def test_repeated_lines_are_grouped_by_a_short_key(spark, folder):
    plan = _plan(diagnostics.duplicate_lines(spark, folder))
    keys = re.findall(r"Aggregate\(keys=\[([^\]]*)\]", plan)
    assert keys and not any("area_display_name" in k or "isp_utc" in k for k in keys)
