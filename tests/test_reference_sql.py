"""Every job with a reference SQL statement returns what DuckDB returns for it.

The SQL states each result in an unfused shape (one aggregate per measure,
then joins); the Spark jobs fuse these into one
conditional aggregate over per-file partial sums, so equality here checks the
fusion, the file rejection and all text conversions. Runs over the smallest
scale and over the odd-rows copy of the tables (nulls, repeats, dirty text).
"""

from __future__ import annotations

import os

import pytest

from balmarket.plans import coverage, diagnostics, files, landing, reports

from .helpers import collect, duckdb_rows

CASES = {
    "reserves_hourly": (reports.reserves_hourly, reports.RESERVES_HOURLY_SQL),
    "energy_hourly": (reports.energy_hourly, reports.ENERGY_HOURLY_SQL),
    "energy_hourly_tso": (reports.energy_hourly_tso, reports.ENERGY_HOURLY_TSO_SQL),
    "energy_hourly_lenient": (reports.energy_hourly_lenient, reports.ENERGY_HOURLY_LENIENT_SQL),
    "combined_report_hourly": (reports.combined_report_hourly, reports.COMBINED_REPORT_HOURLY_SQL),
    "combined_report_daily": (reports.combined_report_daily, reports.COMBINED_REPORT_DAILY_SQL),
    "reserves_daily": (reports.reserves_daily, reports.RESERVES_DAILY_SQL),
    "energy_daily": (reports.energy_daily, reports.ENERGY_DAILY_SQL),
    "fcr_hourly": (reports.fcr_hourly, reports.FCR_HOURLY_SQL),
    "area_reserves_hourly": (reports.area_reserves_hourly, reports.AREA_RESERVES_HOURLY_SQL),
    "area_energy_hourly": (reports.area_energy_hourly, reports.AREA_ENERGY_HOURLY_SQL),
    "reserves_landing": (landing.reserves_landing, landing.RESERVES_LANDING_SQL),
    "energy_landing": (landing.energy_landing, landing.ENERGY_LANDING_SQL),
    "reserve_file_quarantine": (landing.reserve_file_quarantine, landing.RESERVE_FILE_QUARANTINE_SQL),
    "energy_file_quarantine": (landing.energy_file_quarantine, landing.ENERGY_FILE_QUARANTINE_SQL),
    "reserves_eligible": (landing.reserves_eligible, landing.RESERVES_ELIGIBLE_SQL),
    "energy_eligible_strict": (landing.energy_eligible_strict, landing.ENERGY_ELIGIBLE_STRICT_SQL),
    "energy_eligible_tso": (landing.energy_eligible_tso, landing.ENERGY_ELIGIBLE_TSO_SQL),
    "energy_eligible_lenient": (landing.energy_eligible_lenient, landing.ENERGY_ELIGIBLE_LENIENT_SQL),
    "distinct_area_codes": (diagnostics.distinct_area_codes, diagnostics.DISTINCT_AREA_CODES_SQL),
    "area_counts": (diagnostics.area_counts, diagnostics.AREA_COUNTS_SQL),
    "product_counts": (diagnostics.product_counts, diagnostics.PRODUCT_COUNTS_SQL),
    "reserve_type_counts": (diagnostics.reserve_type_counts, diagnostics.RESERVE_TYPE_COUNTS_SQL),
    "price_completeness": (diagnostics.price_completeness, diagnostics.PRICE_COMPLETENESS_SQL),
    "time_coverage": (diagnostics.time_coverage, diagnostics.TIME_COVERAGE_SQL),
    "area_presence": (diagnostics.area_presence, diagnostics.AREA_PRESENCE_SQL),
    "top_area_codes": (diagnostics.top_area_codes, diagnostics.TOP_AREA_CODES_SQL),
    "unparsable_timestamps": (diagnostics.unparsable_timestamps, diagnostics.UNPARSABLE_TIMESTAMPS_SQL),
    "null_token_profile": (diagnostics.null_token_profile, diagnostics.NULL_TOKEN_PROFILE_SQL),
    "price_coercion_failures": (diagnostics.price_coercion_failures, diagnostics.PRICE_COERCION_FAILURES_SQL),
    "direction_labels": (diagnostics.direction_labels, diagnostics.DIRECTION_LABELS_SQL),
    "reserve_type_labels": (diagnostics.reserve_type_labels, diagnostics.RESERVE_TYPE_LABELS_SQL),
    "resolution_profile": (diagnostics.resolution_profile, diagnostics.RESOLUTION_PROFILE_SQL),
    "late_rows": (diagnostics.late_rows, diagnostics.LATE_ROWS_SQL),
    "duplicate_lines": (diagnostics.duplicate_lines, diagnostics.DUPLICATE_LINES_SQL),
    "currency_mix": (diagnostics.currency_mix, diagnostics.CURRENCY_MIX_SQL),
    "header_generations": (diagnostics.header_generations, diagnostics.HEADER_GENERATIONS_SQL),
    "file_summary": (diagnostics.file_summary, diagnostics.FILE_SUMMARY_SQL),
    "price_source_profile": (diagnostics.price_source_profile, diagnostics.PRICE_SOURCE_PROFILE_SQL),
    "eligibility_funnel": (diagnostics.eligibility_funnel, diagnostics.ELIGIBILITY_FUNNEL_SQL),
    "window_coverage": (coverage.window_coverage, coverage.WINDOW_COVERAGE_SQL),
    "first_hours_per_country": (coverage.first_hours_per_country, coverage.FIRST_HOURS_PER_COUNTRY_SQL),
    "hourly_gaps": (coverage.hourly_gaps, coverage.HOURLY_GAPS_SQL),
    "energy_profile_diff": (coverage.energy_profile_diff, coverage.ENERGY_PROFILE_DIFF_SQL),
    "coverage_by_country_month": (coverage.coverage_by_country_month, coverage.COVERAGE_BY_COUNTRY_MONTH_SQL),
    "unmatched_hours": (coverage.unmatched_hours, coverage.UNMATCHED_HOURS_SQL),
    "country_area_mapping": (coverage.country_area_mapping, coverage.COUNTRY_AREA_MAPPING_SQL),
    "manifest_select": (files.manifest_select, files.MANIFEST_SELECT_SQL),
    "dataset_file_discovery": (files.dataset_file_discovery, files.DATASET_FILE_DISCOVERY_SQL),
    "selected_files_report": (files.selected_files_report, files.SELECTED_FILES_REPORT_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    df = job(spark, folder)
    expected, columns = duckdb_rows(folder, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in columns]
    assert collect(df) == expected
