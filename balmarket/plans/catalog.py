"""Named batch jobs for the command line: each is a function of a session and
a folder of raw line tables that returns a DataFrame."""

from __future__ import annotations

from balmarket.plans import coverage, diagnostics, exports, files, landing, markets, prices, report_job, reports

JOBS = {
    "reserves_hourly": reports.reserves_hourly,
    "energy_hourly": reports.energy_hourly,
    "energy_hourly_tso": reports.energy_hourly_tso,
    "energy_hourly_lenient": reports.energy_hourly_lenient,
    "combined_report_hourly": reports.combined_report_hourly,
    "combined_report_daily": reports.combined_report_daily,
    "reserves_daily": reports.reserves_daily,
    "energy_daily": reports.energy_daily,
    "fcr_hourly": reports.fcr_hourly,
    "area_reserves_hourly": reports.area_reserves_hourly,
    "area_energy_hourly": reports.area_energy_hourly,
    "reserves_landing": landing.reserves_landing,
    "energy_landing": landing.energy_landing,
    "reserves_eligible": landing.reserves_eligible,
    "energy_eligible_strict": landing.energy_eligible_strict,
    "energy_eligible_tso": landing.energy_eligible_tso,
    "energy_eligible_lenient": landing.energy_eligible_lenient,
    "reserve_file_quarantine": landing.reserve_file_quarantine,
    "energy_file_quarantine": landing.energy_file_quarantine,
    "report_rejected_files": report_job.report_rejected_files,
    "distinct_area_codes": diagnostics.distinct_area_codes,
    "area_counts": diagnostics.area_counts,
    "product_counts": diagnostics.product_counts,
    "reserve_type_counts": diagnostics.reserve_type_counts,
    "price_completeness": diagnostics.price_completeness,
    "time_coverage": diagnostics.time_coverage,
    "area_presence": diagnostics.area_presence,
    "top_area_codes": diagnostics.top_area_codes,
    "unparsable_timestamps": diagnostics.unparsable_timestamps,
    "null_token_profile": diagnostics.null_token_profile,
    "price_coercion_failures": diagnostics.price_coercion_failures,
    "direction_labels": diagnostics.direction_labels,
    "reserve_type_labels": diagnostics.reserve_type_labels,
    "resolution_profile": diagnostics.resolution_profile,
    "late_rows": diagnostics.late_rows,
    "duplicate_lines": diagnostics.duplicate_lines,
    "currency_mix": diagnostics.currency_mix,
    "header_generations": diagnostics.header_generations,
    "file_summary": diagnostics.file_summary,
    "price_source_profile": diagnostics.price_source_profile,
    "eligibility_funnel": diagnostics.eligibility_funnel,
    "copy_price_revisions": diagnostics.copy_price_revisions,
    "window_coverage": coverage.window_coverage,
    "first_hours_per_country": coverage.first_hours_per_country,
    "hourly_gaps": coverage.hourly_gaps,
    "energy_profile_diff": coverage.energy_profile_diff,
    "coverage_by_country_month": coverage.coverage_by_country_month,
    "unmatched_hours": coverage.unmatched_hours,
    "country_area_mapping": coverage.country_area_mapping,
    "manifest_select": files.manifest_select,
    "dataset_file_discovery": files.dataset_file_discovery,
    "selected_files_report": files.selected_files_report,
    "header_problems": exports.header_problems,
    "skipped_export_files": exports.skipped_export_files,
    "export_folder_report": exports.export_folder_report,
    "export_landing": exports.export_landing,
    "file_revision_summary": markets.file_revision_summary,
    "latest_copy_report": markets.latest_copy_report,
    "monthly_price_statistics": markets.monthly_price_statistics,
    "unreported_areas": markets.unreported_areas,
    "energy_line_preview": markets.energy_line_preview,
    "next_day_price_forecast": prices.next_day_price_forecast,
    "price_coupling": prices.price_coupling,
    "price_outlier_impact": prices.price_outlier_impact,
    "published_price_history": prices.published_price_history,
    "unpriced_block_hours": prices.unpriced_block_hours,
}

# Jobs whose first two parameters after the folder are a month range.
MONTH_RANGE_JOBS = {
    "reserves_hourly", "energy_hourly", "energy_hourly_tso", "energy_hourly_lenient",
    "combined_report_hourly", "combined_report_daily", "reserves_daily", "energy_daily",
    "fcr_hourly", "area_reserves_hourly", "area_energy_hourly", "hourly_gaps",
    "energy_profile_diff", "unmatched_hours", "selected_files_report", "export_folder_report", "latest_copy_report",
}
