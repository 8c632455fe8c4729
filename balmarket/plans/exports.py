"""Jobs over export files as they arrive (``export_lines``): problems, skipped files, the report."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from balmarket import rules
from balmarket.operators import exports as export_ops
from balmarket.operators import report as report_ops
from balmarket.plans.landing import ENERGY_LANDING_SQL, RESERVES_LANDING_SQL
from balmarket.plans.reports import combined_hourly_sql
from balmarket.plans.sql_common import energy_country_case, name_rule, nt, reserves_country_case, ts
from balmarket.session import checkpoint_root
from balmarket.sinks.landing import deliver, landed_lines
from balmarket.sources.export_lines import export_lines


def header_problems(spark: SparkSession, folder: str) -> DataFrame:
    """Reserve export files without a usable header, with what it lacks."""
    return export_ops.header_problems(export_ops.file_layouts(export_lines(spark, folder)))


def skipped_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Export files that a report run must skip, with the first reason that applies."""
    lines = export_lines(spark, folder)
    return export_ops.skipped_files(lines, export_ops.file_layouts(lines))


def export_folder_report(
    spark: SparkSession, folder: str, start_month: str | None = None, end_month: str | None = None
) -> DataFrame:
    """The combined hourly report straight from export files; unusable ones are skipped whole."""
    lines = export_lines(spark, folder)
    files = export_ops.usable(export_ops.file_layouts(lines))
    return report_ops.combined_report_hourly(
        export_ops.bind_reserves(lines, files), export_ops.bind_energy(lines, files), start_month, end_month
    )


def export_landing(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """The typed lines of all usable export files after delivering every file twice.

    The second delivery replaces the first, so the result is that of one
    delivery. Lands at ``location``, by default a new folder below
    ``spark.checkpoint.dir``.
    """
    location = location or f"{checkpoint_root(spark)}/export-landing-{uuid.uuid4().hex}"
    lines = export_lines(spark, folder)
    for _ in range(2):
        deliver(spark, lines, location)
    return landed_lines(spark, location)


# Reference SQL. A file's header is joined to its lines; every test is stated on its own.
_FILES = f"""
export_kept AS (
  SELECT *, CASE WHEN {name_rule(rules.RESERVES_KEYWORD)} THEN 'reserves' ELSE 'energy' END AS dataset
  FROM export_lines WHERE {name_rule(rules.RESERVES_KEYWORD)} OR {name_rule(rules.ENERGY_KEYWORD)}
),
export_headers AS (
  SELECT dataset, file_name, min(line_no) FILTER (line <> '') AS header_no,
    string_split(arg_min(line, line_no) FILTER (line <> ''), chr(9)) AS names, count(*) FILTER (line <> '') AS n
  FROM export_kept GROUP BY ALL
),
header_lacks AS (
  SELECT *, list_filter({list(export_ops.REQUIRED_NAMES)}, lambda c: names IS NULL OR NOT (list_contains(names, c)
    OR (c = 'AreaMapCode' AND list_contains(names, 'MapCode')))) AS missing_columns
  FROM export_headers WHERE dataset = 'reserves'
),
header_problems AS (
  SELECT file_name, CASE WHEN len(missing_columns) = 5 THEN 'no_header' ELSE 'missing_column' END AS problem,
    missing_columns, CASE WHEN len(missing_columns) = 5 THEN n ELSE n - 1 END AS lost_lines
  FROM header_lacks WHERE len(missing_columns) > 0
),
export_data AS (
  SELECT e.*, h.names, string_split(line, chr(9)) AS fields
  FROM export_kept e JOIN export_headers h USING (dataset, file_name) WHERE line <> '' AND line_no > header_no
)"""


def _by_name(columns: dict[str, str]) -> str:
    return ", ".join(f"fields[nullif(list_position(names, '{name}'), 0)] AS {raw}" for raw, name in columns.items())


_BOUND = f""",
reserve_bound AS (
  SELECT line_id AS row_id, line_no, file_name, {_by_name(export_ops.RESERVE_HEADER_NAMES)}
  FROM export_data WHERE dataset = 'reserves'
),
energy_bound AS (
  SELECT line_id AS row_id, line_no, file_name,
    {", ".join(f"fields[{i}] AS {raw}" for i, raw in enumerate(export_ops.ENERGY_FIELDS, 1))}
  FROM export_data WHERE dataset = 'energy'
),
bad_times AS (
  SELECT file_name, line_no FROM (
    SELECT file_name, line_no, isp_utc, reserve_type, time_horizon, {nt('type_of_product')} AS product,
      coalesce({nt('area_map_code')}, {nt('map_code')}) AS area_code FROM reserve_bound)
  WHERE ({reserves_country_case()}) IS NOT NULL AND {nt('isp_utc')} IS NOT NULL AND {ts('isp_utc')} IS NULL
  UNION ALL
  SELECT file_name, line_no FROM (SELECT *, {nt('type_of_product')} AS product FROM energy_bound)
  WHERE ({energy_country_case(rules.STRICT)}) IS NOT NULL AND {nt('isp_utc')} IS NOT NULL AND {ts('isp_utc')} IS NULL
),
reasons AS (
  SELECT file_name, 1 AS rank, 'empty' AS reason, CAST(NULL AS BIGINT) AS first_line FROM export_headers WHERE n = 0
  UNION ALL
  SELECT file_name, 2, 'surplus_fields', min(line_no) FROM export_data
  WHERE len(fields) > CASE dataset WHEN 'reserves' THEN len(names) ELSE 17 END GROUP BY file_name
  UNION ALL
  SELECT file_name, 3, 'missing_column', header_no FROM header_lacks WHERE len(missing_columns) > 0
  UNION ALL
  SELECT file_name, 4, 'bad_time', min(line_no) FROM bad_times GROUP BY file_name
),
skipped AS (
  SELECT h.dataset, h.file_name, r.reason, r.first_line, greatest(h.n - 1, 0) AS data_lines
  FROM export_headers h JOIN reasons r USING (file_name)
  QUALIFY row_number() OVER (PARTITION BY h.file_name ORDER BY r.rank) = 1
)"""

HEADER_PROBLEMS_SQL = "WITH " + _FILES.strip() + "\nSELECT * FROM header_problems"
SKIPPED_EXPORT_FILES_SQL = "WITH " + _FILES.strip() + _BOUND + "\nSELECT * FROM skipped"


def _unskipped(sql: str) -> str:
    """The report's SQL with the lines of usable export files in place of the line tables."""
    for dataset in ("reserve", "energy"):
        lines = f"(SELECT * FROM {dataset}_bound WHERE file_name NOT IN (SELECT file_name FROM skipped))"
        sql = sql.replace(f"FROM {dataset}_rows", f"FROM {lines} {dataset}_rows")
    return sql


EXPORT_FOLDER_REPORT_SQL = (
    "WITH " + _FILES.strip() + _BOUND + "," + _unskipped(combined_hourly_sql()).removeprefix("WITH ")
)

# All columns of the landing but ``row_id``, which is tested by its promises.
EXPORT_LANDING_SQL = (
    "WITH " + _FILES.strip() + _BOUND + f""",
landable AS (SELECT file_name FROM export_headers EXCEPT SELECT file_name FROM skipped WHERE reason <> 'bad_time')
SELECT line_id, line_no, dataset, file_name, r.* EXCLUDE (row_id, file_name)
FROM export_data JOIN landable USING (file_name)
JOIN (({RESERVES_LANDING_SQL.replace("FROM reserve_rows", "FROM reserve_bound")})
  UNION ALL BY NAME ({ENERGY_LANDING_SQL.replace("FROM energy_rows", "FROM energy_bound")})) r ON r.row_id = line_id"""
)
