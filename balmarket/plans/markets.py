"""Jobs on revised files, price statistics, unlisted areas, and a look at raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from balmarket import rules
from balmarket.operators import copies as copy_ops
from balmarket.operators import markets as market_ops
from balmarket.operators import report as report_ops
from balmarket.plans.landing import ENERGY_LANDING_SQL, RESERVES_LANDING_SQL
from balmarket.plans.reports import COMBINED_REPORT_HOURLY_SQL
from balmarket.plans.sql_common import (
    energy_country_case,
    file_month,
    in_list,
    name_rule,
    nt,
    reserves_country_case,
    strip,
    ts,
)
from balmarket.sources.tables import ENERGY_ROWS_COLUMNS, energy_rows, read_table, reserve_rows

PREVIEW_WINDOW = ("2025-10-23 10:00:00", "2025-10-23 11:00:00")
PREVIEW_CODES = ("CZ", "AT", "DE", "DE-LU", "DE_LU", "DE_TransnetBW")


def file_revision_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per revised copy of a month's file, what it changed against the original."""
    return copy_ops.file_revision_summary(reserve_rows(spark, folder), energy_rows(spark, folder))


def latest_copy_report(
    spark: SparkSession, folder: str, start_month: str | None = None, end_month: str | None = None
) -> DataFrame:
    """The combined report from each month's newest file, next to the one that averages all copies.

    The ``avg_`` measures are those of the report over all copies; an hour
    that one of the two reports lacks has no measures of it.
    """
    reserves, energy = reserve_rows(spark, folder), energy_rows(spark, folder)
    newest = report_ops.combined_report_hourly(
        copy_ops.newest_reserve_lines(reserves), copy_ops.newest_energy_lines(energy), start_month, end_month
    )
    averaged = report_ops.combined_report_hourly(reserves, energy, start_month, end_month)
    averaged = averaged.withColumnsRenamed({m: f"avg_{m}" for m in report_ops.REPORT_MEASURES})
    return newest.join(averaged, ["country", "isp_utc"], "full")


def monthly_price_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean, range, median and 95 % quantile of every price in the combined report."""
    return market_ops.monthly_price_statistics(
        report_ops.combined_report_hourly(reserve_rows(spark, folder), energy_rows(spark, folder))
    )


def unreported_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Area codes of reported countries that the report misses, with the lines lost to it."""
    return market_ops.unreported_areas(
        reserve_rows(spark, folder), energy_rows(spark, folder), read_table(spark, folder, "area_catalog")
    )


def energy_line_preview(
    spark: SparkSession,
    folder: str,
    lo: str = PREVIEW_WINDOW[0],
    hi: str = PREVIEW_WINDOW[1],
    codes: tuple[str, ...] = PREVIEW_CODES,
    n: int = 10,
) -> DataFrame:
    """The first raw energy lines of some area codes in a time window, as delivered."""
    return market_ops.energy_line_preview(energy_rows(spark, folder), lo, hi, codes, n)


# Reference SQL.
_COPY = r"' \([0-9]+\)\.csv$'"


def _revision_sql(dataset: str, entry: tuple[str, ...], prices: tuple[str, ...]) -> str:
    """Numbers equal lines in each file; lines with equal numbers pair up."""
    lines = f"{dataset}_l"

    def pairs(columns: tuple[str, ...]) -> str:
        numbered = f"(SELECT *, row_number() OVER (PARTITION BY file_name, {', '.join(columns)}) AS k FROM {lines})"
        same = " AND ".join(f"o.{c} IS NOT DISTINCT FROM c.{c}" for c in columns)
        return (
            f"(SELECT c.file_name, count(*) AS n FROM {numbered} o JOIN {numbered} c ON o.k = c.k AND {same} "
            f"AND o.file_name <> c.file_name AND o.file_name = regexp_replace(c.file_name, {_COPY}, '.csv') GROUP BY 1)"
        )

    return f"""
SELECT '{dataset}' AS dataset, file_month, file_name, o AS original_lines, c AS copy_lines, c - paired AS added,
  o - paired AS dropped, paired - same AS repriced, same AS unchanged
FROM (
  SELECT f.file_month, f.file_name, f.c, coalesce(o.c, 0) AS o, coalesce(e.n, 0) AS paired, coalesce(p.n, 0) AS same
  FROM (SELECT file_month, file_name, count(*) AS c FROM {lines} GROUP BY ALL) f
  LEFT JOIN (SELECT file_name, count(*) AS c FROM {lines} GROUP BY ALL) o
    ON o.file_name = regexp_replace(f.file_name, {_COPY}, '.csv')
  LEFT JOIN {pairs(entry)} e ON e.file_name = f.file_name
  LEFT JOIN {pairs(entry + prices)} p ON p.file_name = f.file_name
  WHERE regexp_matches(f.file_name, {_COPY}))"""


FILE_REVISION_SUMMARY_SQL = (
    f"WITH reserves_l AS ({RESERVES_LANDING_SQL}), energy_l AS ({ENERGY_LANDING_SQL})"
    + _revision_sql("reserves", copy_ops.RESERVE_ENTRY, ("price",))
    + "\nUNION ALL"
    + _revision_sql("energy", copy_ops.ENERGY_ENTRY, tuple(copy_ops.ENERGY_PRICE_COLUMNS))
)


def _newest_sql(table: str, keyword: str, country: str, area: str, updated: str) -> str:
    """A line table reduced to distinct lines of each month's newest file that is not rejected."""
    return f"""(
  SELECT DISTINCT 0 AS row_id, * EXCLUDE (row_id) FROM {table} WHERE file_name IN (
    SELECT file_name FROM {table} WHERE {name_rule(keyword)} AND file_name NOT IN (
      SELECT file_name FROM (SELECT file_name, isp_utc, reserve_type, {nt('type_of_product')} AS product, {area} FROM {table})
      WHERE ({country}) IS NOT NULL AND {nt('isp_utc')} IS NOT NULL AND {ts('isp_utc')} IS NULL)
    GROUP BY file_name
    QUALIFY row_number() OVER (PARTITION BY {file_month()} ORDER BY max({ts(updated)}) DESC NULLS LAST,
      CASE WHEN regexp_matches(file_name, {_COPY}) THEN CAST(regexp_extract(file_name, ' \\(([0-9]+)\\)\\.csv$', 1) AS BIGINT)
        ELSE 0 END DESC, file_name DESC) = 1)) {table}"""


_NEWEST = COMBINED_REPORT_HOURLY_SQL.replace(
    "FROM reserve_rows",
    "FROM " + _newest_sql(
        "reserve_rows", rules.RESERVES_KEYWORD, reserves_country_case(),
        f"time_horizon, coalesce({nt('area_map_code')}, {nt('map_code')}) AS area_code",
        f"coalesce({nt('update_time_utc')}, {nt('update_time')})",
    ),
).replace(
    "FROM energy_rows",
    "FROM " + _newest_sql(
        "energy_rows", rules.ENERGY_KEYWORD, energy_country_case(rules.STRICT), "map_code", nt("update_time")
    ),
)
_RENAMED = ", ".join(f"a.{m} AS avg_{m}" for m in report_ops.REPORT_MEASURES)
LATEST_COPY_REPORT_SQL = f"""
SELECT coalesce(n.country, a.country) AS country, coalesce(n.isp_utc, a.isp_utc) AS isp_utc,
  n.* EXCLUDE (country, isp_utc), {_RENAMED}
FROM ({_NEWEST}) n FULL JOIN ({COMBINED_REPORT_HOURLY_SQL}) a ON n.country = a.country AND n.isp_utc = a.isp_utc"""

MONTHLY_PRICE_STATISTICS_SQL = f"""
SELECT country, CAST(date_trunc('month', isp_utc) AS DATE) AS month, measure, count(*) AS hours, avg(v) AS mean,
  min(v) AS least, max(v) AS greatest, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.95) AS p95
FROM (UNPIVOT ({COMBINED_REPORT_HOURLY_SQL}) ON {", ".join(report_ops.REPORT_MEASURES)} INTO NAME measure VALUE v)
GROUP BY ALL"""


def _unreported_sql(dataset: str, landing: str, code: str, listed, eligible: dict[str, str]) -> str:
    lost = " OR ".join(f"(c.country = '{country}' AND {rule})" for country, rule in eligible.items())
    return f"""
SELECT '{dataset}' AS dataset, l.{code} AS area_code, c.country, count(*) AS rows, count(*) FILTER ({lost}) AS lost_rows
FROM ({landing}) l
JOIN (SELECT DISTINCT lower({strip('map_code')}) AS plain, coalesce(country, left(map_code, 2)) AS country
  FROM area_catalog) c ON plain = lower({strip('l.' + code)})
WHERE c.country IN {in_list(rules.COUNTRIES)} AND l.{code} NOT IN {in_list(listed)} GROUP BY ALL"""


_R, _E = f"reserve_type IN {in_list(rules.RESERVE_TYPES)}", f"reserve_type IN {in_list(rules.ENERGY_TYPES)}"
UNREPORTED_AREAS_SQL = (
    _unreported_sql(
        "reserves", RESERVES_LANDING_SQL, "area_code", [c for v in rules.RESERVES_AREAS.values() for c in v],
        {c: f"{_R} AND time_horizon = 'Daily' AND product = 'Standard'" for c in rules.RESERVES_DAILY_STANDARD}
        | {"PL": f"{_R} AND time_horizon = 'Hourly' AND product IS NULL"},
    )
    + "\nUNION ALL"
    + _unreported_sql(
        "energy", ENERGY_LANDING_SQL, "map_code", [c for v in rules.energy_areas(rules.STRICT).values() for c in v],
        {c: f"{_E} AND product = '{product}'" for c, product in rules.ENERGY_PRODUCT.items()},
    )
)

ENERGY_LINE_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY row_id) AS INTEGER) AS position, {", ".join(ENERGY_ROWS_COLUMNS)}
FROM energy_rows
WHERE {name_rule(rules.ENERGY_KEYWORD)} AND map_code IN {in_list(PREVIEW_CODES)}
  AND {ts('isp_utc')} BETWEEN TIMESTAMP '{PREVIEW_WINDOW[0]}' AND TIMESTAMP '{PREVIEW_WINDOW[1]}'
ORDER BY row_id LIMIT 10"""
