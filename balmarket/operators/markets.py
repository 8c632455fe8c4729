"""Figures drawn from the finished hourly report, and the lines that never reach it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balmarket import rules
from balmarket.functions.text import in_list_sql, parse_timestamp, sql_string, strip_sql
from balmarket.operators.landing import energy_landing, reserves_landing
from balmarket.operators.report import REPORT_MEASURES
from balmarket.sources.tables import energy_name_rule


def long_report(hourly: DataFrame, measures: tuple[str, ...] = REPORT_MEASURES) -> DataFrame:
    """The hourly report as one row per country, hour and measure that has a value."""
    return hourly.unpivot(["country", "isp_utc"], list(measures), "measure", "value").where("value IS NOT NULL")


def monthly_price_statistics(hourly: DataFrame) -> DataFrame:
    """Level and spread of every measure per country and month; every hour weighs the same.

    Quantiles are exact: between two neighbouring values they are interpolated
    linearly. A group has at most one value for each hour of its month.
    """
    month = F.trunc(F.col("isp_utc").cast("date"), "month").alias("month")
    table = long_report(hourly).groupBy("country", month, "measure").agg(
        F.count("*").alias("hours"),
        F.avg("value").alias("mean"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
        F.expr("percentile(value, array(0.5D, 0.95D)) AS quantiles"),
    )
    return table.selectExpr("* EXCEPT (quantiles)", "quantiles[0] AS median", "quantiles[1] AS p95")


def _unlisted(codes: DataFrame, catalog: DataFrame, dataset: str, listed: list[str], lost: dict[str, str]) -> DataFrame:
    """Codes of a reported country missing from its list; ``lost`` names each country's column of lost lines."""
    plain = f"lower({strip_sql('map_code')})"
    areas = catalog.selectExpr(f"{plain} AS plain", "coalesce(country, substring(map_code, 1, 2)) AS country")
    areas = areas.where(f"country IN {in_list_sql(rules.COUNTRIES)}").distinct()
    lines = " ".join(f"WHEN {sql_string(country)} THEN {column}" for country, column in lost.items())
    return (
        codes.where(f"area_code IS NOT NULL AND area_code NOT IN {in_list_sql(listed)}")
        .selectExpr("*", f"lower({strip_sql('area_code')}) AS plain")
        .join(areas, "plain")
        .selectExpr(f"'{dataset}' AS dataset", "area_code", "country", "rows", f"CASE country {lines} END AS lost_rows")
    )


def unreported_areas(reserve_raw: DataFrame, energy_raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Area codes that the catalog gives to a reported country but the report's lists miss.

    Case and surrounding white space do not tell codes apart in the catalog,
    but do in the lists. ``lost_rows`` are lines that would be eligible if the
    code were listed. Lines are counted by code first; only codes are joined.
    """
    kind = f"reserve_type IN {in_list_sql(rules.RESERVE_TYPES)}"
    reserves = reserves_landing(reserve_raw).groupBy("area_code").agg(
        F.count("*").alias("rows"),
        F.expr(f"count_if({kind} AND time_horizon = 'Daily' AND product = 'Standard') AS daily"),
        F.expr(f"count_if({kind} AND time_horizon = 'Hourly' AND product IS NULL) AS hourly"),
    )
    kind = f"reserve_type IN {in_list_sql(rules.ENERGY_TYPES)}"
    energy = energy_landing(energy_raw).groupBy(F.col("map_code").alias("area_code")).agg(
        F.count("*").alias("rows"),
        *[
            F.expr(f"count_if({kind} AND product = {sql_string(product)}) AS lost_{country}")
            for country, product in rules.ENERGY_PRODUCT.items()
        ],
    )
    by_horizon = {c: "daily" if c in rules.RESERVES_DAILY_STANDARD else "hourly" for c in rules.COUNTRIES}
    return _unlisted(
        reserves, catalog, "reserves", [c for codes in rules.RESERVES_AREAS.values() for c in codes], by_horizon
    ).unionByName(
        _unlisted(
            energy, catalog, "energy", [c for codes in rules.energy_areas(rules.STRICT).values() for c in codes],
            {c: f"lost_{c}" for c in rules.COUNTRIES},
        )
    )


def energy_line_preview(raw: DataFrame, lo: str, hi: str, codes: tuple[str, ...], n: int) -> DataFrame:
    """The ``n`` lines with the least row ids among the codes' lines in the closed window, as delivered.

    Times are compared as text, which a scan can use to skip lines; a text
    that only looks like a time never qualifies.
    """
    rows = (
        raw.where(f"map_code IN {in_list_sql(codes)} AND isp_utc BETWEEN {sql_string(lo)} AND {sql_string(hi)}")
        .where(energy_name_rule()).where(parse_timestamp("isp_utc").isNotNull())
        .orderBy("row_id").limit(n)
    )
    return rows.select(F.row_number().over(Window.orderBy("row_id")).alias("position"), *raw.columns)
