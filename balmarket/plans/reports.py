"""Report jobs over a folder of raw line tables.

Each job takes ``(spark, folder, **parameters)``: ``folder`` holds
``reserve_rows.parquet`` and ``energy_rows.parquet``. Months are ``yyyy-MM``
and inclusive; leaving either out means the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from balmarket import rules
from balmarket.operators import energy as energy_ops
from balmarket.operators import report as report_ops
from balmarket.operators import reserves as reserve_ops
from balmarket.plans.sql_common import (
    ENERGY_LANDED,
    RESERVES_ELIGIBLE,
    RESERVES_LANDED,
    energy_hourly_sql,
    reserves_hourly_sql,
)
from balmarket.sources.tables import energy_rows, reserve_rows


def reserves_hourly(
    spark: SparkSession, folder: str, start_month: str | None = None, end_month: str | None = None
) -> DataFrame:
    """Hourly mean reserve capacity price per country (aFRR/mFRR up and down, FCR)."""
    return reserve_ops.reserves_hourly(reserve_rows(spark, folder), start_month, end_month)


def energy_hourly(
    spark: SparkSession, folder: str, start_month: str | None = None, end_month: str | None = None
) -> DataFrame:
    """Hourly mean activated energy price per country, strict rules, zero-filled."""
    return energy_ops.energy_hourly(energy_rows(spark, folder), start_month, end_month, rules.STRICT)


def energy_hourly_tso(
    spark: SparkSession, folder: str, start_month: str | None = None, end_month: str | None = None
) -> DataFrame:
    """Energy hourly prices under the tso rules (Amprion/LU code added, no SK)."""
    return energy_ops.energy_hourly(energy_rows(spark, folder), start_month, end_month, rules.TSO)


def energy_hourly_lenient(
    spark: SparkSession, folder: str, start_month: str | None = None, end_month: str | None = None
) -> DataFrame:
    """Energy hourly prices under the lenient rules (any aFRR/mFRR variant, any DE code)."""
    return energy_ops.energy_hourly(energy_rows(spark, folder), start_month, end_month, rules.LENIENT)


def combined_report_hourly(
    spark: SparkSession, folder: str, start_month: str | None = None, end_month: str | None = None
) -> DataFrame:
    """The main report: reserves and strict energy per country and hour."""
    return report_ops.combined_report_hourly(
        reserve_rows(spark, folder), energy_rows(spark, folder), start_month, end_month
    )


def combined_report_daily(
    spark: SparkSession, folder: str, start_month: str | None = None, end_month: str | None = None
) -> DataFrame:
    """Daily means of the combined hourly report per country and UTC day."""
    return report_ops.combined_report_daily(
        reserve_rows(spark, folder), energy_rows(spark, folder), start_month, end_month
    )


def reserves_daily(
    spark: SparkSession, folder: str, start_month: str | None = None, end_month: str | None = None
) -> DataFrame:
    """Daily means of the reserves hourly table alone."""
    return report_ops.reserves_daily(reserve_rows(spark, folder), start_month, end_month)


def energy_daily(
    spark: SparkSession, folder: str, start_month: str | None = None, end_month: str | None = None
) -> DataFrame:
    """Daily means of the strict energy hourly table alone."""
    return report_ops.energy_daily(energy_rows(spark, folder), start_month, end_month)


def fcr_hourly(
    spark: SparkSession, folder: str, start_month: str | None = None, end_month: str | None = None
) -> DataFrame:
    """Hourly mean FCR price per country, FCR-only hours included."""
    return reserve_ops.fcr_hourly(reserve_rows(spark, folder), start_month, end_month)


def area_reserves_hourly(
    spark: SparkSession, folder: str, start_month: str | None = None, end_month: str | None = None
) -> DataFrame:
    """Reserve hourly measures per single area code."""
    return reserve_ops.area_reserves_hourly(reserve_rows(spark, folder), start_month, end_month)


def area_energy_hourly(
    spark: SparkSession, folder: str, start_month: str | None = None, end_month: str | None = None
) -> DataFrame:
    """Strict energy hourly measures per single map code."""
    return energy_ops.area_energy_hourly(energy_rows(spark, folder), start_month, end_month)


# Reference SQL (DuckDB, over the raw tables) of the report jobs, whole tables.
RESERVES_HOURLY_SQL = reserves_hourly_sql()
ENERGY_HOURLY_SQL = energy_hourly_sql(profile=rules.STRICT)
ENERGY_HOURLY_TSO_SQL = energy_hourly_sql(profile=rules.TSO)
ENERGY_HOURLY_LENIENT_SQL = energy_hourly_sql(profile=rules.LENIENT)

def combined_hourly_sql(start_month: str | None = None, end_month: str | None = None) -> str:
    """Reference SQL of the combined hourly report; ends with ``SELECT * FROM combined``."""
    return (
        "WITH "
        + RESERVES_LANDED.strip()
        + ","
        + RESERVES_ELIGIBLE
        + ","
        + reserves_hourly_sql(start_month, end_month, cte=True)
        + ","
        + ENERGY_LANDED
        + ","
        + energy_hourly_sql(start_month, end_month, cte=True)
        + """,
combined AS (
  SELECT coalesce(r.country, e.country) AS country, coalesce(r.isp_utc, e.isp_utc) AS isp_utc,
    r.rz_afrr_up, r.rz_afrr_down, r.rz_mfrr_up, r.rz_mfrr_down, r.rz_fcr,
    e.re_afrr_up, e.re_mfrr_up, e.re_afrr_down, e.re_mfrr_down
  FROM reserves_hourly r FULL JOIN energy_hourly e ON r.country = e.country AND r.isp_utc = e.isp_utc
)
SELECT * FROM combined"""
    )


_BOTH_SIDES = combined_hourly_sql().removesuffix("SELECT * FROM combined")

COMBINED_REPORT_HOURLY_SQL = _BOTH_SIDES + "SELECT * FROM combined"

COMBINED_REPORT_DAILY_SQL = (
    _BOTH_SIDES
    + """SELECT country, CAST(isp_utc AS DATE) AS day,
  avg(rz_afrr_up) AS rz_afrr_up, avg(rz_afrr_down) AS rz_afrr_down, avg(rz_mfrr_up) AS rz_mfrr_up,
  avg(rz_mfrr_down) AS rz_mfrr_down, avg(rz_fcr) AS rz_fcr, avg(re_afrr_up) AS re_afrr_up,
  avg(re_mfrr_up) AS re_mfrr_up, avg(re_afrr_down) AS re_afrr_down, avg(re_mfrr_down) AS re_mfrr_down
FROM combined GROUP BY country, CAST(isp_utc AS DATE)"""
)

RESERVES_DAILY_SQL = (
    "WITH " + RESERVES_LANDED.strip() + "," + RESERVES_ELIGIBLE + "," + reserves_hourly_sql(cte=True)
    + """
SELECT country, CAST(isp_utc AS DATE) AS day, avg(rz_afrr_up) AS rz_afrr_up, avg(rz_afrr_down) AS rz_afrr_down,
  avg(rz_mfrr_up) AS rz_mfrr_up, avg(rz_mfrr_down) AS rz_mfrr_down, avg(rz_fcr) AS rz_fcr
FROM reserves_hourly GROUP BY country, CAST(isp_utc AS DATE)"""
)

ENERGY_DAILY_SQL = (
    "WITH " + ENERGY_LANDED.strip() + "," + energy_hourly_sql(cte=True)
    + """
SELECT country, CAST(isp_utc AS DATE) AS day, avg(re_afrr_up) AS re_afrr_up, avg(re_mfrr_up) AS re_mfrr_up,
  avg(re_afrr_down) AS re_afrr_down, avg(re_mfrr_down) AS re_mfrr_down
FROM energy_hourly GROUP BY country, CAST(isp_utc AS DATE)"""
)

FCR_HOURLY_SQL = (
    "WITH " + RESERVES_LANDED.strip() + "," + RESERVES_ELIGIBLE + "," + reserves_hourly_sql(cte=True)
    + """
SELECT country, hour AS isp_utc, count(*) AS fcr_rows, avg(adj_price) AS rz_fcr
FROM reserves_kept WHERE rtype = 'FCR' GROUP BY country, hour"""
)

AREA_RESERVES_HOURLY_SQL = (
    "WITH " + RESERVES_LANDED.strip() + "," + RESERVES_ELIGIBLE + ","
    + reserves_hourly_sql(cte=True, keys=("area_code", "country"))
    + "\nSELECT * FROM reserves_hourly"
)

AREA_ENERGY_HOURLY_SQL = energy_hourly_sql(keys=("map_code", "country"))
