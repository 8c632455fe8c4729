"""Landing jobs: typed line tables and the file rejection reports."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from balmarket import rules
from balmarket.operators import landing as landing_ops
from balmarket.operators import quarantine as quarantine_ops
from balmarket.operators.energy import eligible_energy
from balmarket.operators.reserves import eligible_reserves
from balmarket.plans.sql_common import (
    ENERGY_LANDED,
    RESERVES_ELIGIBLE,
    RESERVES_LANDED,
    energy_country_case,
    energy_eligible,
    file_month,
    name_rule,
    nt,
    num,
    ts,
)
from balmarket.sinks.report import write_landing
from balmarket.sources.tables import energy_rows, reserve_rows


def reserves_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Typed reserve lines, header generations reconciled (see ``operators.landing``)."""
    return landing_ops.reserves_landing(reserve_rows(spark, folder))


def energy_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Typed energy lines bound by position, six prices converted."""
    return landing_ops.energy_landing(energy_rows(spark, folder))


def write_landing_tables(
    spark: SparkSession, folder: str, out_root: str, mode: str = "overwrite"
) -> dict[str, str]:
    """Writes both typed landing tables under ``out_root``, partitioned by file month.

    With the default mode only the months present in the lines are replaced,
    so landing one month's files again leaves the other months alone.
    Returns the table locations.
    """
    paths = {
        "reserves_landing": posixpath.join(out_root, "reserves_landing"),
        "energy_landing": posixpath.join(out_root, "energy_landing"),
    }
    write_landing(reserves_landing(spark, folder), paths["reserves_landing"], mode)
    write_landing(energy_landing(spark, folder), paths["energy_landing"], mode)
    return paths


def reserve_file_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Reserve files rejected whole for an unparsable time on an eligible line."""
    return quarantine_ops.reserve_file_quarantine(reserve_rows(spark, folder))


def energy_file_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Energy files rejected whole, per eligibility profile."""
    return quarantine_ops.energy_file_quarantine(energy_rows(spark, folder))


RESERVES_LANDING_SQL = f"""
SELECT CAST(row_id AS BIGINT) AS row_id, file_name, {file_month()} AS file_month,
  {ts(nt('isp_utc'))} AS isp,
  ({nt('isp_utc')} IS NOT NULL AND {ts(nt('isp_utc'))} IS NULL) AS isp_bad,
  {nt('resolution_code')} AS resolution_code,
  coalesce({nt('area_map_code')}, {nt('map_code')}) AS area_code,
  coalesce({nt('area_display_name')}, {nt('area_name')}) AS area_display_name,
  {nt('reserve_type')} AS reserve_type, {nt('time_horizon')} AS time_horizon,
  {nt('type_of_product')} AS product, {nt('direction')} AS direction,
  {num(nt('price_mw_isp'))} AS price,
  {ts("coalesce(" + nt('update_time_utc') + ", " + nt('update_time') + ")")} AS update_time,
  {nt('instance_code')} AS instance_code
FROM reserve_rows WHERE {name_rule(rules.RESERVES_KEYWORD)}"""

ENERGY_LANDING_SQL = f"""
SELECT CAST(row_id AS BIGINT) AS row_id, file_name, {file_month()} AS file_month,
  {ts(nt('isp_utc'))} AS isp,
  ({nt('isp_utc')} IS NOT NULL AND {ts(nt('isp_utc'))} IS NULL) AS isp_bad,
  {nt('resolution_code')} AS resolution_code, {nt('area_code')} AS area_code,
  {nt('area_display_name')} AS area_display_name, {nt('area_type_code')} AS area_type_code,
  {nt('map_code')} AS map_code, {nt('reserve_type')} AS reserve_type, {nt('type_of_product')} AS product,
  {num(nt('load_up_price'))} AS load_up, {num(nt('load_down_price'))} AS load_down,
  {num(nt('generation_up_price'))} AS gen_up, {num(nt('generation_down_price'))} AS gen_down,
  {num(nt('not_specified_up_price'))} AS ns_up, {num(nt('not_specified_down_price'))} AS ns_down,
  {nt('price_type')} AS price_type, {nt('currency')} AS currency,
  {ts(nt('update_time'))} AS update_time
FROM energy_rows WHERE {name_rule(rules.ENERGY_KEYWORD)}"""

RESERVE_FILE_QUARANTINE_SQL = (
    "WITH " + RESERVES_LANDED.strip() + "," + RESERVES_ELIGIBLE
    + """
SELECT file_name, count(*) AS eligible_rows, count(*) FILTER (WHERE isp_bad) AS bad_time_rows
FROM reserves_eligible GROUP BY file_name HAVING count(*) FILTER (WHERE isp_bad) > 0"""
)

ENERGY_FILE_QUARANTINE_SQL = (
    "WITH " + ENERGY_LANDED.strip() + "\n"
    + "\nUNION ALL\n".join(
        f"""SELECT '{p}' AS profile, file_name, count(*) AS eligible_rows,
  count(*) FILTER (WHERE isp_bad) AS bad_time_rows
FROM energy_landed WHERE ({energy_country_case(p)}) IS NOT NULL
GROUP BY file_name HAVING count(*) FILTER (WHERE isp_bad) > 0"""
        for p in rules.PROFILES
    )
)


RESERVES_ELIGIBLE_COLUMNS = (
    "row_id", "file_name", "country", "area_code", "isp", "isp_bad", "rtype", "dir",
    "resolution_code", "price", "adj_price",
)
ENERGY_ELIGIBLE_COLUMNS = ("row_id", "file_name", "country", "map_code", "isp", "isp_bad", "etype", "up", "down")


def reserves_eligible(spark: SparkSession, folder: str) -> DataFrame:
    """Reserve lines that pass the report's rules, with country, short type,
    resolved direction and hourly (resolution-adjusted) price; no file
    rejection or period applied."""
    return eligible_reserves(reserve_rows(spark, folder)).select(*RESERVES_ELIGIBLE_COLUMNS)


def _energy_eligible(spark: SparkSession, folder: str, profile: str) -> DataFrame:
    return eligible_energy(energy_rows(spark, folder), profile).select(*ENERGY_ELIGIBLE_COLUMNS)


def energy_eligible_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Energy lines eligible under the strict rules, with country, type and up/down price."""
    return _energy_eligible(spark, folder, rules.STRICT)


def energy_eligible_tso(spark: SparkSession, folder: str) -> DataFrame:
    """Energy lines eligible under the tso rules."""
    return _energy_eligible(spark, folder, rules.TSO)


def energy_eligible_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Energy lines eligible under the lenient rules."""
    return _energy_eligible(spark, folder, rules.LENIENT)


RESERVES_ELIGIBLE_SQL = (
    "WITH " + RESERVES_LANDED.strip() + "," + RESERVES_ELIGIBLE
    + f"\nSELECT {', '.join(RESERVES_ELIGIBLE_COLUMNS)} FROM reserves_eligible"
)


def _energy_eligible_sql(profile: str) -> str:
    return (
        "WITH " + ENERGY_LANDED.strip() + "," + energy_eligible(profile)
        + f"\nSELECT {', '.join(ENERGY_ELIGIBLE_COLUMNS)} FROM energy_eligible"
    )


ENERGY_ELIGIBLE_STRICT_SQL = _energy_eligible_sql(rules.STRICT)
ENERGY_ELIGIBLE_TSO_SQL = _energy_eligible_sql(rules.TSO)
ENERGY_ELIGIBLE_LENIENT_SQL = _energy_eligible_sql(rules.LENIENT)
