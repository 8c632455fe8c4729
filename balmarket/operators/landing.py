"""Typed landing of raw export lines.

Both functions are pure projections of the raw line tables: a name-rule
filter plus per-column conversions. Every later job starts from them, and
Catalyst prunes the conversions (and the scanned columns) a job does not use,
so sharing one landing definition costs nothing at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from balmarket.functions.text import (
    file_month_sql,
    null_if_token_sql,
    parse_number_sql,
    parse_timestamp_sql,
    quote,
)
from balmarket.sources.tables import energy_name_rule, reserves_name_rule

RESERVES_LANDING_COLUMNS = (
    "row_id", "file_name", "file_month", "isp", "isp_bad", "resolution_code",
    "area_code", "area_display_name", "reserve_type", "time_horizon", "product",
    "direction", "price", "update_time", "instance_code",
)

ENERGY_LANDING_COLUMNS = (
    "row_id", "file_name", "file_month", "isp", "isp_bad", "resolution_code",
    "area_code", "area_display_name", "area_type_code", "map_code", "reserve_type",
    "product", "load_up", "load_down", "gen_up", "gen_down", "ns_up", "ns_down",
    "price_type", "currency", "update_time",
)

# Energy price columns: landed name -> raw column.
ENERGY_PRICE_COLUMNS = {
    "load_up": "load_up_price",
    "load_down": "load_down_price",
    "gen_up": "generation_up_price",
    "gen_down": "generation_down_price",
    "ns_up": "not_specified_up_price",
    "ns_down": "not_specified_down_price",
}


def _nt(name: str) -> str:
    return null_if_token_sql(quote(name))


def _time_sql(raw_isp: str) -> tuple[str, str]:
    text = _nt(raw_isp)
    isp = parse_timestamp_sql(text)
    return isp, f"({text} IS NOT NULL AND {isp} IS NULL)"


def reserves_landing_sql() -> list[str]:
    """The reserve landing projection as SQL expressions over the raw columns."""
    isp, isp_bad = _time_sql("isp_utc")
    update_time = f"coalesce({_nt('update_time_utc')}, {_nt('update_time')})"
    return [
        "CAST(row_id AS BIGINT) AS row_id",
        "file_name",
        f"{file_month_sql('file_name')} AS file_month",
        f"{isp} AS isp",
        f"{isp_bad} AS isp_bad",
        f"{_nt('resolution_code')} AS resolution_code",
        f"coalesce({_nt('area_map_code')}, {_nt('map_code')}) AS area_code",
        f"coalesce({_nt('area_display_name')}, {_nt('area_name')}) AS area_display_name",
        f"{_nt('reserve_type')} AS reserve_type",
        f"{_nt('time_horizon')} AS time_horizon",
        f"{_nt('type_of_product')} AS product",
        f"{_nt('direction')} AS direction",
        f"{parse_number_sql(_nt('price_mw_isp'))} AS price",
        f"{parse_timestamp_sql(update_time)} AS update_time",
        f"{_nt('instance_code')} AS instance_code",
    ]


def energy_landing_sql() -> list[str]:
    """The energy landing projection as SQL expressions over the raw columns."""
    isp, isp_bad = _time_sql("isp_utc")
    return [
        "CAST(row_id AS BIGINT) AS row_id",
        "file_name",
        f"{file_month_sql('file_name')} AS file_month",
        f"{isp} AS isp",
        f"{isp_bad} AS isp_bad",
        *[
            f"{_nt(c)} AS {c}"
            for c in ("resolution_code", "area_code", "area_display_name", "area_type_code", "map_code", "reserve_type")
        ],
        f"{_nt('type_of_product')} AS product",
        *[f"{parse_number_sql(_nt(raw))} AS {name}" for name, raw in ENERGY_PRICE_COLUMNS.items()],
        f"{_nt('price_type')} AS price_type",
        f"{_nt('currency')} AS currency",
        f"{parse_timestamp_sql(_nt('update_time'))} AS update_time",
    ]


def reserves_landing(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw reserve lines -> typed rows, header generations reconciled.

    Old-header columns (``map_code``, ``area_name``, ``update_time``) fill the
    new names when the new-header column is missing. Null tokens become NULL,
    the ISP text becomes ``timestamp_ntz`` (``isp_bad`` marks text that is not
    a valid time) and the price text becomes a double. ``keep`` names extra
    columns of ``raw`` to carry along unchanged.
    """
    return raw.filter(reserves_name_rule()).selectExpr(*reserves_landing_sql(), *[quote(k) for k in keep])


def energy_landing(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw energy lines -> typed rows; the six prices become doubles.

    Currency and price type are carried as text and never converted.
    ``keep`` names extra columns of ``raw`` to carry along unchanged.
    """
    return raw.filter(energy_name_rule()).selectExpr(*energy_landing_sql(), *[quote(k) for k in keep])
