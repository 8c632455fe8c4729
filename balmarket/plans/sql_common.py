"""SQL building blocks of the reference queries used to test the Spark jobs.

The reference queries are written for DuckDB over the raw tables
(``reserve_rows``, ``energy_rows``, ``file_listing``) registered as views.
They state each job's result in a plain, unfused shape (separate aggregates,
then joins), so a test comparing them with the fused
Spark plans checks the fusion too. This module holds the shared pieces:
null tokens, time and number parsing, landing and eligibility.
"""

from __future__ import annotations

from balmarket import rules
from balmarket.functions.text import NULL_TOKENS, WHITESPACE_CLASS, month_bounds


def _lit(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def in_list(values) -> str:
    return "(" + ", ".join(_lit(v) for v in values) + ")"


TOKENS = in_list(NULL_TOKENS)
TS_RE = r"'\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}'"
NUM_RE = r"'[+-]?\d+(\.\d+)?([eE][+-]?\d+)?'"


def nt(col: str) -> str:
    """SQL: NULL for a null token."""
    return f"(CASE WHEN {col} IN {TOKENS} THEN NULL ELSE {col} END)"


def ts(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, {TS_RE}) THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S') END)"


def num(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, {NUM_RE}) THEN TRY_CAST({expr} AS DOUBLE) END)"


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"


def file_month(expr: str = "file_name") -> str:
    return (
        f"(CASE WHEN regexp_matches({expr}, '^\\d{{4}}_\\d{{2}}') THEN "
        f"TRY_CAST(substr({expr}, 1, 4) || '-' || substr({expr}, 6, 2) || '-01' AS DATE) END)"
    )


def name_rule(keyword: str, col: str = "file_name") -> str:
    return f"(contains({col}, {_lit(keyword)}) AND ends_with({col}, '.csv'))"


RESERVES_LANDED = f"""
reserves_landed AS (
  SELECT row_id, file_name, {file_month()} AS file_month,
    {ts(nt('isp_utc'))} AS isp,
    ({nt('isp_utc')} IS NOT NULL AND {ts(nt('isp_utc'))} IS NULL) AS isp_bad,
    {nt('resolution_code')} AS resolution_code,
    coalesce({nt('area_map_code')}, {nt('map_code')}) AS area_code,
    {nt('reserve_type')} AS reserve_type,
    {nt('time_horizon')} AS time_horizon,
    {nt('type_of_product')} AS product,
    {nt('direction')} AS direction,
    {num(nt('price_mw_isp'))} AS price
  FROM reserve_rows
  WHERE {name_rule(rules.RESERVES_KEYWORD)}
)"""

ENERGY_LANDED = f"""
energy_landed AS (
  SELECT row_id, file_name, {file_month()} AS file_month,
    {ts(nt('isp_utc'))} AS isp,
    ({nt('isp_utc')} IS NOT NULL AND {ts(nt('isp_utc'))} IS NULL) AS isp_bad,
    {nt('map_code')} AS map_code,
    {nt('reserve_type')} AS reserve_type,
    {nt('type_of_product')} AS product,
    {nt('currency')} AS currency,
    {num(nt('load_up_price'))} AS load_up,
    {num(nt('load_down_price'))} AS load_down,
    {num(nt('generation_up_price'))} AS gen_up,
    {num(nt('generation_down_price'))} AS gen_down,
    {num(nt('not_specified_up_price'))} AS ns_up,
    {num(nt('not_specified_down_price'))} AS ns_down
  FROM energy_rows
  WHERE {name_rule(rules.ENERGY_KEYWORD)}
)"""


def reserves_country_case() -> str:
    types = in_list(rules.RESERVE_TYPES)
    arms = []
    for country in rules.RESERVES_DAILY_STANDARD:
        codes = in_list(rules.RESERVES_AREAS[country])
        arms.append(
            f"WHEN reserve_type IN {types} AND time_horizon = 'Daily' AND product = 'Standard' "
            f"AND area_code IN {codes} THEN '{country}'"
        )
    arms.append(
        f"WHEN reserve_type IN {types} AND area_code = 'PL' AND time_horizon = 'Hourly' "
        f"AND product IS NULL THEN 'PL'"
    )
    return "CASE " + " ".join(arms) + " END"


# Eligible reserve rows with country, short type, direction and adjusted price.
RESERVES_ELIGIBLE = f"""
reserves_eligible AS (
  SELECT *,
    CASE reserve_type WHEN {_lit(rules.FCR)} THEN 'FCR' WHEN {_lit(rules.AFRR)} THEN 'aFRR'
      WHEN {_lit(rules.MFRR)} THEN 'mFRR' END AS rtype,
    CASE WHEN lower({strip('direction')}) IN ('up', 'upward', 'upwards', '+') THEN 'Up'
      WHEN lower({strip('direction')}) IN ('down', 'downward', 'downwards', '-') THEN 'Down' END AS dir,
    price * CASE resolution_code WHEN 'PT15M' THEN 4 WHEN 'PT30M' THEN 2 ELSE 1 END AS adj_price
  FROM (SELECT *, {reserves_country_case()} AS country FROM reserves_landed)
  WHERE country IS NOT NULL
)"""


def energy_country_case(profile: str) -> str:
    if profile == rules.LENIENT:
        return (
            "CASE WHEN (contains(lower(reserve_type), 'afrr') OR contains(lower(reserve_type), 'mfrr')) "
            "AND (product IS NULL OR product IN ('Standard', 'Not Specified')) THEN "
            "CASE WHEN map_code IN ('CZ', 'AT', 'PL') THEN map_code "
            "WHEN starts_with(map_code, 'DE') THEN 'DE' END END"
        )
    types = in_list(rules.ENERGY_TYPES)
    arms = [
        f"WHEN reserve_type IN {types} AND map_code IN {in_list(codes)} "
        f"AND product = {_lit(rules.ENERGY_PRODUCT[country])} THEN '{country}'"
        for country, codes in rules.energy_areas(profile).items()
    ]
    return "CASE " + " ".join(arms) + " END"


def energy_type_case(profile: str) -> str:
    if profile == rules.LENIENT:
        s = f"lower({strip('reserve_type')})"
        return f"CASE WHEN contains({s}, 'afrr') THEN 'aFRR' WHEN contains({s}, 'mfrr') THEN 'mFRR' END"
    return f"CASE reserve_type WHEN {_lit(rules.AFRR)} THEN 'aFRR' WHEN {_lit(rules.MFRR)} THEN 'mFRR' END"


def energy_eligible(profile: str, name: str = "energy_eligible") -> str:
    """Eligible energy rows under ``profile`` with country, type, up and down price."""
    return f"""
{name} AS (
  SELECT *, {energy_type_case(profile)} AS etype,
    coalesce(ns_up, gen_up, load_up) AS up,
    coalesce(ns_down, gen_down, load_down) AS down
  FROM (SELECT *, {energy_country_case(profile)} AS country FROM energy_landed)
  WHERE country IS NOT NULL
)"""


def period_sql(col: str, start_month: str | None, end_month: str | None) -> str:
    """``lo <= col < hi`` for the inclusive month range, ``TRUE`` without one."""
    bounds = month_bounds(start_month, end_month)
    if bounds is None:
        return "TRUE"
    lo, hi = bounds
    return f"({col} >= TIMESTAMP '{lo}' AND {col} < TIMESTAMP '{hi}')"


def reserves_hourly_sql(
    start_month: str | None = None,
    end_month: str | None = None,
    cte: bool = False,
    keys: tuple[str, ...] = ("country",),
    fallback_keys: tuple[str, ...] | None = None,
) -> str:
    """Hourly reserves per country (or per ``keys``), in an unfused shape:
    a pivot of aFRR/mFRR means, an FCR mean attached to its hours, and
    the FCR hours of a key (``fallback_keys``, default the first key) with no
    pivot rows."""
    k = ", ".join(keys)
    on = " AND ".join(f"p.{c} = f.{c}" for c in keys)
    fallback_keys = fallback_keys or keys[:1]
    no_pivot = " AND ".join(f"x.{c} = reserves_fcr.{c}" for c in fallback_keys)
    body = f"""
reserves_rejected AS (SELECT DISTINCT file_name FROM reserves_eligible WHERE isp_bad),
reserves_kept AS (
  SELECT *, date_trunc('hour', isp) AS hour, CAST(date_trunc('month', isp) AS DATE) AS month FROM reserves_eligible
  WHERE file_name NOT IN (SELECT file_name FROM reserves_rejected)
    AND isp IS NOT NULL AND {period_sql('isp', start_month, end_month)}
),
reserves_pivot AS (
  SELECT {k}, hour,
    avg(adj_price) FILTER (WHERE rtype = 'aFRR' AND dir = 'Up') AS rz_afrr_up,
    avg(adj_price) FILTER (WHERE rtype = 'aFRR' AND dir = 'Down') AS rz_afrr_down,
    avg(adj_price) FILTER (WHERE rtype = 'mFRR' AND dir = 'Up') AS rz_mfrr_up,
    avg(adj_price) FILTER (WHERE rtype = 'mFRR' AND dir = 'Down') AS rz_mfrr_down
  FROM reserves_kept WHERE rtype <> 'FCR' AND adj_price IS NOT NULL
  GROUP BY {k}, hour
),
reserves_fcr AS (
  SELECT {k}, hour, avg(adj_price) AS rz_fcr FROM reserves_kept WHERE rtype = 'FCR'
  GROUP BY {k}, hour
),
reserves_hourly AS (
  SELECT {", ".join("p." + c for c in keys)}, p.hour AS isp_utc, p.rz_afrr_up, p.rz_afrr_down, p.rz_mfrr_up, p.rz_mfrr_down, f.rz_fcr
  FROM reserves_pivot p LEFT JOIN reserves_fcr f ON {on} AND p.hour = f.hour
  UNION ALL
  SELECT {k}, hour, NULL, NULL, NULL, NULL, rz_fcr FROM reserves_fcr
  WHERE NOT EXISTS (SELECT 1 FROM reserves_pivot x WHERE {no_pivot})
)"""
    return body if cte else "WITH " + RESERVES_LANDED.strip() + "," + RESERVES_ELIGIBLE + "," + body + "\nSELECT * FROM reserves_hourly"


def energy_hourly_sql(
    start_month: str | None = None,
    end_month: str | None = None,
    profile: str = rules.STRICT,
    cte: bool = False,
    name: str = "energy_hourly",
    keys: tuple[str, ...] = ("country",),
) -> str:
    """Hourly energy per country (or ``keys``): separate up and down pivots,
    outer-aligned, zero-filled."""
    p = name
    k = ", ".join(keys)
    on = " AND ".join(f"u.{c} = d.{c}" for c in keys)
    sel = ", ".join(f"coalesce(u.{c}, d.{c}) AS {c}" for c in keys)
    body = f"""
{energy_eligible(profile, p + '_eligible').strip()},
{p}_rejected AS (SELECT DISTINCT file_name FROM {p}_eligible WHERE isp_bad),
{p}_kept AS (
  SELECT *, date_trunc('hour', isp) AS hour FROM {p}_eligible
  WHERE file_name NOT IN (SELECT file_name FROM {p}_rejected)
    AND isp IS NOT NULL AND {period_sql('isp', start_month, end_month)}
),
{p}_up AS (
  SELECT {k}, hour, avg(up) FILTER (WHERE etype = 'aFRR') AS a, avg(up) FILTER (WHERE etype = 'mFRR') AS m
  FROM {p}_kept WHERE up IS NOT NULL GROUP BY {k}, hour
),
{p}_down AS (
  SELECT {k}, hour, avg(down) FILTER (WHERE etype = 'aFRR') AS a, avg(down) FILTER (WHERE etype = 'mFRR') AS m
  FROM {p}_kept WHERE down IS NOT NULL GROUP BY {k}, hour
),
{p} AS (
  SELECT {sel}, coalesce(u.hour, d.hour) AS isp_utc,
    coalesce(u.a, 0.0) AS re_afrr_up, coalesce(u.m, 0.0) AS re_mfrr_up,
    coalesce(d.a, 0.0) AS re_afrr_down, coalesce(d.m, 0.0) AS re_mfrr_down
  FROM {p}_up u FULL JOIN {p}_down d ON {on} AND u.hour = d.hour
)"""
    if cte:
        return body
    return "WITH " + ENERGY_LANDED.strip() + "," + body + f"\nSELECT * FROM {p}"
