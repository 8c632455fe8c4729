"""Profiling jobs over a folder of raw line tables.

Window parameters are closed ``yyyy-MM-dd HH:mm:ss`` bounds on the ISP time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balmarket import rules
from balmarket.functions.text import null_if_token, parse_timestamp
from balmarket.operators import funnel as funnel_ops
from balmarket.operators import profiling as prof
from balmarket.operators.eligibility import energy_country, reserves_country
from balmarket.operators.energy import eligible_energy
from balmarket.operators.landing import energy_landing, reserves_landing
from balmarket.operators.reserves import eligible_reserves
from balmarket.plans.sql_common import (
    ENERGY_LANDED,
    RESERVES_ELIGIBLE,
    RESERVES_LANDED,
    TOKENS,
    energy_country_case,
    energy_eligible,
    file_month,
    in_list,
    name_rule,
    nt,
    num,
    reserves_country_case,
    strip,
)
from balmarket.sources.tables import (
    ENERGY_ROWS_COLUMNS,
    RESERVE_ROWS_COLUMNS,
    energy_name_rule,
    energy_rows,
    reserve_rows,
    reserves_name_rule,
)

LO, HI = prof.DEFAULT_WINDOW
AREA_CODES = ("CZ", "AT", "DE", "DE-LU", "DE_LU", "DE_TransnetBW")
PROFILE_CODES = ("CZ", "AT")


def _energy(spark: SparkSession, folder: str) -> DataFrame:
    return energy_landing(energy_rows(spark, folder))


def _written_between(lo: str, hi: str):
    """Raw time text in a window: valid times have a fixed width, so their text sorts as they do.

    Parquet skips row groups by it, which it can't by the parsed time.
    """
    return F.col("isp_utc").between(lo, hi)


def _energy_between(spark: SparkSession, folder: str, lo: str, hi: str) -> DataFrame:
    return energy_landing(energy_rows(spark, folder).filter(_written_between(lo, hi)))


def _reserves(spark: SparkSession, folder: str) -> DataFrame:
    return reserves_landing(reserve_rows(spark, folder))


def area_counts(
    spark: SparkSession, folder: str, lo: str = LO, hi: str = HI, codes: tuple[str, ...] = AREA_CODES
) -> DataFrame:
    """Energy rows per listed map code in a closed time window, most frequent first."""
    return prof.area_counts(_energy_between(spark, folder, lo, hi), lo, hi, codes)


def product_counts(
    spark: SparkSession, folder: str, lo: str = LO, hi: str = HI, codes: tuple[str, ...] = PROFILE_CODES
) -> DataFrame:
    """Product frequency per area in a time window, missing products kept as NULL."""
    return prof.product_counts(_energy_between(spark, folder, lo, hi), lo, hi, codes)


def reserve_type_counts(
    spark: SparkSession, folder: str, lo: str = LO, hi: str = HI, codes: tuple[str, ...] = PROFILE_CODES
) -> DataFrame:
    """Reserve type label frequency per area in a time window, missing labels dropped."""
    return prof.reserve_type_counts(_energy_between(spark, folder, lo, hi), lo, hi, codes)


def price_completeness(spark: SparkSession, folder: str, lo: str = LO, hi: str = HI) -> DataFrame:
    """Rows carrying each raw energy price column, for CZ, AT and all DE codes, in a window."""
    raw = energy_rows(spark, folder).filter(energy_name_rule() & _written_between(lo, hi))
    isp = parse_timestamp(null_if_token("isp_utc"))
    in_window = isp.between(F.lit(lo).cast("timestamp_ntz"), F.lit(hi).cast("timestamp_ntz"))
    return prof.price_completeness(raw.filter(in_window))


def area_presence(
    spark: SparkSession, folder: str, lo: str = prof.PRESENCE_WINDOW[0], hi: str = prof.PRESENCE_WINDOW[1]
) -> DataFrame:
    """Whether CZ rows exist in a one-hour window and how many DE-prefixed rows it holds."""
    return prof.area_presence(_energy_between(spark, folder, lo, hi), lo, hi)


def top_area_codes(
    spark: SparkSession, folder: str, lo: str = LO, hi: str = HI, prefix: str = "DE", k: int = 10
) -> DataFrame:
    """The k most frequent map codes with a prefix in a time window."""
    return prof.top_area_codes(_energy_between(spark, folder, lo, hi), lo, hi, prefix, k)


def time_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, timed rows and first/last ISP per dataset and area code."""
    return prof.time_coverage(_reserves(spark, folder), _energy(spark, folder))


def unparsable_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: lines with an unparsable, a missing, and an eligible unparsable ISP."""
    res = _reserves(spark, folder).withColumn("eligible", reserves_country().isNotNull())
    ene = _energy(spark, folder).withColumn("eligible", energy_country(rules.STRICT).isNotNull())
    return prof.unparsable_timestamps(res, ene)


def null_token_profile(spark: SparkSession, folder: str) -> DataFrame:
    """True NULLs and null-token texts per raw text column of both tables."""
    return prof.null_token_profile(reserve_rows(spark, folder), "reserves").unionByName(
        prof.null_token_profile(energy_rows(spark, folder), "energy")
    )


def price_coercion_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Present price texts that are not numbers, per dataset and price column."""
    res = reserve_rows(spark, folder).filter(reserves_name_rule())
    ene = energy_rows(spark, folder).filter(energy_name_rule())
    return prof.price_coercion_failures(res, "reserves", ("price_mw_isp",)).unionByName(
        prof.price_coercion_failures(ene, "energy", prof.ENERGY_RAW_PRICE_COLUMNS)
    )


def direction_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Raw direction spellings of eligible reserve rows and what each resolves to."""
    return prof.direction_labels(eligible_reserves(reserve_rows(spark, folder)))


def reserve_type_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Raw energy type labels, their lenient canonical type and strict acceptance."""
    return prof.reserve_type_labels(_energy(spark, folder))


def resolution_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, multiplier and mean adjusted price per reserve resolution code."""
    return prof.resolution_profile(eligible_reserves(reserve_rows(spark, folder)))


def late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose ISP month differs from the month their file is named for."""
    return prof.late_rows(_reserves(spark, folder), _energy(spark, folder))


def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated lines within and across file copies per dataset and file month."""
    res = reserve_rows(spark, folder).filter(reserves_name_rule())
    ene = energy_rows(spark, folder).filter(energy_name_rule())
    return prof.duplicate_lines(res, "reserves").unionByName(prof.duplicate_lines(ene, "energy"))


def currency_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Strict eligible energy rows by currency per country."""
    return funnel_ops.currency_mix(eligible_energy(energy_rows(spark, folder), rules.STRICT))


def header_generations(spark: SparkSession, folder: str) -> DataFrame:
    """Per reserve file, lines carrying old-header and new-header columns."""
    return prof.header_generations(reserve_rows(spark, folder))


def file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One summary line per landed file: rows, eligible rows, time range, rejection."""
    return funnel_ops.file_summary(_reserves(spark, folder), _energy(spark, folder))


def price_source_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Which price column supplied each strict eligible energy row's up and down price."""
    return funnel_ops.price_source_profile(eligible_energy(energy_rows(spark, folder), rules.STRICT))


def eligibility_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Lines surviving each stage from landing to the hourly aggregates."""
    return funnel_ops.eligibility_funnel(_reserves(spark, folder), _energy(spark, folder))


RESERVE_IDENTITY = ["isp", "resolution_code", "area_code", "reserve_type", "time_horizon", "product", "direction"]
ENERGY_IDENTITY = ["isp", "resolution_code", "area_code", "map_code", "reserve_type", "product", "price_type", "currency"]


def copy_price_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of revised file copies whose price changed against the month's original file.

    One row per changed copy line: the copy's prices and the least and
    greatest price of the matching original lines. Reserve lines carry one
    price (``price``); energy lines carry six, in the reserve columns as NULL.
    """
    res = funnel_ops.copy_price_revisions(
        _reserves(spark, folder), RESERVE_IDENTITY, ["price"], "reserves"
    )
    ene = funnel_ops.copy_price_revisions(
        _energy(spark, folder),
        ENERGY_IDENTITY,
        ["ns_up", "ns_down", "gen_up", "gen_down", "load_up", "load_down"],
        "energy",
    )
    return res.unionByName(ene, allowMissingColumns=True)


def distinct_area_codes(spark: SparkSession, folder: str, prefix: str = "DE") -> DataFrame:
    """Distinct area codes beginning with ``prefix`` in each dataset, sorted by code point."""
    res = _reserves(spark, folder).select(F.lit("reserves").alias("dataset"), "area_code")
    ene = _energy(spark, folder).select(F.lit("energy").alias("dataset"), F.col("map_code").alias("area_code"))
    # Spark compares strings by UTF-8 bytes, which orders them by code point.
    return (
        res.unionByName(ene)
        .filter(F.col("area_code").startswith(prefix))
        .distinct()
        .orderBy("dataset", "area_code")
    )


# ---- reference SQL (DuckDB over the raw tables) -----------------------------

def _window_sql(lo: str = LO, hi: str = HI) -> str:
    return f"isp BETWEEN TIMESTAMP '{lo}' AND TIMESTAMP '{hi}'"


AREA_COUNTS_SQL = f"""WITH {ENERGY_LANDED.strip()}
SELECT map_code, count(*) AS rows FROM energy_landed
WHERE {_window_sql()} AND map_code IN {in_list(AREA_CODES)}
GROUP BY map_code ORDER BY rows DESC, map_code"""

PRODUCT_COUNTS_SQL = f"""WITH {ENERGY_LANDED.strip()}
SELECT map_code, product, count(*) AS rows FROM energy_landed
WHERE {_window_sql()} AND map_code IN {in_list(PROFILE_CODES)} GROUP BY map_code, product"""

RESERVE_TYPE_COUNTS_SQL = f"""WITH {ENERGY_LANDED.strip()}
SELECT map_code, reserve_type, count(*) AS rows FROM energy_landed
WHERE {_window_sql()} AND map_code IN {in_list(PROFILE_CODES)} AND reserve_type IS NOT NULL
GROUP BY map_code, reserve_type"""

_PC = prof.ENERGY_RAW_PRICE_COLUMNS
PRICE_COMPLETENESS_SQL = f"""WITH {ENERGY_LANDED.strip()},
w AS (
  SELECT r.*, CASE WHEN e.map_code = 'CZ' THEN 'CZ' WHEN e.map_code = 'AT' THEN 'AT'
    WHEN starts_with(e.map_code, 'DE') THEN 'DE' END AS area_group
  FROM energy_rows r JOIN energy_landed e ON r.row_id = e.row_id
  WHERE e.{_window_sql()}
)
""" + "\nUNION ALL\n".join(
    f"SELECT area_group, '{c}' AS price_column, count({nt(c)}) AS present FROM w "
    f"WHERE area_group IS NOT NULL GROUP BY area_group"
    for c in _PC
)

AREA_PRESENCE_SQL = f"""WITH {ENERGY_LANDED.strip()}
SELECT coalesce(bool_or(map_code = 'CZ'), false) AS any_cz,
  count(*) FILTER (WHERE starts_with(map_code, 'DE')) AS de_rows, count(*) AS window_rows
FROM energy_landed WHERE {_window_sql(*prof.PRESENCE_WINDOW)}"""

TOP_AREA_CODES_SQL = f"""WITH {ENERGY_LANDED.strip()},
c AS (SELECT map_code, count(*) AS rows FROM energy_landed
  WHERE {_window_sql()} AND starts_with(map_code, 'DE') GROUP BY map_code)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, map_code) AS INTEGER) AS rank, map_code, rows
FROM c QUALIFY rank <= 10"""

TIME_COVERAGE_SQL = f"""WITH {RESERVES_LANDED.strip()}, {ENERGY_LANDED.strip()}
SELECT 'reserves' AS dataset, area_code, count(*) AS rows, count(isp) AS timed_rows,
  min(isp) AS first_isp, max(isp) AS last_isp FROM reserves_landed GROUP BY area_code
UNION ALL
SELECT 'energy', map_code, count(*), count(isp), min(isp), max(isp) FROM energy_landed GROUP BY map_code"""

UNPARSABLE_TIMESTAMPS_SQL = f"""WITH {RESERVES_LANDED.strip()}, {ENERGY_LANDED.strip()},
r AS (SELECT 'reserves' AS dataset, file_name, isp, isp_bad, ({reserves_country_case()}) IS NOT NULL AS eligible FROM reserves_landed),
e AS (SELECT 'energy' AS dataset, file_name, isp, isp_bad, ({energy_country_case(rules.STRICT)}) IS NOT NULL AS eligible FROM energy_landed),
b AS (SELECT * FROM r UNION ALL SELECT * FROM e)
SELECT dataset, file_name, count(*) FILTER (WHERE isp_bad) AS bad_rows,
  count(*) FILTER (WHERE isp IS NULL AND NOT isp_bad) AS missing_rows,
  count(*) FILTER (WHERE isp_bad AND eligible) AS eligible_bad_rows
FROM b GROUP BY dataset, file_name
HAVING count(*) FILTER (WHERE isp_bad) > 0 OR count(*) FILTER (WHERE isp IS NULL AND NOT isp_bad) > 0"""


def _null_token_sql(table: str, dataset: str, columns) -> str:
    cols = [c for c in columns if c not in ("row_id", "file_name")]
    return "\nUNION ALL\n".join(
        f"SELECT '{dataset}' AS dataset, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_values, "
        f"count(*) FILTER (WHERE {c} IN {TOKENS}) AS token_values FROM {table}"
        for c in cols
    )


NULL_TOKEN_PROFILE_SQL = (
    _null_token_sql("reserve_rows", "reserves", RESERVE_ROWS_COLUMNS)
    + "\nUNION ALL\n"
    + _null_token_sql("energy_rows", "energy", ENERGY_ROWS_COLUMNS)
)


def _coercion_sql(table: str, dataset: str, keyword: str, columns) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{dataset}' AS dataset, '{c}' AS price_column, "
        f"count(*) FILTER (WHERE {nt(c)} IS NOT NULL AND {num(c)} IS NULL) AS bad_values, "
        f"count(DISTINCT CASE WHEN {nt(c)} IS NOT NULL AND {num(c)} IS NULL THEN {c} END) AS distinct_bad "
        f"FROM {table} WHERE {name_rule(keyword)}"
        for c in columns
    )


PRICE_COERCION_FAILURES_SQL = (
    _coercion_sql("reserve_rows", "reserves", rules.RESERVES_KEYWORD, ["price_mw_isp"])
    + "\nUNION ALL\n"
    + _coercion_sql("energy_rows", "energy", rules.ENERGY_KEYWORD, _PC)
)


_RESERVES_KEPT_ANY_TIME = f"""WITH {RESERVES_LANDED.strip()}, {RESERVES_ELIGIBLE.strip()},
rejected AS (SELECT DISTINCT file_name FROM reserves_eligible WHERE isp_bad),
kept AS (SELECT * FROM reserves_eligible WHERE file_name NOT IN (SELECT file_name FROM rejected))
"""

DIRECTION_LABELS_SQL = _RESERVES_KEPT_ANY_TIME + """SELECT direction, any_value(dir) AS resolved, count(*) AS rows,
  count(price) AS priced_rows FROM kept GROUP BY direction"""

RESOLUTION_PROFILE_SQL = _RESERVES_KEPT_ANY_TIME + """SELECT resolution_code,
  CAST(CASE resolution_code WHEN 'PT15M' THEN 4 WHEN 'PT30M' THEN 2 ELSE 1 END AS INTEGER) AS multiplier,
  count(*) AS rows, count(price) AS priced_rows, avg(adj_price) AS mean_adjusted
FROM kept WHERE isp IS NOT NULL GROUP BY resolution_code"""

RESERVE_TYPE_LABELS_SQL = f"""WITH {ENERGY_LANDED.strip()}
SELECT reserve_type,
  CASE WHEN contains(lower(reserve_type), 'afrr') THEN '{rules.AFRR}'
    WHEN contains(lower(reserve_type), 'mfrr') THEN '{rules.MFRR}' ELSE {strip('reserve_type')} END AS canonical,
  coalesce(reserve_type IN ('{rules.AFRR}', '{rules.MFRR}'), false) AS exact_label,
  count(*) AS rows
FROM energy_landed GROUP BY reserve_type"""

LATE_ROWS_SQL = f"""WITH {RESERVES_LANDED.strip()}, {ENERGY_LANDED.strip()},
b AS (SELECT 'reserves' AS dataset, file_name, file_month, isp FROM reserves_landed
  UNION ALL SELECT 'energy', file_name, file_month, isp FROM energy_landed),
m AS (SELECT *, CAST(date_trunc('month', isp) AS DATE) AS isp_month FROM b WHERE isp IS NOT NULL)
SELECT dataset, file_name, count(*) FILTER (WHERE isp_month < file_month) AS rows_before,
  count(*) FILTER (WHERE isp_month > file_month) AS rows_after,
  min(isp) FILTER (WHERE isp_month < file_month) AS earliest_isp
FROM m GROUP BY dataset, file_name
HAVING count(*) FILTER (WHERE isp_month <> file_month) > 0"""


def _dup_sql(table: str, dataset: str, keyword: str, columns) -> str:
    cols = [c for c in columns if c not in ("row_id", "file_name")]
    key = ", ".join(cols)
    return f"""SELECT '{dataset}' AS dataset, file_month, count(*) AS repeated_groups, sum(n - 1) AS extra_rows,
  count(*) FILTER (WHERE files >= 2) AS cross_file_groups
FROM (SELECT {key}, count(*) AS n, count(DISTINCT file_name) AS files, min({file_month()}) AS file_month
  FROM {table} WHERE {name_rule(keyword)} GROUP BY {key}) g
WHERE n >= 2 GROUP BY file_month"""


DUPLICATE_LINES_SQL = (
    _dup_sql("reserve_rows", "reserves", rules.RESERVES_KEYWORD, RESERVE_ROWS_COLUMNS)
    + "\nUNION ALL\n"
    + _dup_sql("energy_rows", "energy", rules.ENERGY_KEYWORD, ENERGY_ROWS_COLUMNS)
)

_ENERGY_KEPT = f"""WITH {ENERGY_LANDED.strip()}, {energy_eligible(rules.STRICT).strip()},
rejected AS (SELECT DISTINCT file_name FROM energy_eligible WHERE isp_bad),
kept AS (SELECT * FROM energy_eligible WHERE file_name NOT IN (SELECT file_name FROM rejected) AND isp IS NOT NULL)
"""

CURRENCY_MIX_SQL = _ENERGY_KEPT + """SELECT country, currency, count(*) AS rows,
  count(*) FILTER (WHERE up IS NOT NULL OR down IS NOT NULL) AS priced_rows
FROM kept GROUP BY country, currency"""

PRICE_SOURCE_PROFILE_SQL = _ENERGY_KEPT + """, s AS (
  SELECT country, 'up' AS side, CASE WHEN ns_up IS NOT NULL THEN 'not_specified' WHEN gen_up IS NOT NULL THEN 'generation'
    WHEN load_up IS NOT NULL THEN 'load' ELSE 'none' END AS source FROM kept
  UNION ALL
  SELECT country, 'down', CASE WHEN ns_down IS NOT NULL THEN 'not_specified' WHEN gen_down IS NOT NULL THEN 'generation'
    WHEN load_down IS NOT NULL THEN 'load' ELSE 'none' END FROM kept)
SELECT country, side, source, count(*) AS rows FROM s GROUP BY country, side, source"""

HEADER_GENERATIONS_SQL = """SELECT file_name, count(*) AS rows,
  count(*) FILTER (WHERE area_map_code IS NOT NULL OR area_display_name IS NOT NULL OR update_time_utc IS NOT NULL OR instance_code IS NOT NULL) AS new_rows,
  count(*) FILTER (WHERE map_code IS NOT NULL OR area_name IS NOT NULL OR update_time IS NOT NULL) AS old_rows,
  count(*) FILTER (WHERE (area_map_code IS NOT NULL OR area_display_name IS NOT NULL OR update_time_utc IS NOT NULL OR instance_code IS NOT NULL)
    AND (map_code IS NOT NULL OR area_name IS NOT NULL OR update_time IS NOT NULL)) AS mixed_rows
FROM reserve_rows GROUP BY file_name"""

FILE_SUMMARY_SQL = f"""WITH {RESERVES_LANDED.strip()}, {ENERGY_LANDED.strip()},
r AS (SELECT *, ({reserves_country_case()}) IS NOT NULL AS eligible FROM reserves_landed),
e AS (SELECT *, ({energy_country_case(rules.STRICT)}) IS NOT NULL AS eligible FROM energy_landed),
b AS (SELECT 'reserves' AS dataset, file_name, file_month, isp, isp_bad, eligible FROM r
  UNION ALL SELECT 'energy', file_name, file_month, isp, isp_bad, eligible FROM e)
SELECT dataset, file_name, any_value(file_month) AS file_month, count(*) AS rows,
  count(*) FILTER (WHERE eligible) AS eligible_rows, count(isp) AS timed_rows,
  min(isp) AS first_isp, max(isp) AS last_isp,
  count(*) FILTER (WHERE eligible AND isp_bad) > 0 AS rejected
FROM b GROUP BY dataset, file_name"""

ELIGIBILITY_FUNNEL_SQL = f"""WITH {RESERVES_LANDED.strip()}, {ENERGY_LANDED.strip()}, {RESERVES_ELIGIBLE.strip()},
{energy_eligible(rules.STRICT).strip()},
rr AS (SELECT DISTINCT file_name FROM reserves_eligible WHERE isp_bad),
er AS (SELECT DISTINCT file_name FROM energy_eligible WHERE isp_bad),
rk AS (SELECT * FROM reserves_eligible WHERE isp IS NOT NULL AND file_name NOT IN (SELECT file_name FROM rr)),
ek AS (SELECT * FROM energy_eligible WHERE isp IS NOT NULL AND file_name NOT IN (SELECT file_name FROM er))
SELECT 'reserves' AS dataset, 'landed' AS stage, (SELECT count(*) FROM reserves_landed) AS rows
UNION ALL SELECT 'reserves', 'type', (SELECT count(*) FROM reserves_landed WHERE reserve_type IN {in_list(rules.RESERVE_TYPES)})
UNION ALL SELECT 'reserves', 'eligible', (SELECT count(*) FROM reserves_eligible)
UNION ALL SELECT 'reserves', 'kept', (SELECT count(*) FROM rk)
UNION ALL SELECT 'reserves', 'priced', (SELECT count(*) FROM rk WHERE price IS NOT NULL)
UNION ALL SELECT 'energy', 'landed', (SELECT count(*) FROM energy_landed)
UNION ALL SELECT 'energy', 'type', (SELECT count(*) FROM energy_landed WHERE reserve_type IN {in_list(rules.ENERGY_TYPES)})
UNION ALL SELECT 'energy', 'eligible', (SELECT count(*) FROM energy_eligible)
UNION ALL SELECT 'energy', 'kept', (SELECT count(*) FROM ek)
UNION ALL SELECT 'energy', 'priced', (SELECT count(*) FROM ek WHERE up IS NOT NULL OR down IS NOT NULL)"""

DISTINCT_AREA_CODES_SQL = f"""WITH {RESERVES_LANDED.strip()}, {ENERGY_LANDED.strip()}
SELECT DISTINCT 'reserves' AS dataset, area_code FROM reserves_landed WHERE starts_with(area_code, 'DE')
UNION
SELECT DISTINCT 'energy', map_code FROM energy_landed WHERE starts_with(map_code, 'DE')
ORDER BY dataset, area_code"""
