"""Hourly activated balancing energy prices per country, under three profiles.

Per row the up price is the first number among NotSpecified, Generation and
Load up prices, the down price likewise. An hour is reported when an
eligible row has an up or a down price; its four means (aFRR/mFRR x up/down)
are 0 where no price exists. No resolution multiplier applies to energy.

Profiles (see :func:`balmarket.operators.eligibility.energy_country`):
``strict`` is the report's rule, ``tso`` adds ``DE(Amprion)_LU`` and drops
SK, ``lenient`` accepts any aFRR/mFRR variant and every ``DE*`` code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balmarket import rules
from balmarket.functions.text import floor_hour_sql, in_period_sql, month_bounds
from balmarket.operators.eligibility import (
    energy_country_sql,
    energy_type_sql,
    raw_energy_prefilter,
)
from balmarket.operators.landing import energy_landing
from balmarket.operators.partials import drop_rejected_files, merged_mean, sum_count_sql

ENERGY_MEASURES = ("re_afrr_up", "re_mfrr_up", "re_afrr_down", "re_mfrr_down")

# measure -> (type, side)
_MEASURE_RULES = {
    "re_afrr_up": ("aFRR", "up"),
    "re_mfrr_up": ("mFRR", "up"),
    "re_afrr_down": ("aFRR", "down"),
    "re_mfrr_down": ("mFRR", "down"),
}


UP_PRICE_SQL = "coalesce(ns_up, gen_up, load_up)"
DOWN_PRICE_SQL = "coalesce(ns_down, gen_down, load_down)"


def energy_prices_sql() -> str:
    """SQL: an eligible row's up and down price, each with the measure it belongs to."""
    pairs = [
        f"named_struct('measure', CASE etype "
        + " ".join(f"WHEN '{typ}' THEN '{name}'" for name, (typ, s) in _MEASURE_RULES.items() if s == side)
        + f" END, 'price', {side})"
        for side in ("up", "down")
    ]
    return f"array({', '.join(pairs)})"


def up_price() -> Column:
    """NotSpecified, else Generation, else Load up price."""
    return F.expr(UP_PRICE_SQL)


def down_price() -> Column:
    """NotSpecified, else Generation, else Load down price."""
    return F.expr(DOWN_PRICE_SQL)


def eligible_energy(raw: DataFrame, profile: str = rules.STRICT) -> DataFrame:
    """Landed energy rows eligible under ``profile`` with ``country``, ``etype``, ``up``, ``down``."""
    pre = raw_energy_prefilter(profile)
    candidates = (
        (raw if pre is None else raw.filter(pre))
        .selectExpr("*", f"{energy_country_sql(profile, on_raw=True)} AS country")
        .filter("country IS NOT NULL")
    )
    return energy_landing(candidates, keep=("country",)).selectExpr(
        "row_id",
        "file_name",
        "file_month",
        "country",
        "map_code",
        "isp",
        "isp_bad",
        "currency",
        "ns_up", "gen_up", "load_up", "ns_down", "gen_down", "load_down",
        f"{energy_type_sql(profile)} AS etype",
        f"{UP_PRICE_SQL} AS up",
        f"{DOWN_PRICE_SQL} AS down",
        "update_time",
    )


def _energy_aggs() -> list[Column]:
    aggs: list[Column] = [F.expr("count_if(isp_bad) AS bad_rows"), F.expr("count(*) AS eligible_rows")]
    for name, (typ, side) in _MEASURE_RULES.items():
        aggs += sum_count_sql(side, f"etype = '{typ}'", name)
    aggs.append(F.expr("count_if(up IS NOT NULL OR down IS NOT NULL) AS priced"))
    return aggs


def energy_partials(
    raw: DataFrame,
    bounds: tuple[str, str] | None,
    profile: str = rules.STRICT,
    keys: tuple[str, ...] = ("country",),
) -> DataFrame:
    """Per ``(file_name, *keys, hour)`` sums and counts of the four measures."""
    rows = eligible_energy(raw, profile)
    if bounds is not None:
        rows = rows.filter(f"isp_bad OR {in_period_sql('isp', bounds)}")
    return rows.groupBy("file_name", *keys, F.expr(f"{floor_hour_sql('isp')} AS hour")).agg(*_energy_aggs())


def energy_partials_by_profile(
    raw: DataFrame, bounds: tuple[str, str] | None, profiles: tuple[str, ...]
) -> DataFrame:
    """Partials of several profiles from one scan, keyed by ``profile`` too.

    Each line is unpivoted into one candidate row per profile (country and
    type under that profile's rules); rows a profile does not accept are
    dropped right away, inside the same task, before the one aggregate.
    """
    countries = {f"_c_{p}": energy_country_sql(p, on_raw=True) for p in profiles}
    any_country = " OR ".join(f"{n} IS NOT NULL" for n in countries)
    candidates = raw.selectExpr("*", *[f"{sql} AS {n}" for n, sql in countries.items()]).filter(any_country)
    structs = ", ".join(
        f"named_struct('profile', '{p}', 'country', _c_{p}, 'etype', {energy_type_sql(p)})" for p in profiles
    )
    landed = energy_landing(candidates, keep=tuple(countries)).selectExpr(
        "file_name", "isp", "isp_bad", f"{UP_PRICE_SQL} AS up", f"{DOWN_PRICE_SQL} AS down",
        f"explode(array({structs})) AS _p",
    )
    rows = landed.selectExpr("file_name", "isp", "isp_bad", "up", "down", "_p.*").filter("country IS NOT NULL")
    if bounds is not None:
        rows = rows.filter(f"isp_bad OR {in_period_sql('isp', bounds)}")
    return rows.groupBy("profile", "file_name", "country", F.expr(f"{floor_hour_sql('isp')} AS hour")).agg(
        *_energy_aggs()
    )


def hourly_from_energy_partials(
    partials: DataFrame, keys: tuple[str, ...], scope: tuple[str, ...] = (), zero_fill: bool = True
) -> DataFrame:
    """Rejected files out, partials merged, priced hours kept, empty measures 0.

    ``scope`` (for example ``("profile",)``) keeps several rule sets apart.
    Without ``zero_fill``, empty measures stay NULL.
    """
    kept = drop_rejected_files(partials, scope)
    keys = scope + keys
    return (
        kept.groupBy(*keys, "hour")
        .agg(
            *[merged_mean(m).alias(m) for m in ENERGY_MEASURES],
            F.sum("priced").alias("priced"),
        )
        .filter(F.col("priced") > 0)
        .select(
            *keys,
            F.col("hour").alias("isp_utc"),
            *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) if zero_fill else F.col(m) for m in ENERGY_MEASURES],
        )
    )


def energy_hourly(
    raw: DataFrame,
    start_month: str | None = None,
    end_month: str | None = None,
    profile: str = rules.STRICT,
    bounds: tuple[str, str] | None = None,
    zero_fill: bool = True,
) -> DataFrame:
    """Hourly mean activated energy prices per country under ``profile``.

    ``bounds`` optionally replaces the months by raw half-open times. Without
    ``zero_fill``, measures without a price are NULL instead of 0.
    """
    if bounds is None:
        bounds = month_bounds(start_month, end_month)
    return hourly_from_energy_partials(
        energy_partials(raw, bounds, profile), ("country",), zero_fill=zero_fill
    )


def area_energy_hourly(
    raw: DataFrame, start_month: str | None = None, end_month: str | None = None
) -> DataFrame:
    """Strict energy hourly measures per eligible map code instead of pooled countries."""
    bounds = month_bounds(start_month, end_month)
    keys = ("map_code", "country")
    return hourly_from_energy_partials(
        energy_partials(raw, bounds, rules.STRICT, keys), keys
    )
