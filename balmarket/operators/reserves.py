"""Hourly reserve capacity prices per country (and per area code).

Pipeline: landed reserve rows -> eligible rows with country, type, direction
and resolution-adjusted price -> per-file partial sums -> drop rejected
files -> hourly means -> the rule that keeps an hour.

An hour is reported when it holds a priced aFRR or mFRR row of any direction
(a row with an unknown direction fills no measure but still creates the
hour). A country that has no such hour at all reports its FCR hours instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balmarket.functions.text import (
    floor_hour_sql,
    in_period_sql,
    month_bounds,
    normalize_direction_sql,
    resolution_multiplier_sql,
)
from balmarket.operators.eligibility import (
    raw_reserve_prefilter,
    reserves_country_sql,
    reserves_type_sql,
)
from balmarket.operators.landing import reserves_landing
from balmarket.operators.partials import drop_rejected_files, merged_mean, sum_count_sql

RESERVE_MEASURES = ("rz_afrr_up", "rz_afrr_down", "rz_mfrr_up", "rz_mfrr_down", "rz_fcr")

# measure -> (type, direction); FCR ignores direction.
_MEASURE_RULES = {
    "rz_afrr_up": ("aFRR", "Up"),
    "rz_afrr_down": ("aFRR", "Down"),
    "rz_mfrr_up": ("mFRR", "Up"),
    "rz_mfrr_down": ("mFRR", "Down"),
    "rz_fcr": ("FCR", None),
}


def reserve_measure_sql() -> str:
    """SQL: the measure an eligible row's price belongs to; NULL for aFRR and mFRR without a direction."""
    arms = [
        f"WHEN rtype = '{typ}'" + (f" AND dir = '{direction}'" if direction else "") + f" THEN '{name}'"
        for name, (typ, direction) in _MEASURE_RULES.items()
    ]
    return f"(CASE {' '.join(arms)} END)"


def eligible_reserves(raw: DataFrame) -> DataFrame:
    """Eligible landed reserve rows with ``country``, ``rtype``, ``dir`` and ``adj_price``.

    ``adj_price`` is the price per hour: the per-ISP price times 4 for PT15M,
    2 for PT30M and 1 otherwise. No time or period filter is applied here.
    Eligibility is decided on the raw text first, so the conversions of the
    landing step run only for eligible lines.
    """
    candidates = (
        raw.filter(raw_reserve_prefilter())
        .selectExpr("*", f"{reserves_country_sql(on_raw=True)} AS country")
        .filter("country IS NOT NULL")
    )
    return reserves_landing(candidates, keep=("country",)).selectExpr(
        "row_id",
        "file_name",
        "file_month",
        "country",
        "area_code",
        "isp",
        "isp_bad",
        "resolution_code",
        "direction",
        f"{reserves_type_sql()} AS rtype",
        f"{normalize_direction_sql('direction')} AS dir",
        "price",
        f"price * {resolution_multiplier_sql('resolution_code')} AS adj_price",
        "update_time",
    )


def reserve_partials(
    raw: DataFrame, bounds: tuple[str, str] | None, keys: tuple[str, ...] = ("country",)
) -> DataFrame:
    """Per ``(file_name, *keys, hour)`` sums and counts of each measure.

    Only in-period rows with a valid time feed the measures; eligible rows
    with an unparsable time are kept (hour NULL) so their file can be
    rejected whatever the period.
    """
    rows = eligible_reserves(raw)
    if bounds is not None:
        # Bad-time lines stay (their file may be rejected); without a period,
        # lines with a missing time simply fall into the NULL hour, dropped later.
        rows = rows.filter(f"isp_bad OR {in_period_sql('isp', bounds)}")
    aggs: list[Column] = [F.expr("count_if(isp_bad) AS bad_rows"), F.expr("count(*) AS eligible_rows")]
    for name, (typ, direction) in _MEASURE_RULES.items():
        cond = f"rtype = '{typ}'" if direction is None else f"rtype = '{typ}' AND dir = '{direction}'"
        aggs += sum_count_sql("adj_price", cond, name)
    aggs += [
        F.expr("count_if(rtype <> 'FCR' AND adj_price IS NOT NULL) AS frr_priced"),
        F.expr("count_if(rtype = 'FCR') AS fcr_rows"),
    ]
    return rows.groupBy("file_name", *keys, F.expr(f"{floor_hour_sql('isp')} AS hour")).agg(*aggs)


def _hourly_from_partials(partials: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    kept = drop_rejected_files(partials)
    return kept.groupBy(*keys, "hour").agg(
        *[merged_mean(m).alias(m) for m in RESERVE_MEASURES],
        F.sum("frr_priced").alias("frr_priced"),
        F.sum("fcr_rows").alias("fcr_rows"),
    )


def _apply_hour_rule(hourly: DataFrame, fallback_keys: tuple[str, ...]) -> DataFrame:
    """Keeps hours with a priced aFRR/mFRR row; a key with none keeps its FCR hours.

    The window spans one key's hours (at most 24 a day), never raw rows.
    """
    any_frr = F.max("frr_priced").over(Window.partitionBy(*fallback_keys))
    return (
        hourly.withColumn("_any_frr", any_frr)
        .filter((F.col("frr_priced") > 0) | ((F.col("_any_frr") == 0) & (F.col("fcr_rows") > 0)))
        .drop("_any_frr")
    )


def reserves_hourly_from_partials(
    partials: DataFrame,
    keys: tuple[str, ...] = ("country",),
    fallback_keys: tuple[str, ...] | None = None,
) -> DataFrame:
    """Final hourly reserve table from per-file partials (see :func:`reserve_partials`).

    ``fallback_keys`` scope the FCR rule; by default the first key (the
    country, or the area code for per-area tables).
    """
    hourly = _hourly_from_partials(partials, keys)
    if fallback_keys is None:
        fallback_keys = keys[:1]
    return _apply_hour_rule(hourly, fallback_keys).select(
        *keys, F.col("hour").alias("isp_utc"), *RESERVE_MEASURES
    )


def reserves_hourly(
    raw: DataFrame,
    start_month: str | None = None,
    end_month: str | None = None,
    bounds: tuple[str, str] | None = None,
) -> DataFrame:
    """Hourly mean reserve capacity prices per country.

    ``raw`` is the raw reserve line table. ``start_month``/``end_month``
    (``yyyy-MM``, inclusive) limit the hours; either absent means no limit.
    ``bounds`` instead gives raw half-open ``[lo, hi)`` times
    (``yyyy-MM-dd HH:mm:ss``), not snapped to months.
    """
    if bounds is None:
        bounds = month_bounds(start_month, end_month)
    return reserves_hourly_from_partials(reserve_partials(raw, bounds))


def reserves_hourly_by_month(raw: DataFrame) -> DataFrame:
    """Reserves hourly as if computed separately for every calendar month.

    Equal to the union over months M of ``reserves_hourly(raw, M, M)``: the
    FCR rule is scoped to (country, month) instead of the whole table, and all
    months come out of one pass over the lines.
    """
    partials = reserve_partials(raw, None).withColumn("month", F.trunc(F.col("hour").cast("date"), "month"))
    return reserves_hourly_from_partials(partials, ("country", "month"), ("country", "month")).drop("month")


def area_reserves_hourly(
    raw: DataFrame, start_month: str | None = None, end_month: str | None = None
) -> DataFrame:
    """As :func:`reserves_hourly` but per eligible area code instead of pooled countries."""
    bounds = month_bounds(start_month, end_month)
    keys = ("area_code", "country")
    return reserves_hourly_from_partials(reserve_partials(raw, bounds, keys), keys)


def fcr_hourly(
    raw: DataFrame, start_month: str | None = None, end_month: str | None = None
) -> DataFrame:
    """Hourly mean adjusted FCR price per country, for every hour holding an FCR row.

    Unlike the combined report, FCR-only hours are kept. ``fcr_rows`` counts
    the hour's FCR rows, priced or not.
    """
    bounds = month_bounds(start_month, end_month)
    hourly = _hourly_from_partials(reserve_partials(raw, bounds), ("country",))
    return hourly.filter(F.col("fcr_rows") > 0).select(
        "country",
        F.col("hour").alias("isp_utc"),
        F.col("fcr_rows").cast("bigint").alias("fcr_rows"),
        "rz_fcr",
    )
