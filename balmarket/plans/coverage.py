"""Coverage of the hourly tables: gaps, one-sided hours, profile differences.

All inputs here are hourly tables (at most 24 rows per country and day), so
these jobs are cheap whatever the raw volume; their cost is the hourly jobs
they start from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from balmarket import rules
from balmarket.functions.text import month_after, month_bounds, month_start
from balmarket.operators import energy as energy_ops
from balmarket.operators import report as report_ops
from balmarket.operators import reserves as reserve_ops
from balmarket.operators.energy import ENERGY_MEASURES
from balmarket.operators.landing import energy_landing
from balmarket.operators.profiling import DEFAULT_WINDOW
from balmarket.plans import reports as report_sql
from balmarket.plans.sql_common import (
    ENERGY_LANDED,
    RESERVES_ELIGIBLE,
    RESERVES_LANDED,
    energy_hourly_sql,
    reserves_hourly_sql,
)
from balmarket.sources.tables import energy_rows, reserve_rows


def window_coverage(
    spark: SparkSession, folder: str, lo: str = DEFAULT_WINDOW[0], hi: str = DEFAULT_WINDOW[1]
) -> DataFrame:
    """Per country of the lenient energy table: all hours, hours in a closed window, range."""
    hourly = energy_ops.energy_hourly(energy_rows(spark, folder), profile=rules.LENIENT)
    t = F.col("isp_utc")
    return hourly.groupBy("country").agg(
        F.count(F.lit(1)).alias("total_hours"),
        F.count_if(t.between(F.lit(lo).cast("timestamp_ntz"), F.lit(hi).cast("timestamp_ntz"))).alias(
            "window_hours"
        ),
        F.min(t).alias("first_hour"),
        F.max(t).alias("last_hour"),
    )


FIRST_HOURS_BOUNDS = ("2025-10-01 00:00:00", "2025-10-31 00:00:00")


def first_hours_per_country(
    spark: SparkSession,
    folder: str,
    n: int = 3,
    lo: str = FIRST_HOURS_BOUNDS[0],
    hi: str = FIRST_HOURS_BOUNDS[1],
) -> DataFrame:
    """The ``n`` earliest lenient energy hours per country within ``[lo, hi)``."""
    hourly = energy_ops.hourly_from_energy_partials(
        energy_ops.energy_partials(energy_rows(spark, folder), (lo, hi), rules.LENIENT), ("country",)
    )
    pos = F.row_number().over(Window.partitionBy("country").orderBy("isp_utc"))
    return (
        hourly.withColumn("position", pos)
        .filter(F.col("position") <= n)
        .select("country", F.col("position").cast("int").alias("position"), "isp_utc", *ENERGY_MEASURES)
    )


def _combined(spark: SparkSession, folder: str, start_month=None, end_month=None) -> DataFrame:
    return report_ops.combined_report_hourly(
        reserve_rows(spark, folder), energy_rows(spark, folder), start_month, end_month
    )


def hourly_gaps(
    spark: SparkSession, folder: str, start_month: str | None = None, end_month: str | None = None
) -> DataFrame:
    """Hours of the period with no combined-report row, per country that has rows.

    The period's hours are generated per reporting country with ``sequence``
    (a generator, not a join) and anti-joined with the report. Without a
    period, the months spanned by the report's own hours are used.
    """
    report = _combined(spark, folder, start_month, end_month)
    if start_month and end_month:
        lo, hi = month_start(start_month), month_after(end_month)
        span = report.select("country").distinct().select(
            "country",
            F.lit(lo).cast("timestamp_ntz").alias("lo"),
            F.lit(hi).cast("timestamp_ntz").alias("hi"),
        )
    else:
        per_country = report.groupBy("country").agg(
            F.min("isp_utc").alias("first"), F.max("isp_utc").alias("last")
        )
        # One row per reporting country (at most five), so one partition is fine.
        everything = Window.partitionBy()
        span = per_country.select(
            "country",
            F.trunc(F.min("first").over(everything).cast("date"), "month").cast("timestamp_ntz").alias("lo"),
            F.add_months(F.trunc(F.max("last").over(everything).cast("date"), "month"), 1)
            .cast("timestamp_ntz")
            .alias("hi"),
        )
    one_hour = F.expr("INTERVAL 1 HOUR")
    hours = span.filter(F.col("lo") < F.col("hi")).select(
        "country", F.explode(F.sequence(F.col("lo"), F.col("hi") - one_hour, one_hour)).alias("isp_utc")
    )
    return hours.join(report.select("country", "isp_utc"), ["country", "isp_utc"], "left_anti")


def energy_profile_diff(
    spark: SparkSession, folder: str, start_month: str | None = None, end_month: str | None = None
) -> DataFrame:
    """Hours where the strict and lenient energy tables disagree (CZ, DE, PL, AT).

    Both profiles come from one scan and one aggregate keyed by profile; the
    two hourly tables are then set side by side by a second small aggregate
    per (country, hour) instead of a join.
    """
    partials = energy_ops.energy_partials_by_profile(
        energy_rows(spark, folder), month_bounds(start_month, end_month), (rules.STRICT, rules.LENIENT)
    )
    hourly = energy_ops.hourly_from_energy_partials(partials, ("country",), ("profile",)).filter(
        F.col("country").isin("CZ", "DE", "PL", "AT")
    )

    def side(profile: str, m: str):
        return F.max(F.when(F.col("profile") == profile, F.col(m)))

    j = hourly.groupBy("country", "isp_utc").agg(
        F.coalesce(F.max(F.when(F.col("profile") == rules.STRICT, True)), F.lit(False)).alias("in_strict"),
        F.coalesce(F.max(F.when(F.col("profile") == rules.LENIENT, True)), F.lit(False)).alias("in_lenient"),
        *[side(rules.STRICT, m).alias(f"s_{m}") for m in ENERGY_MEASURES],
        *[side(rules.LENIENT, m).alias(f"l_{m}") for m in ENERGY_MEASURES],
    )
    diffs = [F.abs(F.col(f"s_{m}") - F.col(f"l_{m}")) for m in ENERGY_MEASURES]
    differs = [
        F.abs(F.col(f"s_{m}") - F.col(f"l_{m}"))
        > F.lit(1e-9) * F.greatest(F.lit(1.0), F.abs(F.col(f"s_{m}")), F.abs(F.col(f"l_{m}")))
        for m in ENERGY_MEASURES
    ]
    any_diff = differs[0]
    for d in differs[1:]:
        any_diff = any_diff | d
    both = F.col("in_strict") & F.col("in_lenient")
    return j.filter(~both | any_diff).select(
        "country",
        "isp_utc",
        "in_strict",
        "in_lenient",
        F.when(both, F.greatest(*diffs)).alias("max_abs_diff"),
    )


def coverage_by_country_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per country and month: report hours, hours with reserve data, energy data, both, days."""
    report = _combined(spark, folder)
    has_rz = F.lit(False)
    for m in reserve_ops.RESERVE_MEASURES:
        has_rz = has_rz | F.col(m).isNotNull()
    has_re = F.col("re_afrr_up").isNotNull()
    return report.groupBy(
        "country", F.trunc(F.col("isp_utc").cast("date"), "month").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("report_hours"),
        F.count_if(has_rz).alias("reserve_hours"),
        F.count_if(has_re).alias("energy_hours"),
        F.count_if(has_rz & has_re).alias("both_hours"),
        F.count_distinct(F.col("isp_utc").cast("date")).alias("days"),
    )


def unmatched_hours(
    spark: SparkSession, folder: str, start_month: str | None = None, end_month: str | None = None
) -> DataFrame:
    """Per country: hours on both sides of the reserves/energy join, and on one side only."""
    r = reserve_ops.reserves_hourly(reserve_rows(spark, folder), start_month, end_month).select(
        "country", "isp_utc", F.lit(True).alias("in_r")
    )
    e = energy_ops.energy_hourly(energy_rows(spark, folder), start_month, end_month).select(
        "country", "isp_utc", F.lit(True).alias("in_e")
    )
    j = r.join(e, ["country", "isp_utc"], "full")
    in_r = F.col("in_r").isNotNull()
    in_e = F.col("in_e").isNotNull()
    return j.groupBy("country").agg(
        F.count_if(in_r & in_e).alias("both_hours"),
        F.count_if(in_r & ~in_e).alias("reserves_only_hours"),
        F.count_if(~in_r & in_e).alias("energy_only_hours"),
    )


def country_area_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Area code to country under each rule set, as used by the hourly jobs.

    The fixed rule sets come from ``balmarket.rules``; the lenient energy set
    adds every distinct ``DE*`` map code found in the energy lines.
    """
    fixed = [("reserves", code, country) for country, codes in rules.RESERVES_AREAS.items() for code in codes]
    for rule_set, profile in (("energy_strict", rules.STRICT), ("energy_tso", rules.TSO)):
        fixed += [(rule_set, code, country) for country, codes in rules.energy_areas(profile).items() for code in codes]
    fixed += [("energy_lenient", c, c) for c in ("CZ", "AT", "PL")]
    fixed_df = spark.createDataFrame(fixed, "rule_set string, area_code string, country string")
    de = (
        energy_landing(energy_rows(spark, folder))
        .filter(F.col("map_code").startswith(rules.LENIENT_DE_PREFIX))
        .select(F.lit("energy_lenient").alias("rule_set"), F.col("map_code").alias("area_code"), F.lit("DE").alias("country"))
        .distinct()
    )
    return fixed_df.unionByName(de)


# ---- reference SQL ---------------------------------------------------------

_ENERGY_LENIENT = "WITH " + ENERGY_LANDED.strip() + "," + energy_hourly_sql(profile=rules.LENIENT, cte=True, name="lenient")

WINDOW_COVERAGE_SQL = _ENERGY_LENIENT + f"""
SELECT country, count(*) AS total_hours,
  count(*) FILTER (WHERE isp_utc BETWEEN TIMESTAMP '{DEFAULT_WINDOW[0]}' AND TIMESTAMP '{DEFAULT_WINDOW[1]}') AS window_hours,
  min(isp_utc) AS first_hour, max(isp_utc) AS last_hour
FROM lenient GROUP BY country"""

FIRST_HOURS_PER_COUNTRY_SQL = _ENERGY_LENIENT + f"""
SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY isp_utc) AS INTEGER) AS position,
  isp_utc, re_afrr_up, re_mfrr_up, re_afrr_down, re_mfrr_down
FROM lenient WHERE isp_utc >= TIMESTAMP '{FIRST_HOURS_BOUNDS[0]}' AND isp_utc < TIMESTAMP '{FIRST_HOURS_BOUNDS[1]}'
QUALIFY position <= 3"""

_BOTH = (
    "WITH " + RESERVES_LANDED.strip() + "," + RESERVES_ELIGIBLE + "," + reserves_hourly_sql(cte=True)
    + "," + ENERGY_LANDED + "," + energy_hourly_sql(cte=True)
)

UNMATCHED_HOURS_SQL = _BOTH + """
SELECT coalesce(r.country, e.country) AS country,
  count(*) FILTER (WHERE r.country IS NOT NULL AND e.country IS NOT NULL) AS both_hours,
  count(*) FILTER (WHERE e.country IS NULL) AS reserves_only_hours,
  count(*) FILTER (WHERE r.country IS NULL) AS energy_only_hours
FROM reserves_hourly r FULL JOIN energy_hourly e ON r.country = e.country AND r.isp_utc = e.isp_utc
GROUP BY 1"""

COVERAGE_BY_COUNTRY_MONTH_SQL = report_sql.COMBINED_REPORT_HOURLY_SQL.replace(
    "SELECT * FROM combined",
    """SELECT country, CAST(date_trunc('month', isp_utc) AS DATE) AS month, count(*) AS report_hours,
  count(*) FILTER (WHERE coalesce(rz_afrr_up, rz_afrr_down, rz_mfrr_up, rz_mfrr_down, rz_fcr) IS NOT NULL) AS reserve_hours,
  count(*) FILTER (WHERE re_afrr_up IS NOT NULL) AS energy_hours,
  count(*) FILTER (WHERE coalesce(rz_afrr_up, rz_afrr_down, rz_mfrr_up, rz_mfrr_down, rz_fcr) IS NOT NULL AND re_afrr_up IS NOT NULL) AS both_hours,
  count(DISTINCT CAST(isp_utc AS DATE)) AS days
FROM combined GROUP BY 1, 2""",
)

ENERGY_PROFILE_DIFF_SQL = (
    "WITH " + ENERGY_LANDED.strip() + "," + energy_hourly_sql(cte=True, name="strict_h")
    + "," + energy_hourly_sql(profile=rules.LENIENT, cte=True, name="lenient_h")
    + """,
j AS (
  SELECT coalesce(s.country, l.country) AS country, coalesce(s.isp_utc, l.isp_utc) AS isp_utc,
    s.country IS NOT NULL AS in_strict, l.country IS NOT NULL AS in_lenient,
    greatest(abs(s.re_afrr_up - l.re_afrr_up), abs(s.re_mfrr_up - l.re_mfrr_up),
      abs(s.re_afrr_down - l.re_afrr_down), abs(s.re_mfrr_down - l.re_mfrr_down)) AS d,
    (abs(s.re_afrr_up - l.re_afrr_up) > 1e-9 * greatest(1.0, abs(s.re_afrr_up), abs(l.re_afrr_up))
     OR abs(s.re_mfrr_up - l.re_mfrr_up) > 1e-9 * greatest(1.0, abs(s.re_mfrr_up), abs(l.re_mfrr_up))
     OR abs(s.re_afrr_down - l.re_afrr_down) > 1e-9 * greatest(1.0, abs(s.re_afrr_down), abs(l.re_afrr_down))
     OR abs(s.re_mfrr_down - l.re_mfrr_down) > 1e-9 * greatest(1.0, abs(s.re_mfrr_down), abs(l.re_mfrr_down))) AS differs
  FROM (SELECT * FROM strict_h WHERE country IN ('CZ', 'DE', 'PL', 'AT')) s
  FULL JOIN (SELECT * FROM lenient_h WHERE country IN ('CZ', 'DE', 'PL', 'AT')) l
  ON s.country = l.country AND s.isp_utc = l.isp_utc
)
SELECT country, isp_utc, in_strict, in_lenient, CASE WHEN in_strict AND in_lenient THEN d END AS max_abs_diff
FROM j WHERE NOT (in_strict AND in_lenient) OR differs"""
)

HOURLY_GAPS_SQL = report_sql.COMBINED_REPORT_HOURLY_SQL.replace(
    "SELECT * FROM combined",
    """, span AS (
  SELECT date_trunc('month', min(isp_utc)) AS lo, date_trunc('month', max(isp_utc)) + INTERVAL 1 MONTH AS hi
  FROM combined
),
hours AS (
  SELECT c.country, unnest(generate_series(s.lo, s.hi - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS isp_utc
  FROM (SELECT DISTINCT country FROM combined) c CROSS JOIN span s
)
SELECT h.country, h.isp_utc FROM hours h
WHERE NOT EXISTS (SELECT 1 FROM combined r WHERE r.country = h.country AND r.isp_utc = h.isp_utc)""",
).replace(")\n, span AS", "),\nspan AS")


def _mapping_values() -> str:
    rows = [("reserves", code, country) for country, codes in rules.RESERVES_AREAS.items() for code in codes]
    for rule_set, profile in (("energy_strict", rules.STRICT), ("energy_tso", rules.TSO)):
        rows += [(rule_set, code, country) for country, codes in rules.energy_areas(profile).items() for code in codes]
    rows += [("energy_lenient", c, c) for c in ("CZ", "AT", "PL")]
    return ", ".join(f"('{a}', '{b}', '{c}')" for a, b, c in rows)


COUNTRY_AREA_MAPPING_SQL = f"""WITH {ENERGY_LANDED.strip()}
SELECT * FROM (VALUES {_mapping_values()}) v(rule_set, area_code, country)
UNION ALL
SELECT DISTINCT 'energy_lenient', map_code, 'DE' FROM energy_landed WHERE starts_with(map_code, 'DE')"""
