"""Whole-file rejection: files holding an eligible line with an unparsable time.

Timestamps are judged per file after the eligibility rule: one bad time on an
eligible line discards the whole file, while bad times on other lines are
harmless and missing times simply drop out. These functions report the
rejected files; the hourly jobs apply the same rule on their per-file partial
aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balmarket import rules
from balmarket.operators.eligibility import energy_country, raw_energy_prefilter
from balmarket.operators.landing import energy_landing
from balmarket.operators.reserves import eligible_reserves


def reserve_file_quarantine(raw: DataFrame) -> DataFrame:
    """``(file_name, eligible_rows, bad_time_rows)`` of rejected reserve files."""
    return (
        eligible_reserves(raw)
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("eligible_rows"),
            F.count_if(F.col("isp_bad")).alias("bad_time_rows"),
        )
        .filter(F.col("bad_time_rows") > 0)
    )


def energy_file_quarantine(raw: DataFrame, profiles: tuple[str, ...] = rules.PROFILES) -> DataFrame:
    """``(profile, file_name, eligible_rows, bad_time_rows)`` of rejected energy files.

    One scan serves all profiles: per file, each profile's eligible and bad
    counts are conditional counts of the same aggregate, unpivoted afterwards.
    """
    landed = energy_landing(raw)
    aggs = []
    for p in profiles:
        elig = energy_country(p).isNotNull()
        aggs += [
            F.count_if(elig).alias(f"{p}__eligible"),
            F.count_if(elig & F.col("isp_bad")).alias(f"{p}__bad"),
        ]
    per_file = landed.groupBy("file_name").agg(*aggs)
    stacked = per_file.select(
        "file_name",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(p).alias("profile"),
                        F.col(f"{p}__eligible").alias("eligible_rows"),
                        F.col(f"{p}__bad").alias("bad_time_rows"),
                    )
                    for p in profiles
                ]
            )
        ).alias("r"),
    )
    return stacked.select(
        "r.profile", "file_name", "r.eligible_rows", "r.bad_time_rows"
    ).filter(F.col("bad_time_rows") > 0)


def rejected_energy_files(raw: DataFrame, profile: str = rules.STRICT) -> DataFrame:
    """File names rejected under one energy profile."""
    pre = raw_energy_prefilter(profile)
    landed = energy_landing(raw if pre is None else raw.filter(pre))
    return (
        landed.filter(energy_country(profile).isNotNull() & F.col("isp_bad"))
        .select("file_name")
        .distinct()
    )


def rejected_reserve_files(raw: DataFrame) -> DataFrame:
    """File names rejected by the reserves rule."""
    return eligible_reserves(raw).filter(F.col("isp_bad")).select("file_name").distinct()
