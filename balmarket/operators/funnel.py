"""How lines pass the report rules: per-file summaries, the stage funnel,
currency and price-source mixes, and price revisions between file copies.

All of them aggregate per file first and decide file rejection on that small
per-file table, so no job joins the line table against a file list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balmarket import rules
from balmarket.operators.eligibility import energy_country, reserves_country
from balmarket.operators.energy import down_price, up_price
from balmarket.operators.partials import drop_rejected


def _file_stats(landed: DataFrame, eligible: Column, dataset: str) -> DataFrame:
    return landed.groupBy("file_name").agg(
        F.first("file_month").alias("file_month"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(eligible).alias("eligible_rows"),
        F.count("isp").alias("timed_rows"),
        F.min("isp").alias("first_isp"),
        F.max("isp").alias("last_isp"),
        (F.count_if(eligible & F.col("isp_bad")) > 0).alias("rejected"),
    ).select(
        F.lit(dataset).alias("dataset"),
        "file_name", "file_month", "rows", "eligible_rows", "timed_rows",
        "first_isp", "last_isp", "rejected",
    )


def file_summary(reserves_landed: DataFrame, energy_landed: DataFrame) -> DataFrame:
    """One line per landed file: rows, eligible rows, time range, rejection."""
    return _file_stats(
        reserves_landed, reserves_country().isNotNull(), "reserves"
    ).unionByName(_file_stats(energy_landed, energy_country(rules.STRICT).isNotNull(), "energy"))


def _funnel(landed: DataFrame, type_ok: Column, eligible: Column, priced: Column, dataset: str) -> DataFrame:
    kept = eligible & F.col("isp").isNotNull()
    per_file = landed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("landed"),
        F.count_if(type_ok).alias("type"),
        F.count_if(eligible).alias("eligible"),
        F.count_if(kept).alias("kept"),
        F.count_if(kept & priced).alias("priced"),
        F.count_if(eligible & F.col("isp_bad")).alias("bad"),
    )
    ok = F.col("bad") == 0
    totals = per_file.agg(
        F.sum("landed").alias("landed"),
        F.sum("type").alias("type"),
        F.sum("eligible").alias("eligible"),
        F.sum(F.when(ok, F.col("kept")).otherwise(0)).alias("kept"),
        F.sum(F.when(ok, F.col("priced")).otherwise(0)).alias("priced"),
    )
    stages = ("landed", "type", "eligible", "kept", "priced")
    stacked = totals.select(
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).alias("rows")) for s in stages])
        ).alias("_s")
    )
    return stacked.select(
        F.lit(dataset).alias("dataset"), "_s.stage", F.coalesce("_s.rows", F.lit(0)).cast("bigint").alias("rows")
    )


def eligibility_funnel(reserves_landed: DataFrame, energy_landed: DataFrame) -> DataFrame:
    """Lines surviving landing, type, eligibility, kept (timed, file kept) and priced stages."""
    reserves = _funnel(
        reserves_landed,
        F.coalesce(F.col("reserve_type").isin(*rules.RESERVE_TYPES), F.lit(False)),
        reserves_country().isNotNull(),
        F.col("price").isNotNull(),
        "reserves",
    )
    energy = _funnel(
        energy_landed,
        F.coalesce(F.col("reserve_type").isin(*rules.ENERGY_TYPES), F.lit(False)),
        energy_country(rules.STRICT).isNotNull(),
        up_price().isNotNull() | down_price().isNotNull(),
        "energy",
    )
    return reserves.unionByName(energy)


def currency_mix(energy_eligible: DataFrame) -> DataFrame:
    """Strict eligible energy rows (timed, file kept) per country and currency."""
    timed = F.col("isp").isNotNull()
    priced = F.col("up").isNotNull() | F.col("down").isNotNull()
    partials = energy_eligible.groupBy("file_name", "country", "currency").agg(
        F.count_if(timed).alias("rows"),
        F.count_if(timed & priced).alias("priced_rows"),
        F.count_if(F.col("isp_bad")).alias("bad_rows"),
    )
    return (
        drop_rejected(partials)
        .groupBy("country", "currency")
        .agg(F.sum("rows").alias("rows"), F.sum("priced_rows").alias("priced_rows"))
        .filter(F.col("rows") > 0)
    )


def _source(ns: str, gen: str, load: str) -> Column:
    return (
        F.when(F.col(ns).isNotNull(), F.lit("not_specified"))
        .when(F.col(gen).isNotNull(), F.lit("generation"))
        .when(F.col(load).isNotNull(), F.lit("load"))
        .otherwise(F.lit("none"))
    )


def price_source_profile(energy_eligible: DataFrame) -> DataFrame:
    """Which price column gave each strict eligible row its up and down price."""
    timed = F.col("isp").isNotNull()
    partials = energy_eligible.groupBy(
        "file_name",
        "country",
        _source("ns_up", "gen_up", "load_up").alias("up_source"),
        _source("ns_down", "gen_down", "load_down").alias("down_source"),
    ).agg(F.count_if(timed).alias("rows"), F.count_if(F.col("isp_bad")).alias("bad_rows"))
    kept = drop_rejected(partials)
    sides = kept.select(
        "country",
        "rows",
        F.explode(
            F.array(
                F.struct(F.lit("up").alias("side"), F.col("up_source").alias("source")),
                F.struct(F.lit("down").alias("side"), F.col("down_source").alias("source")),
            )
        ).alias("_s"),
    )
    return (
        sides.groupBy("country", "_s.side", "_s.source")
        .agg(F.sum("rows").alias("rows"))
        .filter(F.col("rows") > 0)
        .select("country", "side", "source", "rows")
    )


COPY_SUFFIX = r" \(\d+\)\.csv$"


def copy_price_revisions(landed: DataFrame, identity: list[str], price_cols: list[str], dataset: str) -> DataFrame:
    """Lines of a revised copy (``... (n).csv``) whose price differs from the original file.

    The original of a copy is the file of the same name without `` (n)``. A
    copy line matches original lines of the same identity (every descriptive
    column, no prices or update time). It is reported when such original lines
    exist but none carries the same prices; its original prices are summarised
    by their least and greatest value and count. Only originals that have a
    copy are read further. Semi and anti joins on the identity keep this free
    of row pairs, whatever the repeats.
    """
    name = F.col("file_name")
    is_copy = name.rlike(COPY_SUFFIX)
    keyed = landed.withColumn(
        "original_file", F.when(is_copy, F.regexp_replace(name, COPY_SUFFIX, ".csv")).otherwise(name)
    )
    copies = keyed.filter(is_copy)
    # One short row per revised file; kept so that its measured size decides how it is joined.
    revised = copies.select("original_file").distinct().persist()
    revised.count()
    originals = keyed.filter(~is_copy).join(revised, "original_file", "left_semi").select(
        F.col("file_name").alias("original_file"), *identity, *price_cols
    )
    match_keys = ["original_file", *identity]
    # NULL-safe identity: NULL descriptive values must match each other.
    orig_ids = originals.groupBy(*match_keys).agg(
        F.count(F.lit(1)).alias("original_rows"),
        *[F.min(c).alias(f"original_min_{c}") for c in price_cols],
        *[F.max(c).alias(f"original_max_{c}") for c in price_cols],
    )
    same_price = originals.select(*match_keys, *price_cols).distinct()

    def _eq(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
        cond = None
        for c in cols:
            e = left[c].eqNullSafe(right[c])
            cond = e if cond is None else cond & e
        return cond

    unchanged = copies.join(same_price, _eq(copies, same_price, match_keys + price_cols), "left_anti")
    changed = unchanged.join(orig_ids, _eq(unchanged, orig_ids, match_keys), "inner")
    return changed.select(
        F.lit(dataset).alias("dataset"),
        unchanged["row_id"],
        unchanged["file_name"],
        unchanged["original_file"],
        unchanged["file_month"],
        unchanged["isp"],
        *[unchanged[c] for c in identity if c != "isp"],
        *[unchanged[c] for c in price_cols],
        *[orig_ids[f"original_min_{c}"] for c in price_cols],
        *[orig_ids[f"original_max_{c}"] for c in price_cols],
        orig_ids["original_rows"],
    )
