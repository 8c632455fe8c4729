"""Data-quality and coverage profiles of the landed lines.

These answer the questions one asks before trusting a report: which codes,
products and labels occur, how complete the prices are, which timestamps and
prices fail to parse, which lines are late or repeated, and how many lines
survive each stage of the rules. Every profile is a single grouped aggregate
(map-side combined) over a projection of the landed tables; results are small.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balmarket import rules
from balmarket.functions.text import (
    digest_sql,
    file_month,
    is_null_token,
    normalize_direction,
    null_if_token,
    parse_number,
    quote,
    resolution_multiplier,
    strip_text,
)
from balmarket.operators.partials import drop_rejected, merged_mean, sum_count

DEFAULT_WINDOW = ("2025-10-23 05:00:00", "2025-10-23 21:00:00")
PRESENCE_WINDOW = ("2025-10-23 10:00:00", "2025-10-23 11:00:00")


def _ts(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def in_window(landed: DataFrame, lo: str, hi: str) -> DataFrame:
    """Rows whose valid ``isp`` lies in the closed window ``[lo, hi]``."""
    return landed.filter(F.col("isp").between(_ts(lo), _ts(hi)))


def _stack(df: DataFrame, keep: list[str], items: list[tuple[str, dict[str, Column]]], name: str) -> DataFrame:
    """Unpivots: one output row per (input row, item); ``items`` are (label, {col: expr})."""
    structs = [
        F.struct(F.lit(label).alias(name), *[expr.alias(c) for c, expr in cols.items()])
        for label, cols in items
    ]
    out = df.select(*keep, F.explode(F.array(*structs)).alias("_s"))
    return out.select(*keep, "_s.*")


# ---- energy window profiles -------------------------------------------------

def area_counts(energy_landed: DataFrame, lo: str, hi: str, codes: tuple[str, ...]) -> DataFrame:
    """Rows per listed map code in the window, most frequent first."""
    return (
        in_window(energy_landed, lo, hi)
        .filter(F.col("map_code").isin(*codes))
        .groupBy("map_code")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.desc("rows"), "map_code")
    )


def product_counts(energy_landed: DataFrame, lo: str, hi: str, codes: tuple[str, ...]) -> DataFrame:
    """Product frequency per listed map code in the window; missing is its own bucket."""
    return (
        in_window(energy_landed, lo, hi)
        .filter(F.col("map_code").isin(*codes))
        .groupBy("map_code", "product")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def reserve_type_counts(energy_landed: DataFrame, lo: str, hi: str, codes: tuple[str, ...]) -> DataFrame:
    """Reserve type label frequency per listed map code in the window; missing dropped."""
    return (
        in_window(energy_landed, lo, hi)
        .filter(F.col("map_code").isin(*codes) & F.col("reserve_type").isNotNull())
        .groupBy("map_code", "reserve_type")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


ENERGY_RAW_PRICE_COLUMNS = (
    "not_specified_up_price",
    "not_specified_down_price",
    "generation_up_price",
    "generation_down_price",
    "load_up_price",
    "load_down_price",
)


def price_completeness(energy_raw_in_window: DataFrame) -> DataFrame:
    """Per area group (CZ, AT, every DE* code) and raw price column, rows with a value.

    Works on raw text: a value counts as present unless NULL or a null token,
    so unparsable text still counts.
    """
    code = null_if_token("map_code")
    grouped = energy_raw_in_window.select(
        F.when(code == "CZ", F.lit("CZ"))
        .when(code == "AT", F.lit("AT"))
        .when(code.startswith("DE"), F.lit("DE"))
        .alias("area_group"),
        *[null_if_token(c).isNotNull().alias(c) for c in ENERGY_RAW_PRICE_COLUMNS],
    ).filter(F.col("area_group").isNotNull())
    per_group = grouped.groupBy("area_group").agg(
        *[F.count_if(F.col(c)).alias(c) for c in ENERGY_RAW_PRICE_COLUMNS]
    )
    return _stack(
        per_group,
        ["area_group"],
        [(c, {"present": F.col(c)}) for c in ENERGY_RAW_PRICE_COLUMNS],
        "price_column",
    ).select("area_group", "price_column", "present")


def area_presence(energy_landed: DataFrame, lo: str, hi: str) -> DataFrame:
    """One row: any CZ row in the window, DE-prefixed rows, all rows."""
    w = in_window(energy_landed, lo, hi)
    return w.agg(
        F.coalesce(F.bool_or(F.col("map_code") == "CZ"), F.lit(False)).alias("any_cz"),
        F.count_if(F.col("map_code").startswith("DE")).alias("de_rows"),
        F.count(F.lit(1)).alias("window_rows"),
    )


def top_area_codes(energy_landed: DataFrame, lo: str, hi: str, prefix: str, k: int) -> DataFrame:
    """The ``k`` most frequent codes with ``prefix`` in the window, ranked from 1.

    Counting is a grouped aggregate. ``orderBy(...).limit(k)`` runs as a
    take-ordered: every task keeps only its own best ``k`` codes, so only the
    final ``k`` rows are ranked, whatever the number of distinct codes.
    """
    order = [F.desc("rows"), F.asc("map_code")]
    top = (
        in_window(energy_landed, lo, hi)
        .filter(F.col("map_code").startswith(prefix))
        .groupBy("map_code")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(*order)
        .limit(k)
    )
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "map_code", "rows")


# ---- coverage and parsing profiles -------------------------------------------

def time_coverage(reserves_landed: DataFrame, energy_landed: DataFrame) -> DataFrame:
    """Rows, timed rows and first/last ISP per dataset and area code."""
    both = reserves_landed.select(
        F.lit("reserves").alias("dataset"), "area_code", "isp"
    ).unionByName(
        energy_landed.select(F.lit("energy").alias("dataset"), F.col("map_code").alias("area_code"), "isp")
    )
    return both.groupBy("dataset", "area_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("isp").alias("timed_rows"),
        F.min("isp").alias("first_isp"),
        F.max("isp").alias("last_isp"),
    )


def unparsable_timestamps(reserves_flagged: DataFrame, energy_flagged: DataFrame) -> DataFrame:
    """Per dataset and file: lines with bad, missing, and eligible bad ISP times.

    Inputs are landed rows with an ``eligible`` boolean column.
    """
    both = reserves_flagged.select(
        F.lit("reserves").alias("dataset"), "file_name", "isp", "isp_bad", "eligible"
    ).unionByName(
        energy_flagged.select(F.lit("energy").alias("dataset"), "file_name", "isp", "isp_bad", "eligible")
    )
    missing = F.col("isp").isNull() & ~F.col("isp_bad")
    return (
        both.groupBy("dataset", "file_name")
        .agg(
            F.count_if(F.col("isp_bad")).alias("bad_rows"),
            F.count_if(missing).alias("missing_rows"),
            F.count_if(F.col("isp_bad") & F.col("eligible")).alias("eligible_bad_rows"),
        )
        .filter((F.col("bad_rows") > 0) | (F.col("missing_rows") > 0))
    )


def null_token_profile(raw: DataFrame, dataset: str) -> DataFrame:
    """Per text column (except ``file_name``): true NULLs and null-token texts."""
    cols = [f.name for f in raw.schema.fields if f.dataType.simpleString() == "string" and f.name != "file_name"]
    aggs = []
    for c in cols:
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
            F.count_if(is_null_token(c)).alias(f"{c}__token"),
        ]
    counts = raw.agg(*aggs)
    return _stack(
        counts,
        [],
        [(c, {"null_values": F.col(f"{c}__null"), "token_values": F.col(f"{c}__token")}) for c in cols],
        "column_name",
    ).select(F.lit(dataset).alias("dataset"), "column_name", "null_values", "token_values")


def price_coercion_failures(raw: DataFrame, dataset: str, columns: tuple[str, ...]) -> DataFrame:
    """Per price column: present texts that are not numbers, and how many distinct ones.

    Values are unpivoted to ``(column, text)`` and filtered to the failures
    before the aggregate, so only failing texts move through the shuffle.
    """
    pairs = raw.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("price_column"), F.col(c).alias("text")) for c in columns])
        ).alias("_p")
    ).select("_p.*")
    text = F.col("text")
    bad = pairs.filter(null_if_token(text).isNotNull() & parse_number(text).isNull())
    counts = bad.groupBy("price_column").agg(
        F.count(F.lit(1)).alias("bad_values"), F.count_distinct("text").alias("distinct_bad")
    )
    all_columns = raw.sparkSession.createDataFrame([(c,) for c in columns], "price_column string")
    return all_columns.join(counts, "price_column", "left").select(
        F.lit(dataset).alias("dataset"),
        "price_column",
        F.coalesce("bad_values", F.lit(0)).cast("bigint").alias("bad_values"),
        F.coalesce("distinct_bad", F.lit(0)).cast("bigint").alias("distinct_bad"),
    )


def direction_labels(eligible: DataFrame) -> DataFrame:
    """Per raw direction text of eligible rows in kept files: resolution, rows, priced rows.

    Counts are first taken per (file, direction) with the file's bad-time
    count, so rejected files drop out on that small table.
    """
    partials = eligible.groupBy("file_name", "direction").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("price").alias("priced_rows"),
        F.count_if(F.col("isp_bad")).alias("bad_rows"),
    )
    return (
        drop_rejected(partials)
        .groupBy("direction")
        .agg(F.sum("rows").alias("rows"), F.sum("priced_rows").alias("priced_rows"))
        .select("direction", normalize_direction("direction").alias("resolved"), "rows", "priced_rows")
    )


def reserve_type_labels(energy_landed: DataFrame) -> DataFrame:
    """Per raw energy type label: canonical type, exact-label flag, rows."""
    rt = F.col("reserve_type")
    low = F.lower(rt)
    canonical = (
        F.when(low.contains("afrr"), F.lit(rules.AFRR))
        .when(low.contains("mfrr"), F.lit(rules.MFRR))
        .otherwise(strip_text(rt))
    )
    return energy_landed.groupBy("reserve_type").agg(F.count(F.lit(1)).alias("rows")).select(
        "reserve_type",
        canonical.alias("canonical"),
        F.coalesce(rt.isin(*rules.ENERGY_TYPES), F.lit(False)).alias("exact_label"),
        "rows",
    )


def resolution_profile(eligible: DataFrame) -> DataFrame:
    """Per resolution code of eligible timed rows in kept files: multiplier, rows,
    priced rows and the mean adjusted price."""
    timed = F.col("isp").isNotNull()
    partials = eligible.groupBy("file_name", "resolution_code").agg(
        F.count_if(timed).alias("rows"),
        F.count_if(timed & F.col("price").isNotNull()).alias("priced_rows"),
        *sum_count(F.col("adj_price"), timed, "adj"),
        F.count_if(F.col("isp_bad")).alias("bad_rows"),
    )
    merged = (
        drop_rejected(partials)
        .groupBy("resolution_code")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("priced_rows").alias("priced_rows"),
            merged_mean("adj").alias("mean_adjusted"),
        )
        .filter(F.col("rows") > 0)
    )
    return merged.select(
        "resolution_code",
        resolution_multiplier("resolution_code").cast("int").alias("multiplier"),
        "rows",
        "priced_rows",
        "mean_adjusted",
    )


def late_rows(reserves_landed: DataFrame, energy_landed: DataFrame) -> DataFrame:
    """Per dataset and file: lines of an earlier or later month than the file names."""
    both = reserves_landed.select(
        F.lit("reserves").alias("dataset"), "file_name", "file_month", "isp"
    ).unionByName(energy_landed.select(F.lit("energy").alias("dataset"), "file_name", "file_month", "isp"))
    month = F.trunc(F.col("isp").cast("date"), "month")
    before = F.col("isp").isNotNull() & (month < F.col("file_month"))
    after = F.col("isp").isNotNull() & (month > F.col("file_month"))
    return (
        both.groupBy("dataset", "file_name")
        .agg(
            F.count_if(before).alias("rows_before"),
            F.count_if(after).alias("rows_after"),
            F.min(F.when(before, F.col("isp"))).alias("earliest_isp"),
        )
        .filter((F.col("rows_before") > 0) | (F.col("rows_after") > 0))
    )


def duplicate_lines(raw: DataFrame, dataset: str) -> DataFrame:
    """Repeated lines (equal in every column but ``row_id`` and ``file_name``) per file month.

    One aggregate counts them, combined inside each task before the only
    shuffle of lines. A line is stood for by its SHA-256, so a task's memory
    does not hold the texts themselves, and a file's name by two 64-bit hashes,
    so a group keeps only numbers and dates, which hash aggregation can hold
    without sorting the lines.
    """
    line = digest_sql(quote(c) for c in raw.columns if c not in ("row_id", "file_name"))
    names = [F.xxhash64("file_name"), F.xxhash64(F.lit("file"), "file_name")]
    per_line = raw.groupBy(F.expr(line).alias("line")).agg(
        F.count(F.lit(1)).alias("n"),
        reduce(or_, [F.min(name) != F.max(name) for name in names]).alias("cross_file"),
        F.min(file_month(F.col("file_name"))).alias("file_month"),
    )
    return (
        per_line.filter(F.col("n") >= 2)
        .groupBy("file_month")
        .agg(
            F.count(F.lit(1)).alias("repeated_groups"),
            F.sum(F.col("n") - 1).alias("extra_rows"),
            F.count_if(F.col("cross_file")).alias("cross_file_groups"),
        )
        .select(F.lit(dataset).alias("dataset"), "file_month", "repeated_groups", "extra_rows", "cross_file_groups")
    )


def header_generations(raw_reserves: DataFrame) -> DataFrame:
    """Per reserve file: lines carrying new-header columns, old-header columns, or both."""
    new = (
        F.col("area_map_code").isNotNull()
        | F.col("area_display_name").isNotNull()
        | F.col("update_time_utc").isNotNull()
        | F.col("instance_code").isNotNull()
    )
    old = F.col("map_code").isNotNull() | F.col("area_name").isNotNull() | F.col("update_time").isNotNull()
    return raw_reserves.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(new).alias("new_rows"),
        F.count_if(old).alias("old_rows"),
        F.count_if(new & old).alias("mixed_rows"),
    )
