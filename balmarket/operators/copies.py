"""Revised copies of a month's file: what they changed, and the newest one alone.

A copy is named like its original with `` (n)`` before ``.csv``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balmarket import rules
from balmarket.functions.text import file_month_sql, null_if_token_sql, parse_timestamp_sql, sql_string
from balmarket.operators.eligibility import energy_country_sql, reserves_country_sql
from balmarket.operators.landing import ENERGY_PRICE_COLUMNS, energy_landing, reserves_landing
from balmarket.sources.tables import energy_name_rule, reserves_name_rule

COPY_MARK = r" \(([0-9]+)\)\.csv\z"
ORIGINAL_NAME_SQL = f"regexp_replace(file_name, {sql_string(COPY_MARK)}, '.csv')"
COPY_NUMBER_SQL = f"coalesce(try_cast(regexp_extract(file_name, {sql_string(COPY_MARK)}, 1) AS DECIMAL(38, 0)), 0)"

# Lines that agree in these are one entry, whatever their prices.
_ENTRY = ("isp", "resolution_code", "reserve_type", "product")
RESERVE_ENTRY = _ENTRY + ("area_code", "time_horizon", "direction")
ENERGY_ENTRY = _ENTRY + ("map_code",)


def _revisions(landed: DataFrame, dataset: str, entry: tuple[str, ...], prices: tuple[str, ...]) -> DataFrame:
    """Per copy, its lines against those of its original.

    Lines are counted by entry and prices first. The counts of an original
    are then set beside those of each of its copies, so no two lines ever
    meet: equal prices pair up as often as both files hold them.
    """
    counts = landed.groupBy("file_name", "file_month", *entry, *prices).agg(F.count("*").alias("n"))
    counts = counts.selectExpr("*", f"{ORIGINAL_NAME_SQL} AS original")
    copies = counts.where("file_name <> original")
    names = (
        landed.select("file_name", "file_month").distinct().selectExpr("*", f"{ORIGINAL_NAME_SQL} AS original")
        .where("file_name <> original")
    )
    originals = counts.where("file_name = original").drop("file_name", "file_month").join(names, "original")
    both = copies.selectExpr("*", "n AS c", "0L AS o").unionByName(originals.selectExpr("*", "0L AS c", "n AS o"))
    by_price = both.groupBy("file_name", "file_month", *entry, *prices).agg(F.sum("c").alias("c"), F.sum("o").alias("o"))
    by_entry = by_price.groupBy("file_name", "file_month", *entry).agg(
        F.sum("c").alias("c"), F.sum("o").alias("o"), F.sum(F.least("c", "o")).alias("same")
    )
    return by_entry.groupBy("file_month", "file_name").agg(
        F.sum("o").alias("original_lines"),
        F.sum("c").alias("copy_lines"),
        F.sum(F.greatest(F.col("c") - F.col("o"), F.lit(0))).alias("added"),
        F.sum(F.greatest(F.col("o") - F.col("c"), F.lit(0))).alias("dropped"),
        F.sum(F.least("c", "o") - F.col("same")).alias("repriced"),
        F.sum("same").alias("unchanged"),
    ).select(F.lit(dataset).alias("dataset"), "*")


def file_revision_summary(reserve_raw: DataFrame, energy_raw: DataFrame) -> DataFrame:
    """Per revised copy: lines added, dropped, repriced and unchanged against its original."""
    return _revisions(reserves_landing(reserve_raw), "reserves", RESERVE_ENTRY, ("price",)).unionByName(
        _revisions(energy_landing(energy_raw), "energy", ENERGY_ENTRY, tuple(ENERGY_PRICE_COLUMNS))
    )


def _newest_lines(raw: DataFrame, country: str, published: str) -> DataFrame:
    """Each line once, from the file of each month that was updated last and is not rejected."""
    isp = null_if_token_sql("isp_utc")
    bad = f"{country} IS NOT NULL AND {isp} IS NOT NULL AND {parse_timestamp_sql(isp)} IS NULL"
    files = raw.groupBy("file_name").agg(
        F.expr(f"max({parse_timestamp_sql(published)}) AS updated"), F.expr(f"count_if({bad}) AS bad_rows")
    )
    files = files.where("bad_rows = 0").selectExpr(
        f"{file_month_sql('file_name')} AS month",
        f"struct(coalesce(updated, TIMESTAMP_NTZ '0001-01-01') AS updated, {COPY_NUMBER_SQL} AS copy, file_name) AS file",
    )
    # One short row per month; kept so that its measured size decides how it is joined.
    newest = files.groupBy("month").agg(F.max("file").alias("file")).select("file.file_name").persist()
    newest.count()
    columns = [c for c in raw.columns if c != "row_id"]
    lines = raw.where(f"{country} IS NOT NULL").join(newest, "file_name", "left_semi").select(*columns).distinct()
    return lines.select(F.lit(None).cast("bigint").alias("row_id"), *columns)


def newest_reserve_lines(raw: DataFrame) -> DataFrame:
    """The reserve lines a report can use, each once, from the newest usable file of every month.

    Newest is the file with the latest valid update time, then the greater
    copy number, then the greater name.
    """
    published = f"coalesce({null_if_token_sql('update_time_utc')}, {null_if_token_sql('update_time')})"
    return _newest_lines(raw.where(reserves_name_rule()), reserves_country_sql(on_raw=True), published)


def newest_energy_lines(raw: DataFrame) -> DataFrame:
    """As :func:`newest_reserve_lines` for activated energy, under the strict rules."""
    return _newest_lines(
        raw.where(energy_name_rule()), energy_country_sql(rules.STRICT, on_raw=True), null_if_token_sql("update_time")
    )
