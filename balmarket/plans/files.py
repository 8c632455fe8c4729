"""File selection: month keys, listing selection, dataset discovery, and the
report built from the selected files only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from balmarket import rules
from balmarket.functions.text import month_bounds, month_start
from balmarket.operators import report as report_ops
from balmarket.operators.energy import energy_partials, hourly_from_energy_partials
from balmarket.operators.reserves import reserve_partials, reserves_hourly_from_partials
from balmarket.plans import reports as _report_sql
from balmarket.sources.tables import energy_rows, file_listing, name_rule, reserve_rows

DATASET_KEYWORDS = {"reserves": rules.RESERVES_KEYWORD, "energy": rules.ENERGY_KEYWORD}


def _valid_month(month: str) -> bool:
    try:
        month_start(month)
    except (ValueError, AttributeError):
        return False
    return True


def month_keys(start_month: str, end_month: str) -> Column:
    """Array column of ``yyyy_MM`` keys for every month from start to end, inclusive.

    Built by Spark's ``sequence``; an end before the start, or a month that
    is not ``yyyy-MM``, gives an empty array.
    """
    if not (_valid_month(start_month) and _valid_month(end_month)):
        return F.array().cast("array<string>")
    lo = F.to_date(F.lit(start_month + "-01"))
    hi = F.to_date(F.lit(end_month + "-01"))
    months = F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).otherwise(
        F.array().cast("array<date>")
    )
    return F.transform(months, lambda d: F.date_format(d, "yyyy_MM"))


def month_key_table(spark: SparkSession, start_month: str, end_month: str) -> DataFrame:
    """The month keys as a one-column table ``month_key``, in month order."""
    return spark.range(1).select(F.posexplode(month_keys(start_month, end_month))).select(
        F.col("col").alias("month_key")
    )


def select_entries(listing: DataFrame, keyword: str, start_month: str, end_month: str) -> DataFrame:
    """Listing entries to download: a non-empty name and id, the dataset keyword
    and at least one month key in the name (case-sensitive substrings)."""
    name = F.col("name")
    file_id = F.col("file_id")
    keys = month_keys(start_month, end_month)
    return listing.filter(
        name.isNotNull()
        & (name != "")
        & file_id.isNotNull()
        & (file_id != "")
        & name.contains(keyword)
        & F.exists(keys, lambda k: F.instr(name, k) > 0)
    )


def manifest_select(
    spark: SparkSession,
    folder: str,
    keyword: str = rules.ENERGY_KEYWORD,
    start_month: str = "2025-01",
    end_month: str = "2025-03",
) -> DataFrame:
    """Listing entries to download for one dataset and an inclusive month range."""
    return select_entries(file_listing(spark, folder), keyword, start_month, end_month).select(
        "entry_id", "name", "file_id"
    )


def dataset_file_discovery(
    spark: SparkSession, folder: str, keyword: str = rules.RESERVES_KEYWORD
) -> DataFrame:
    """Files of one dataset in a landing folder: name contains the keyword, ends ``.csv``."""
    return file_listing(spark, folder).filter(name_rule(keyword, "name")).select("entry_id", "folder", "name")


def selected_names(
    listing: DataFrame, start_month: str, end_month: str, datasets: tuple[str, ...]
) -> dict[str, DataFrame]:
    """Per chosen dataset, the names of the listed files selected for the months.

    Validates the choice first: both months are required, the range must not
    be reversed and at least one known dataset must be chosen.
    """
    if not start_month or not end_month:
        raise ValueError("both start and end month are required")
    if not datasets or any(d not in DATASET_KEYWORDS for d in datasets):
        raise ValueError(f"choose datasets among {sorted(DATASET_KEYWORDS)}")
    report_ops.check_period(start_month, end_month)
    return {
        dataset: select_entries(listing, DATASET_KEYWORDS[dataset], start_month, end_month)
        .filter(name_rule(DATASET_KEYWORDS[dataset], "name"))
        .select(F.col("name").alias("file_name"))
        for dataset in datasets
    }


def selected_lines(
    spark: SparkSession,
    folder: str,
    start_month: str,
    end_month: str,
    datasets: tuple[str, ...] = ("reserves", "energy"),
) -> tuple[DataFrame, DataFrame]:
    """Raw reserve and energy lines of the listed files selected for the months; none of a dataset not chosen."""
    names = selected_names(file_listing(spark, folder), start_month, end_month, datasets)
    reserves, energy = reserve_rows(spark, folder), energy_rows(spark, folder)
    return (
        reserves.join(names["reserves"], "file_name", "left_semi") if "reserves" in names else reserves.limit(0),
        energy.join(names["energy"], "file_name", "left_semi") if "energy" in names else energy.limit(0),
    )


def selected_files_report(
    spark: SparkSession,
    folder: str,
    start_month: str = "2025-01",
    end_month: str = "2025-03",
    datasets: tuple[str, ...] = ("reserves", "energy"),
) -> DataFrame:
    """The combined hourly report for the months, from the listed files selected for them.

    Lines of files not selected (or of a dataset not chosen) are left out, so
    a dataset not chosen leaves its measures NULL. Files are selected among
    the sums of each file's hours, so no line is joined.
    """
    names = selected_names(file_listing(spark, folder), start_month, end_month, datasets)
    bounds = month_bounds(start_month, end_month)

    def selected(dataset: str, partials: DataFrame) -> DataFrame:
        return partials.join(names[dataset], "file_name", "left_semi") if dataset in names else partials.limit(0)

    reserves = selected("reserves", reserve_partials(reserve_rows(spark, folder), bounds))
    energy = selected("energy", energy_partials(energy_rows(spark, folder), bounds))
    return report_ops.merge_hourly(
        reserves_hourly_from_partials(reserves), hourly_from_energy_partials(energy, ("country",))
    )


MANIFEST_SELECT_SQL = f"""SELECT entry_id, name, file_id FROM file_listing
WHERE name IS NOT NULL AND name <> '' AND file_id IS NOT NULL AND file_id <> ''
  AND contains(name, '{rules.ENERGY_KEYWORD}')
  AND (contains(name, '2025_01') OR contains(name, '2025_02') OR contains(name, '2025_03'))"""

DATASET_FILE_DISCOVERY_SQL = f"""SELECT entry_id, folder, name FROM file_listing
WHERE contains(name, '{rules.RESERVES_KEYWORD}') AND ends_with(name, '.csv')"""


def _selected_source(table: str, keyword: str) -> str:
    return (
        f"(SELECT * FROM {table} WHERE file_name IN (SELECT name FROM file_listing "
        f"WHERE name <> '' AND file_id IS NOT NULL AND file_id <> '' AND contains(name, '{keyword}') "
        f"AND ends_with(name, '.csv') "
        f"AND (contains(name, '2025_01') OR contains(name, '2025_02') OR contains(name, '2025_03')))) {table}"
    )


SELECTED_FILES_REPORT_SQL = (
    _report_sql.combined_hourly_sql("2025-01", "2025-03")
    .replace("FROM reserve_rows", "FROM " + _selected_source("reserve_rows", rules.RESERVES_KEYWORD))
    .replace("FROM energy_rows", "FROM " + _selected_source("energy_rows", rules.ENERGY_KEYWORD))
)
