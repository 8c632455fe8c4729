"""The combined report: reserves and strict energy per country and hour, and daily means.

Both inputs are already hourly (at most 24 rows per country and day), so the
full outer join and the daily aggregate move only small tables, however large
the raw input is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from balmarket.functions.text import month_start
from balmarket.operators.energy import ENERGY_MEASURES, energy_hourly
from balmarket.operators.reserves import RESERVE_MEASURES, reserves_hourly

REPORT_MEASURES = RESERVE_MEASURES + ENERGY_MEASURES
HOURLY_COLUMNS = ("country", "isp_utc") + REPORT_MEASURES
DAILY_COLUMNS = ("country", "day") + REPORT_MEASURES


def check_period(start_month: str | None, end_month: str | None) -> None:
    """Raises ``ValueError`` for a malformed month or a reversed range."""
    if start_month and end_month and month_start(end_month) < month_start(start_month):
        raise ValueError(f"end month {end_month} is before start month {start_month}")


def merge_hourly(reserves: DataFrame, energy: DataFrame) -> DataFrame:
    """Full outer join on ``(country, isp_utc)``; measures of a missing side are NULL."""
    return reserves.join(energy, ["country", "isp_utc"], "full").select(*HOURLY_COLUMNS)


def combined_report_hourly(
    reserve_raw: DataFrame,
    energy_raw: DataFrame,
    start_month: str | None = None,
    end_month: str | None = None,
) -> DataFrame:
    """Hourly report per country for the inclusive month range (``yyyy-MM``).

    A reversed range selects no hours, so the report is empty.
    """
    return merge_hourly(
        reserves_hourly(reserve_raw, start_month, end_month),
        energy_hourly(energy_raw, start_month, end_month),
    )


def numeric_measures(table: DataFrame, keys: tuple[str, ...] = ("country", "isp_utc")) -> tuple[str, ...]:
    """The numeric columns of ``table`` other than its keys, in table order."""
    return tuple(
        f.name for f in table.schema.fields if f.name not in keys and isinstance(f.dataType, NumericType)
    )


def daily_means(hourly: DataFrame, measures: tuple[str, ...] | None = None) -> DataFrame:
    """Mean of each measure per country and UTC date: a mean of hourly means.

    NULL hours are ignored; zero-filled hours count as 0. Without
    ``measures``, every numeric column other than the keys is averaged.
    """
    if measures is None:
        measures = numeric_measures(hourly)
    return hourly.groupBy("country", F.col("isp_utc").cast("date").alias("day")).agg(
        *[F.avg(m).alias(m) for m in measures]
    )


def combined_report_daily(
    reserve_raw: DataFrame,
    energy_raw: DataFrame,
    start_month: str | None = None,
    end_month: str | None = None,
) -> DataFrame:
    return daily_means(
        combined_report_hourly(reserve_raw, energy_raw, start_month, end_month)
    )


def reserves_daily(
    reserve_raw: DataFrame, start_month: str | None = None, end_month: str | None = None
) -> DataFrame:
    """Daily means of the reserves hourly table alone."""
    return daily_means(reserves_hourly(reserve_raw, start_month, end_month), RESERVE_MEASURES)


def energy_daily(
    energy_raw: DataFrame, start_month: str | None = None, end_month: str | None = None
) -> DataFrame:
    """Daily means of the strict energy hourly table alone."""
    return daily_means(energy_hourly(energy_raw, start_month, end_month), ENERGY_MEASURES)
