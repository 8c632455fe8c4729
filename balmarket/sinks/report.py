"""Writers for the report tables and the typed landing tables."""

from __future__ import annotations

import datetime
import posixpath

from pyspark.sql import DataFrame


# Display labels of the report columns, as the spreadsheet report heads them
# (RZ: contracted reserves, RE: activated energy; "Den" is the day column).
DISPLAY_LABELS = {
    "isp_utc": "ISP(UTC)",
    "day": "Den",
    "rz_afrr_up": "aFRR+ RZ [(EUR/MW)/h]",
    "rz_afrr_down": "aFRR- RZ [(EUR/MW)/h]",
    "rz_mfrr_up": "mFRR+ RZ [(EUR/MW)/h]",
    "rz_mfrr_down": "mFRR- RZ [(EUR/MW)/h]",
    "rz_fcr": "FCR [EUR/MW]",
    "re_afrr_up": "RE aFRR+ [EUR/MWh]",
    "re_mfrr_up": "RE mFRR+ [EUR/MWh]",
    "re_afrr_down": "RE aFRR- [EUR/MWh]",
    "re_mfrr_down": "RE mFRR- [EUR/MWh]",
}


def with_display_labels(table: DataFrame) -> DataFrame:
    """Renames report columns to their display labels; other columns keep their names."""
    return table.withColumnsRenamed({c: DISPLAY_LABELS[c] for c in table.columns if c in DISPLAY_LABELS})


def run_stamp(now: datetime.datetime | None = None) -> str:
    """``yyyy-MM-dd_HH-mm-ss`` of the run, in UTC."""
    now = now or datetime.datetime.now(datetime.timezone.utc)
    return now.strftime("%Y-%m-%d_%H-%M-%S")


def _write_by_country(df: DataFrame, path: str, order_col: str, fmt: str) -> None:
    # One task per country: the tables are hourly (at most 24 rows per country
    # and day), and each country's folder then holds its rows in time order.
    (
        df.repartition("country")
        .sortWithinPartitions("country", order_col)
        .write.mode("errorifexists")
        .partitionBy("country")
        .format(fmt)
        .option("header", True)
        .save(path)
    )


def write_report(
    hourly: DataFrame,
    daily: DataFrame,
    out_root: str,
    stamp: str | None = None,
    rejected: DataFrame | None = None,
    fmt: str = "parquet",
    display_labels: bool = False,
) -> str | None:
    """Writes ``hourly``, ``daily`` (and ``rejected`` files) under ``<out_root>/combined_report_<stamp>``.

    Tables are partitioned by country and ordered by time inside each
    country. Nothing is written, and ``None`` returned, when the hourly table
    is empty. ``hourly`` should be persisted by the caller, since it is read
    for the emptiness check, its own write and the daily table. With
    ``display_labels`` the measure columns carry the workbook's labels.
    """
    if hourly.isEmpty():
        return None
    run = posixpath.join(out_root, f"combined_report_{stamp or run_stamp()}")
    hourly_order, daily_order = "isp_utc", "day"
    if display_labels:
        hourly, daily = with_display_labels(hourly), with_display_labels(daily)
        hourly_order, daily_order = DISPLAY_LABELS["isp_utc"], DISPLAY_LABELS["day"]
    _write_by_country(hourly, posixpath.join(run, "hourly"), hourly_order, fmt)
    _write_by_country(daily, posixpath.join(run, "daily"), daily_order, fmt)
    if rejected is not None:
        rejected.write.mode("errorifexists").format(fmt).option("header", True).save(
            posixpath.join(run, "rejected_files")
        )
    return run


def write_landing(landed: DataFrame, path: str, mode: str = "append") -> None:
    """Writes a typed landing table partitioned by ``file_month`` and ``file_name``.

    With ``mode='overwrite'`` only the files present in ``landed`` are
    replaced (dynamic partition overwrite), so loading one file again leaves
    the other files of its month alone.
    """
    writer = landed.write.mode(mode).partitionBy("file_month", "file_name")
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
