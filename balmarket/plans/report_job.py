"""The end-to-end report run: choose a period, compute, report rejects, write.

``run_report`` works on raw line tables (Parquet landed lines);
``run_report_from_exports`` reads the tab-separated export files of a
folder directly, as the desktop workflow did, and lands their lines first.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balmarket import rules
from balmarket.functions.text import month_bounds
from balmarket.operators import exports as export_ops
from balmarket.operators import partials
from balmarket.operators import quarantine as quarantine_ops
from balmarket.operators import report as report_ops
from balmarket.operators.energy import energy_partials, hourly_from_energy_partials
from balmarket.operators.reserves import reserve_partials, reserves_hourly_from_partials
from balmarket.plans.files import selected_lines
from balmarket.plans.sql_common import (
    ENERGY_LANDED,
    RESERVES_ELIGIBLE,
    RESERVES_LANDED,
    energy_country_case,
)
from balmarket.sinks.report import write_report
from balmarket.sources import tsv
from balmarket.sources.tables import energy_rows, reserve_rows


def rejected_files(reserve_raw: DataFrame, energy_raw: DataFrame) -> DataFrame:
    """``(dataset, file_name, eligible_rows, bad_time_rows)`` the report leaves out."""
    res = quarantine_ops.reserve_file_quarantine(reserve_raw)
    ene = quarantine_ops.energy_file_quarantine(energy_raw, (rules.STRICT,)).drop("profile")
    return res.withColumn("dataset", F.lit("reserves")).unionByName(ene.withColumn("dataset", F.lit("energy"))).select(
        "dataset", "file_name", "eligible_rows", "bad_time_rows"
    )


def run_report(
    spark: SparkSession,
    reserve_raw: DataFrame,
    energy_raw: DataFrame,
    out_root: str,
    start_month: str | None = None,
    end_month: str | None = None,
    stamp: str | None = None,
    fmt: str = "parquet",
    display_labels: bool = False,
    unusable_files: DataFrame | None = None,
) -> str | None:
    """Computes the combined hourly and daily report and writes it; returns its location.

    A reversed month range is an error. When no country has any row, nothing
    is written and ``None`` is returned. Each dataset's lines are read once:
    their sums per file and hour are kept, and both tables and the list of
    files that the report leaves out come from them. ``unusable_files``
    (``dataset, file_name, problem``) adds files that could not be read.
    """
    report_ops.check_period(start_month, end_month)
    bounds = month_bounds(start_month, end_month)
    reserves = reserve_partials(reserve_raw, None).persist(StorageLevel.MEMORY_AND_DISK)
    energy = energy_partials(energy_raw, None).persist(StorageLevel.MEMORY_AND_DISK)
    hourly = report_ops.merge_hourly(
        reserves_hourly_from_partials(partials.within(reserves, bounds)),
        hourly_from_energy_partials(partials.within(energy, bounds), ("country",)),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejected = (
            partials.rejected_files(reserves).withColumn("dataset", F.lit("reserves"))
            .unionByName(partials.rejected_files(energy).withColumn("dataset", F.lit("energy")))
            .select(
                "dataset", "file_name", "eligible_rows", "bad_time_rows",
                F.lit("unparsable time on an eligible line").alias("problem"),
            )
        )
        if unusable_files is not None:
            rejected = rejected.unionByName(unusable_files, allowMissingColumns=True)
        return write_report(
            hourly,
            report_ops.daily_means(hourly),
            out_root,
            stamp,
            rejected=rejected,
            fmt=fmt,
            display_labels=display_labels,
        )
    finally:
        for table in (hourly, reserves, energy):
            table.unpersist()


def run_report_from_exports(
    spark: SparkSession,
    export_folder: str,
    out_root: str,
    start_month: str | None = None,
    end_month: str | None = None,
    datasets: tuple[str, ...] = ("reserves", "energy"),
    stamp: str | None = None,
    fmt: str = "parquet",
    display_labels: bool = False,
) -> str | None:
    """As :func:`run_report`, reading the export files of ``export_folder``.

    A dataset left out of ``datasets`` contributes no lines, so its measures
    are NULL in the report. Files of either dataset that cannot be read are
    listed with those that the report rejects.
    """
    lines, layouts = tsv.export_files(spark, export_folder)
    layouts = layouts.where(F.col("dataset").isin(*datasets))
    files = export_ops.usable(layouts)
    return run_report(
        spark,
        export_ops.bind_reserves(lines, files),
        export_ops.bind_energy(lines, files),
        out_root,
        start_month,
        end_month,
        stamp,
        fmt,
        display_labels,
        unusable_files=export_ops.unusable_files(layouts),
    )


def run_selected_report(
    spark: SparkSession,
    folder: str,
    out_root: str,
    start_month: str,
    end_month: str,
    datasets: tuple[str, ...] = ("reserves", "energy"),
    stamp: str | None = None,
) -> str | None:
    """Writes the combined report built only from the listed files selected for the months."""
    reserve_raw, energy_raw = selected_lines(spark, folder, start_month, end_month, datasets)
    return run_report(spark, reserve_raw, energy_raw, out_root, start_month, end_month, stamp)


def report_rejected_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files a combined report over the line tables of ``folder`` leaves out."""
    return rejected_files(reserve_rows(spark, folder), energy_rows(spark, folder))


REPORT_REJECTED_FILES_SQL = (
    "WITH " + ENERGY_LANDED.strip() + "," + RESERVES_LANDED + "," + RESERVES_ELIGIBLE
    + f"""
SELECT 'reserves' AS dataset, file_name, count(*) AS eligible_rows, count(*) FILTER (WHERE isp_bad) AS bad_time_rows
FROM reserves_eligible GROUP BY file_name HAVING count(*) FILTER (WHERE isp_bad) > 0
UNION ALL
SELECT 'energy', file_name, count(*), count(*) FILTER (WHERE isp_bad)
FROM energy_landed WHERE ({energy_country_case(rules.STRICT)}) IS NOT NULL
GROUP BY file_name HAVING count(*) FILTER (WHERE isp_bad) > 0"""
)
