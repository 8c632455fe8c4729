"""Monthly incremental refresh of a stored hourly report.

The stored table is Parquet partitioned by ``report_month`` (``yyyy-MM``).
Refreshing month M computes the combined hourly report for M alone and
replaces partition M with it through ``INSERT OVERWRITE ... PARTITION``:
Spark swaps that partition's files and leaves every other month alone, even
when the new result for M is empty. A rerun of M, or a restart after a
failed run, writes the same partition again, so the table never holds
duplicates. A backfill computes every month in one pass over the lines and
replaces all months that the lines hold, also those left without any row.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balmarket.functions.text import month_start, null_if_token, parse_timestamp
from balmarket.sources import fs
from balmarket.operators import energy as energy_ops
from balmarket.operators import report as report_ops
from balmarket.operators import reserves as reserve_ops
from balmarket.plans.sql_common import (
    ENERGY_LANDED,
    RESERVES_ELIGIBLE,
    RESERVES_LANDED,
    energy_hourly_sql,
    reserves_hourly_sql,
)
from balmarket.sources.tables import energy_rows, reserve_rows
from balmarket.streaming.sources import state_dir

PARTITION = "report_month"
_DDL_COLUMNS = ", ".join(
    ["country STRING", "isp_utc TIMESTAMP_NTZ"] + [f"{m} DOUBLE" for m in report_ops.REPORT_MEASURES]
)


def open_report_table(spark: SparkSession, location: str) -> str:
    """Registers the stored report at ``location`` in this session and returns its name.

    The table is external: its files (and partitions) outlive the session,
    and the next session registers the same location again.
    """
    name = "balmarket_report_" + hashlib.sha1(location.encode()).hexdigest()[:12]
    fs.mkdirs(spark, location)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_DDL_COLUMNS}, {PARTITION} STRING) "
        f"USING parquet PARTITIONED BY ({PARTITION}) LOCATION '{location}'"
    )
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return name


def upsert_month(
    spark: SparkSession, table: str, reserve_raw: DataFrame, energy_raw: DataFrame, month: str
) -> None:
    """Replaces month ``month`` (``yyyy-MM``) of the stored report with a fresh computation."""
    month_start(month)
    report = report_ops.combined_report_hourly(reserve_raw, energy_raw, month, month)
    view = f"_balmarket_month_{month.replace('-', '_')}"
    report.createOrReplaceTempView(view)
    spark.sql(
        f"INSERT OVERWRITE TABLE {table} PARTITION ({PARTITION} = '{month}') "
        f"SELECT {', '.join(report_ops.HOURLY_COLUMNS)} FROM {view}"
    )
    spark.catalog.dropTempView(view)


def report_by_month(reserve_raw: DataFrame, energy_raw: DataFrame) -> DataFrame:
    """The union over months M of the combined report for M alone, in one pass."""
    return report_ops.merge_hourly(
        reserve_ops.reserves_hourly_by_month(reserve_raw), energy_ops.energy_hourly(energy_raw)
    )


def backfill(spark: SparkSession, table: str, reserve_raw: DataFrame, energy_raw: DataFrame) -> None:
    """Recomputes every month present in the lines and replaces those partitions.

    A stored month whose lines no longer give any row, for example because its
    only file is now rejected, is emptied. Months without lines stay.
    """
    report = report_by_month(reserve_raw, energy_raw).withColumn(
        PARTITION, F.date_format("isp_utc", "yyyy-MM")
    )
    report = report.select(*report_ops.HOURLY_COLUMNS, PARTITION).persist()
    mode = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode)
    spark.conf.set(mode, "dynamic")
    try:
        report.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(mode, before)
    stored = {row.partition.split("=", 1)[1] for row in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    filled = {row[PARTITION] for row in report.select(PARTITION).distinct().collect()}
    report.unpersist()
    emptied = (stored - filled) & _months(reserve_raw, energy_raw) if stored - filled else ()
    for month in sorted(emptied):
        upsert_month(spark, table, reserve_raw.limit(0), energy_raw.limit(0), month)


def _months(*raw: DataFrame) -> set[str]:
    """Months (``yyyy-MM``) of the lines' valid times."""
    months = [lines.select(F.date_format(parse_timestamp(null_if_token("isp_utc")), "yyyy-MM").alias("month")) for lines in raw]
    return {row.month for part in months for row in part.distinct().collect()}


def stored_report(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).select(*report_ops.HOURLY_COLUMNS)


def report_month_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stored report after a refresh of every month of the lines, read back from storage.

    The table lives under the shared checkpoint folder; running this again
    replaces the same partitions and returns the same rows.
    """
    table = open_report_table(spark, state_dir(spark, "report_month_upsert", folder))
    backfill(spark, table, reserve_rows(spark, folder), energy_rows(spark, folder))
    return stored_report(spark, table)


# Reference SQL: the union over months of the combined report for each month
# alone; the FCR rule of the reserves side is scoped to (country, month).
REPORT_MONTH_UPSERT_SQL = (
    "WITH " + RESERVES_LANDED.strip() + "," + RESERVES_ELIGIBLE + ","
    + reserves_hourly_sql(cte=True, keys=("country", "month"), fallback_keys=("country", "month"))
    + "," + ENERGY_LANDED + "," + energy_hourly_sql(cte=True)
    + """
SELECT coalesce(r.country, e.country) AS country, coalesce(r.isp_utc, e.isp_utc) AS isp_utc,
  r.rz_afrr_up, r.rz_afrr_down, r.rz_mfrr_up, r.rz_mfrr_down, r.rz_fcr,
  e.re_afrr_up, e.re_mfrr_up, e.re_afrr_down, e.re_mfrr_down
FROM (SELECT * EXCLUDE (month) FROM reserves_hourly) r
FULL JOIN energy_hourly e ON r.country = e.country AND r.isp_utc = e.isp_utc"""
)
