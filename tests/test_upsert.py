"""The stored monthly report: refreshes replace whole months and nothing else."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from balmarket.operators import report as report_ops
from balmarket.plans import upsert
from balmarket.sources.tables import energy_rows, reserve_rows

from .helpers import collect


def _monthly_union(res, ene, months):
    out = None
    for m in months:
        part = report_ops.combined_report_hourly(res, ene, m, m)
        out = part if out is None else out.unionByName(part)
    return out


def test_backfill_equals_union_of_monthly_runs(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    res, ene = reserve_rows(spark, folder), energy_rows(spark, folder)
    months = [f"2024-{m:02d}" for m in (11, 12)] + [f"2025-{m:02d}" for m in range(1, 11)]
    expected = collect(_monthly_union(res, ene, months))

    table = upsert.open_report_table(spark, str(tmp_path / "stored"))
    upsert.backfill(spark, table, res, ene)
    assert collect(upsert.stored_report(spark, table)) == expected

    # Rerunning a month, twice, leaves the same rows.
    upsert.upsert_month(spark, table, res, ene, "2025-03")
    upsert.upsert_month(spark, table, res, ene, "2025-03")
    assert collect(upsert.stored_report(spark, table)) == expected

    # A month recomputed from no lines is emptied; other months stay.
    upsert.upsert_month(spark, table, res.limit(0), ene.limit(0), "2025-03")
    rest = [r for r in expected if r[1].strftime("%Y-%m") != "2025-03"]
    assert collect(upsert.stored_report(spark, table)) == rest

    # A new session over the same location sees the same table.
    again = upsert.open_report_table(spark, str(tmp_path / "stored"))
    assert collect(upsert.stored_report(spark, again)) == rest


def test_month_rule_is_scoped_to_the_month(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(data_dir, "sf0.001")
    res, ene = reserve_rows(spark, folder), energy_rows(spark, folder)
    months = [f"2024-{m:02d}" for m in (11, 12)] + [f"2025-{m:02d}" for m in range(1, 11)]
    assert collect(upsert.report_by_month(res, ene)) == collect(_monthly_union(res, ene, months))


def test_backfill_empties_a_month_whose_lines_give_no_rows(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    res, ene = reserve_rows(spark, folder), energy_rows(spark, folder)
    table = upsert.open_report_table(spark, str(tmp_path / "stored"))
    upsert.backfill(spark, table, res, ene)
    before = collect(upsert.stored_report(spark, table))

    # March's lines are still there, but none is eligible any more; only March and April are recomputed.
    def later(lines):
        march = F.col("isp_utc").startswith("2025-03")
        some = lines.where(march | F.col("isp_utc").startswith("2025-04"))
        return some.withColumn("reserve_type", F.when(~march, F.col("reserve_type")))

    upsert.backfill(spark, table, later(res), later(ene))
    after = collect(upsert.stored_report(spark, table))
    months = {r[1].strftime("%Y-%m") for r in before}
    assert {r[1].strftime("%Y-%m") for r in after} == months - {"2025-03"}
