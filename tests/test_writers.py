"""Written tables read back equal what was computed."""

from __future__ import annotations

import os

import pytest

from balmarket.plans import files, landing
from balmarket.plans.report_job import run_selected_report

from .helpers import collect


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_landing_tables_round_trip(spark, small, tmp_path):
    paths = landing.write_landing_tables(spark, small, str(tmp_path / "landed"))
    for name, job in (("reserves_landing", landing.reserves_landing), ("energy_landing", landing.energy_landing)):
        expected = job(spark, small)
        back = spark.read.parquet(paths[name]).select(*expected.columns)
        assert collect(back) == collect(expected)
        months = {r.file_month for r in spark.read.parquet(paths[name]).select("file_month").distinct().collect()}
        assert len(months) > 1
    # Writing again replaces the same months instead of adding rows.
    landing.write_landing_tables(spark, small, str(tmp_path / "landed"))
    assert spark.read.parquet(paths["reserves_landing"]).count() == landing.reserves_landing(spark, small).count()


def test_selected_report_run_writes_what_the_job_returns(spark, small, tmp_path):
    run = run_selected_report(spark, small, str(tmp_path / "out"), "2025-01", "2025-03", stamp="sel")
    expected = files.selected_files_report(spark, small, "2025-01", "2025-03")
    back = spark.read.parquet(os.path.join(run, "hourly")).select(*expected.columns)
    assert collect(back) == collect(expected)
    with pytest.raises(ValueError):
        files.selected_lines(spark, small, "2025-03", "2025-01")
    with pytest.raises(ValueError):
        files.selected_lines(spark, small, "2025-01", "2025-03", datasets=())


def test_only_energy_chosen_leaves_reserve_measures_null(spark, small):
    got = files.selected_files_report(spark, small, "2025-01", "2025-03", datasets=("energy",)).collect()
    assert got and all(r.rz_afrr_up is None and r.rz_fcr is None for r in got)
    assert all(r.re_afrr_up is not None for r in got)


def test_command_line_run_and_upsert(spark, small, tmp_path):
    from balmarket.__main__ import main
    from balmarket.plans.catalog import JOBS, MONTH_RANGE_JOBS

    assert MONTH_RANGE_JOBS <= set(JOBS)
    out = str(tmp_path / "fs")
    assert main(["run", "file_summary", "--tables", small, "--out", out]) == 0
    assert collect(spark.read.parquet(out)) == collect(JOBS["file_summary"](spark, small))
    loc = str(tmp_path / "stored")
    assert main(["upsert", "--tables", small, "--location", loc, "--month", "2025-03"]) == 0
    months = {r.report_month for r in spark.read.parquet(loc).select("report_month").distinct().collect()}
    assert months == {"2025-03"}
