"""Streaming jobs equal their batch counterparts whatever the arrival order,
split and restarts. All lines are made up for the test."""

from __future__ import annotations

import os

from balmarket import rules
from balmarket.operators import energy as energy_ops
from balmarket.operators import landing as landing_ops
from balmarket.operators import report as report_ops
from balmarket.operators import reserves as reserve_ops
from balmarket.plans import streams
from balmarket.streaming import hourly as hourly_stream
from balmarket.streaming import landing as landing_stream
from balmarket.streaming.sources import table_stream

from .helpers import collect, energy_raw, reserve_raw
from .test_golden import ENERGY, RES_FILE, RESERVES, _res

A = rules.AFRR

# A late line for an hour already seen, and a line in a second file whose bad
# time arrives last and must withdraw that file's earlier contributions.
SECOND_FILE = RES_FILE.replace(".csv", " (1).csv")
EXTRA = [
    _res("2025-10-01 00:45:00", "PT60M", "CZ", A, "Daily", "Standard", "Up", "40"),
    dict(_res("2025-10-01 05:00:00", "PT60M", "CZ", A, "Daily", "Standard", "Up", "70"), file_name=SECOND_FILE),
    dict(_res("2025-10-01 06:00:00", "PT60M", "AT", A, "Daily", "Standard", "Down", "8"), file_name=SECOND_FILE),
]
BAD_TIME = dict(_res("2025-02-30 00:00:00", "PT60M", "CZ", A, "Daily", "Standard", "Up", "1"), file_name=SECOND_FILE)
ALL_RESERVES = RESERVES + EXTRA + [BAD_TIME]


def _append(df, path):
    df.coalesce(1).write.mode("append").parquet(path)


def test_reserves_stream_survives_restarts_and_withdraws_rejected_file(spark, tmp_path):
    src = str(tmp_path / "src")
    state = str(tmp_path / "state")
    table = os.path.join(src, "reserve_rows.parquet")
    full = reserve_raw(spark, ALL_RESERVES)
    ids = [r["row_id"] for r in full.select("row_id").collect()]
    # Arrival in reverse order, in three parts, with a restart after each.
    parts = [ids[::-1][i::3] for i in range(3)]
    last = None
    for part in parts:
        _append(full.filter(full.row_id.isin(part)), table)
        hourly_stream.start_reserves_stream(table_stream(spark, src, "reserve_rows"), state).awaitTermination()
        last = collect(hourly_stream.current_reserves_hourly(spark, state, full))
    expected = collect(reserve_ops.reserves_hourly(full))
    assert last == expected
    # The second file is withdrawn: no 05:00 or AT 06:00 hour survives.
    assert all(r[1].hour not in (5, 6) for r in last)
    # Running again with nothing new changes nothing.
    hourly_stream.start_reserves_stream(table_stream(spark, src, "reserve_rows"), state).awaitTermination()
    assert collect(hourly_stream.current_reserves_hourly(spark, state, full)) == expected


def test_combined_stream_equals_batch_report(spark, tmp_path):
    src = str(tmp_path / "src")
    r_state, e_state = str(tmp_path / "r"), str(tmp_path / "e")
    res = reserve_raw(spark, ALL_RESERVES)
    ene = energy_raw(spark, ENERGY)
    _append(res, os.path.join(src, "reserve_rows.parquet"))
    _append(ene.filter("row_id % 2 = 0"), os.path.join(src, "energy_rows.parquet"))
    hourly_stream.start_reserves_stream(table_stream(spark, src, "reserve_rows"), r_state).awaitTermination()
    hourly_stream.start_energy_stream(table_stream(spark, src, "energy_rows"), e_state).awaitTermination()
    _append(ene.filter("row_id % 2 = 1"), os.path.join(src, "energy_rows.parquet"))
    hourly_stream.start_energy_stream(table_stream(spark, src, "energy_rows"), e_state).awaitTermination()
    hourly, daily = hourly_stream.current_combined_report(spark, r_state, e_state, res, ene)
    assert collect(hourly) == collect(report_ops.combined_report_hourly(res, ene))
    assert collect(daily) == collect(report_ops.combined_report_daily(res, ene))
    assert collect(hourly_stream.current_energy_hourly(spark, e_state, ene)) == collect(
        energy_ops.energy_hourly(ene)
    )


def test_incremental_landing_lands_each_line_once(spark, tmp_path):
    src = str(tmp_path / "src")
    state = str(tmp_path / "state")
    table = os.path.join(src, "reserve_rows.parquet")
    full = reserve_raw(spark, ALL_RESERVES)
    for part in ("row_id % 2 = 0", "row_id % 2 = 1"):
        _append(full.filter(part), table)
        landing_stream.start_reserves_landing(table_stream(spark, src, "reserve_rows"), state).awaitTermination()
    landing_stream.start_reserves_landing(table_stream(spark, src, "reserve_rows"), state).awaitTermination()
    landed = spark.read.parquet(landing_stream.landed_table_path(state))
    expected = landing_ops.reserves_landing(full)
    cols = [c for c in expected.columns]
    assert collect(landed.select(*cols)) == collect(expected)
    assert landed.count() == landed.select("row_id").distinct().count()


def test_job_resumes_from_a_given_state_folder(spark, tmp_path):
    src, root = str(tmp_path / "src"), str(tmp_path / "root")
    table = os.path.join(src, "energy_rows.parquet")
    full = energy_raw(spark, ENERGY)
    for part in ("row_id % 2 = 0", "row_id % 2 = 1"):
        _append(full.filter(part), table)
        hourly = streams.streaming_energy_hourly(spark, src, root)
        landed = streams.incremental_energy_landing(spark, src, root)
    assert collect(hourly) == collect(energy_ops.energy_hourly(full))
    assert collect(landed) == collect(landing_ops.energy_landing(full).select(*landed.columns))
    assert os.listdir(root) == ["balmarket"]


def test_landing_tasks_stay_small_however_many_files_wait(spark, tmp_path, monkeypatch):
    # Made-up lines, one per file: several files would fit into a task if it were not bounded.
    monkeypatch.setattr(landing_stream, "TASK_BYTES", 4 << 20)
    n = 4 * spark.sparkContext.defaultParallelism
    full = energy_raw(spark, [{k: v for k, v in ENERGY[0].items() if k != "row_id"}] * n)
    src = str(tmp_path / "src")
    full.repartitionByRange(n, "row_id").write.parquet(os.path.join(src, "energy_rows.parquet"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    landed = streams.incremental_energy_landing(spark, src, str(tmp_path / "root"))
    assert landed.count() == n
    assert len(landed.inputFiles()) == n
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before
