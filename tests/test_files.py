"""Export-file cases: header generations, positional binding, rejection,
file naming, empty inputs and month selection. Every file is made up for the
test and written to a fresh temporary folder."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from balmarket import rules
from balmarket.__main__ import main
from balmarket.operators import report as report_ops
from balmarket.operators.exports import header_problems
from balmarket.operators.landing import reserves_landing
from balmarket.plans.files import month_key_table, month_keys, select_entries
from balmarket.plans.report_job import rejected_files, run_report, run_report_from_exports
from balmarket.sources import tsv

from .helpers import collect

A, F_ = rules.AFRR, rules.FCR
RES = "AmountAndPricesPaidOfBalancingReservesUnderContract_17.1.B_C_r3"
ENE = "PricesOfActivatedBalancingEnergy_17.1.F_r3"

NEW_HEADER = [
    "ISP(UTC)", "ResolutionCode", "AreaMapCode", "AreaDisplayName", "ReserveType", "TimeHorizon",
    "TypeOfProduct", "Direction", "Price(MW/ISP)", "UpdateTime(UTC)", "InstanceCode",
]
# The old generation, in another column order.
OLD_HEADER = [
    "Price(MW/ISP)", "Direction", "MapCode", "ISP(UTC)", "ReserveType", "TypeOfProduct",
    "TimeHorizon", "ResolutionCode", "AreaName", "UpdateTime",
]


def _write(folder, name, header, rows):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        if header is not None:
            f.write("\t".join(header) + "\n")
        for r in rows:
            f.write("\t".join(r) + "\n")
    return path


def _reserve_line(header, **values):
    names = {
        "ISP(UTC)": "isp", "ResolutionCode": "res", "AreaMapCode": "area", "MapCode": "area",
        "AreaDisplayName": "label", "AreaName": "label", "ReserveType": "rtype", "TimeHorizon": "horizon",
        "TypeOfProduct": "product", "Direction": "direction", "Price(MW/ISP)": "price",
        "UpdateTime(UTC)": "updated", "UpdateTime": "updated", "InstanceCode": "instance",
    }
    defaults = {"res": "PT60M", "label": "x", "horizon": "Daily", "product": "Standard",
                "updated": "2025-10-02 00:00:00", "instance": "A01"}
    merged = {**defaults, **values}
    return [merged.get(names[h], "") for h in header]


def _energy_line(isp, code, rtype, product, ns_up="", gen_down=""):
    # Positions: isp, resolution, area code, label, area type, map code, type, product,
    # load up/down, generation up/down, not specified up/down, price type, currency, update time.
    return [isp, "PT15M", "10Y", "label", "BZN", code, rtype, product, "", "", "", gen_down, ns_up, "",
            "Marginal", "EUR", "2025-10-02 00:00:00"]


@pytest.fixture()
def folder(tmp_path):
    return str(tmp_path / "exports")


def _reserve_files(folder):
    os.makedirs(folder, exist_ok=True)
    _write(folder, f"2025_10_{RES}.csv", NEW_HEADER, [
        _reserve_line(NEW_HEADER, isp="2025-10-01 00:00:00", area="CZ", rtype=A, direction="Up", price="2"),
        _reserve_line(NEW_HEADER, isp="2025-10-01 00:00:00", area="PL", rtype=A, horizon="Hourly",
                      product="N/A", direction="Down", price="7"),
        # A bad time on an ineligible line is harmless.
        _reserve_line(NEW_HEADER, isp="#VALUE!", area="FR", rtype=A, direction="Up", price="1"),
    ])
    _write(folder, f"2025_09_{RES}.csv", OLD_HEADER, [
        _reserve_line(OLD_HEADER, isp="2025-10-01 00:00:00", area="CZ-CEPS", rtype=A, direction="Up", price="4"),
    ])
    # A revised copy: both copies are averaged in.
    _write(folder, f"2025_10_{RES} (1).csv", NEW_HEADER, [
        _reserve_line(NEW_HEADER, isp="2025-10-01 00:00:00", area="CZ", rtype=A, direction="Up", price="6"),
    ])
    # Rejected whole: an eligible line with an impossible date.
    _write(folder, f"2025_08_{RES}.csv", NEW_HEADER, [
        _reserve_line(NEW_HEADER, isp="2025-10-01 00:00:00", area="CZ", rtype=A, direction="Up", price="900"),
        _reserve_line(NEW_HEADER, isp="2025-02-30 00:00:00", area="CZ", rtype=A, direction="Up", price="900"),
    ])
    # Ignored names.
    for name in (f"2025_10_{RES}.CSV", f"2025_10_{RES}.csv.txt", "2025_10_OtherDataset.csv"):
        _write(folder, name, NEW_HEADER, [
            _reserve_line(NEW_HEADER, isp="2025-10-01 00:00:00", area="CZ", rtype=A, direction="Up", price="900"),
        ])
    # Unusable: no TimeHorizon column, and a zero-byte file.
    no_horizon = [h for h in NEW_HEADER if h != "TimeHorizon"]
    _write(folder, f"2025_07_{RES}.csv", no_horizon, [
        _reserve_line(no_horizon, isp="2025-10-01 00:00:00", area="CZ", rtype=A, direction="Up", price="900"),
    ])
    _write(folder, f"2025_06_{RES}.csv", None, [])


def _energy_files(folder):
    os.makedirs(folder, exist_ok=True)
    _write(folder, f"2025_10_{ENE}.csv", ["whatever", "the", "header", "says"], [
        _energy_line("2025-10-01 00:00:00", "CZ", A, "Standard", ns_up="10"),
        _energy_line("2025-10-01 00:00:00", "PL", rules.MFRR, "Not Specified", gen_down="9"),
    ])


def test_reserve_files_bind_by_header_name(spark, folder):
    _reserve_files(folder)
    raw = tsv.read_reserve_files(spark, folder)
    names = {r.file_name for r in raw.select("file_name").distinct().collect()}
    assert f"2025_10_{RES}.CSV" not in names and f"2025_10_{RES}.csv.txt" not in names
    assert f"2025_10_{RES} (1).csv" in names
    old = raw.filter(F.col("file_name") == f"2025_09_{RES}.csv").collect()
    assert len(old) == 1 and old[0].map_code == "CZ-CEPS" and old[0].price_mw_isp == "4"
    assert old[0].isp_utc == "2025-10-01 00:00:00" and old[0].area_map_code is None


def test_report_from_export_files(spark, folder, tmp_path):
    _reserve_files(folder)
    _energy_files(folder)
    res = tsv.read_reserve_files(spark, folder)
    ene = tsv.read_energy_files(spark, folder)
    got = collect(report_ops.combined_report_hourly(res, ene, "2025-10", "2025-10"))
    h0 = datetime.datetime(2025, 10, 1)
    # CZ: 2, 4 (old header, alias) and 6 (copy); the rejected file's 900 is out.
    assert ("CZ", h0, 4.0, None, None, None, None, 10.0, 0.0, 0.0, 0.0) in got
    # PL: 'N/A' product counts as missing.
    assert ("PL", h0, None, 7.0, None, None, None, 0.0, 0.0, 0.0, 9.0) in got
    rejected = {(r.dataset, r.file_name) for r in rejected_files(res, ene).collect()}
    assert rejected == {("reserves", f"2025_08_{RES}.csv")}
    lines, layouts = tsv.export_files(spark, folder)
    problems = {r.file_name: r.missing_columns for r in header_problems(layouts).collect()}
    assert set(problems) == {f"2025_07_{RES}.csv", f"2025_06_{RES}.csv"}
    assert problems[f"2025_07_{RES}.csv"] == ["TimeHorizon"]

    out = str(tmp_path / "out")
    run = run_report_from_exports(spark, folder, out, "2025-10", "2025-10", stamp="t1")
    assert run is not None and run.endswith("combined_report_t1")
    listed = {r.file_name: r.problem for r in spark.read.parquet(os.path.join(run, "rejected_files")).collect()}
    assert set(listed) == {f"2025_08_{RES}.csv", f"2025_07_{RES}.csv", f"2025_06_{RES}.csv"}
    assert listed[f"2025_08_{RES}.csv"] == "unparsable time on an eligible line"
    assert listed[f"2025_06_{RES}.csv"] == "empty" and listed[f"2025_07_{RES}.csv"] == "missing_column"
    hourly = spark.read.parquet(os.path.join(run, "hourly"))
    daily = spark.read.parquet(os.path.join(run, "daily"))
    assert hourly.count() == len(got)
    assert {r.country for r in daily.select("country").distinct().collect()} == {"CZ", "PL"}


def test_energy_only_and_empty_folders(spark, folder, tmp_path):
    _energy_files(folder)
    out = str(tmp_path / "out")
    res = spark.createDataFrame([], tsv.read_energy_files(spark, folder).schema).limit(0)
    # Energy files only: reserve measures are NULL.
    run = run_report_from_exports(spark, folder, out, "2025-10", "2025-10", datasets=("energy",), stamp="e")
    rows = spark.read.parquet(os.path.join(run, "hourly")).collect()
    assert rows and all(r.rz_afrr_up is None and r.rz_fcr is None for r in rows)
    # Nothing selected: nothing written.
    assert run_report_from_exports(spark, folder, out, "2024-01", "2024-01", stamp="none") is None
    assert not os.path.exists(os.path.join(out, "combined_report_none"))
    assert res.count() == 0


def test_reversed_period_is_rejected(spark, folder, tmp_path):
    _energy_files(folder)
    raw = tsv.read_energy_files(spark, folder)
    with pytest.raises(ValueError):
        run_report(spark, raw.limit(0), raw, str(tmp_path / "out"), "2025-02", "2024-11")


def test_month_keys(spark):
    df = spark.range(1).select(
        month_keys("2024-11", "2025-02").alias("k"), month_keys("2025-02", "2024-11").alias("r")
    )
    row = df.first()
    assert row.k == ["2024_11", "2024_12", "2025_01", "2025_02"]
    assert row.r == []
    assert spark.range(1).select(month_keys("2025-13", "2026-01").alias("k")).first().k == []
    keys = [r.month_key for r in month_key_table(spark, "2025-11", "2026-01").collect()]
    assert keys == ["2025_11", "2025_12", "2026_01"]


def test_manifest_selection_skips_empty_names_and_ids(spark):
    # Made-up listing entries.
    listing = spark.createDataFrame(
        [
            (1, "f", f"2025_01_{ENE}.csv", "id1"),
            (2, "f", "", "id2"),
            (3, "f", f"2025_01_{ENE} (1).csv", None),
            (4, "f", f"2025_01_{ENE}.csv.txt", "id4"),
            (5, "f", f"2024_12_{ENE}.csv", "id5"),
            (6, "f", None, "id6"),
            (7, "f", f"2025_02_{ENE}.csv", ""),
        ],
        "entry_id bigint, folder string, name string, file_id string",
    )
    got = sorted(r.entry_id for r in select_entries(listing, rules.ENERGY_KEYWORD, "2025-01", "2025-03").collect())
    assert got == [1, 4]
    assert select_entries(listing, rules.ENERGY_KEYWORD, "2025-03", "2025-01").count() == 0


def test_labelled_csv_report_round_trip(spark, folder, tmp_path):
    _reserve_files(folder)
    _energy_files(folder)
    out = str(tmp_path / "out")
    run = run_report_from_exports(
        spark, folder, out, "2025-10", "2025-10", stamp="csv", fmt="csv", display_labels=True
    )
    back = spark.read.option("header", True).option("inferSchema", True).csv(os.path.join(run, "hourly"))
    assert "aFRR+ RZ [(EUR/MW)/h]" in back.columns and "RE mFRR- [EUR/MWh]" in back.columns
    res = tsv.read_reserve_files(spark, folder)
    ene = tsv.read_energy_files(spark, folder)
    expected = report_ops.combined_report_hourly(res, ene, "2025-10", "2025-10")
    cz = back.filter(F.col("country") == "CZ").collect()
    exp_cz = expected.filter(F.col("country") == "CZ").collect()
    assert len(cz) == len(exp_cz) == 1
    assert cz[0]["aFRR+ RZ [(EUR/MW)/h]"] == exp_cz[0].rz_afrr_up
    assert cz[0]["RE aFRR+ [EUR/MWh]"] == exp_cz[0].re_afrr_up


def test_quoted_fields_with_tabs_and_doubled_quotes(spark, folder):
    os.makedirs(folder, exist_ok=True)
    # A made-up line whose label holds a tab and a doubled quote inside quotes.
    line = _reserve_line(NEW_HEADER, isp="2025-10-01 00:00:00", area="CZ", rtype=A, direction="Up", price="3")
    line[NEW_HEADER.index("AreaDisplayName")] = '"CZ ""CEPS""\tarea"'
    _write(folder, f"2025_10_{RES}.csv", NEW_HEADER, [line])
    row = tsv.read_reserve_files(spark, folder).collect()[0]
    assert row.area_display_name == 'CZ "CEPS"\tarea'
    assert row.price_mw_isp == "3" and row.area_map_code == "CZ"


def test_typed_landing_from_export_files(spark, folder, tmp_path):
    _reserve_files(folder)
    _energy_files(folder)
    out = str(tmp_path / "landing")
    for _ in range(2):  # landing again replaces the same months
        assert main(["land", "--typed", "--exports", folder, "--out", out]) == 0
    back = spark.read.parquet(os.path.join(out, "reserves_landing"))
    expected = reserves_landing(tsv.read_reserve_files(spark, folder))
    cols = [c for c in expected.columns if c != "row_id"]
    assert collect(back.select(*cols)) == collect(expected.select(*cols))
    assert spark.read.parquet(os.path.join(out, "energy_landing")).count() == 2


def test_columns_far_to_the_right_are_read(spark, folder):
    os.makedirs(folder)
    header = [f"Extra{i}" for i in range(50)] + NEW_HEADER
    line = _reserve_line(NEW_HEADER, isp="2025-10-01 00:00:00", area="CZ", rtype=A, direction="Up", price="2")
    _write(folder, f"2025_10_{RES}.csv", header, [["x"] * 50 + line])
    row = tsv.read_reserve_files(spark, folder).first()
    assert (row.isp_utc, row.direction, row.price_mw_isp) == ("2025-10-01 00:00:00", "Up", "2")
