"""Jobs on file copies, statistics, areas and raw lines against reference SQL and small cases made up for the tests."""

from __future__ import annotations

import os

import pytest

from balmarket import rules
from balmarket.operators import copies, markets
from balmarket.plans import markets as jobs

from .helpers import collect, duckdb_rows, energy_raw, reserve_raw

JOBS = {
    "file_revision_summary": jobs.FILE_REVISION_SUMMARY_SQL,
    "latest_copy_report": jobs.LATEST_COPY_REPORT_SQL,
    "monthly_price_statistics": jobs.MONTHLY_PRICE_STATISTICS_SQL,
    "unreported_areas": jobs.UNREPORTED_AREAS_SQL,
    "energy_line_preview": jobs.ENERGY_LINE_PREVIEW_SQL,
}
FILE = f"2025_01_{rules.RESERVES_KEYWORD}"
LINE = {
    "isp_utc": "2025-01-01 00:00:00", "area_map_code": "CZ", "reserve_type": rules.AFRR, "time_horizon": "Daily",
    "type_of_product": "Standard", "direction": "Up",
}


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql(spark, data_dir, name):
    folder = os.path.join(data_dir, "odd")
    found = getattr(jobs, name)(spark, folder)
    expected, columns = duckdb_rows(folder, JOBS[name])
    assert found.columns == columns and collect(found) == expected


def lines(name, *prices, **more):
    return [{**LINE, "file_name": name, "price_mw_isp": price, **more} for price in prices]


def test_revisions_pair_each_line_once(spark):
    raw = reserve_raw(spark, [
        *lines(f"{FILE}.csv", "1", "1", "2", None),
        *lines(f"{FILE} (1).csv", "1", "3", None, "N/A", "4"),
        *lines(f"{FILE} (2).csv", "1.0"),
        *lines(f"{FILE} (x).csv", "1"),
        *lines(f"2024_12_{rules.RESERVES_KEYWORD} (1).csv", "1"),
    ])
    found = copies.file_revision_summary(raw, energy_raw(spark, []))
    assert {r.file_name[:7] + r.file_name[-8:]: tuple(r)[3:] for r in found.collect()} == {
        # original, copy, added, dropped, repriced, unchanged
        "2025_01 (1).csv": (4, 5, 1, 0, 2, 2),
        "2025_01 (2).csv": (4, 1, 0, 3, 0, 1),
        "2024_12 (1).csv": (0, 1, 1, 0, 0, 0),
    }


def test_newest_copy(spark):
    def newest(*files):
        found = copies.newest_reserve_lines(reserve_raw(spark, [line for file in files for line in file]))
        return sorted((r.file_name[len(FILE):], r.price_mw_isp) for r in found.collect())

    old, new = {"update_time": "2025-01-02 00:00:00"}, {"update_time_utc": "2025-01-03 00:00:00"}
    original, copy = lines(f"{FILE}.csv", "1", "1", **new), lines(f"{FILE} (1).csv", "2", **old)
    assert newest(original, copy) == [(".csv", "1")]
    # The same time: the greater copy number, as a number.
    assert newest(lines(f"{FILE} (9).csv", "1", **old), lines(f"{FILE} (10).csv", "2", **old)) == [(" (10).csv", "2")]
    # A rejected file never counts, whatever its time; one without a time is the oldest.
    bad = lines(f"{FILE} (2).csv", "3", **new) + lines(f"{FILE} (2).csv", "3", isp_utc="2025-02-30 00:00:00")
    assert newest(copy, bad, lines(f"{FILE} (3).csv", "4")) == [(" (1).csv", "2")]


def test_lost_lines_of_unlisted_codes(spark):
    catalog = spark.createDataFrame(
        [("cz ", "CZ"), ("CZ", "CZ"), ("PL_x", None), ("FR", "FR")], "map_code string, country string"
    )
    rows = [
        {**LINE, "file_name": f"{FILE}.csv", "area_map_code": code, "time_horizon": horizon, "type_of_product": product}
        for code, horizon, product in [
            ("CZ", "Daily", "Standard"), ("cz", "Daily", "Standard"), ("cz", "Hourly", None), (" CZ ", "Daily", None),
            ("pl_X", "Hourly", "N/A"), ("fr", "Daily", "Standard"), (None, "Daily", "Standard"),
        ]
    ]
    found = markets.unreported_areas(reserve_raw(spark, rows), energy_raw(spark, []), catalog)
    assert sorted(tuple(r)[1:] for r in found.collect()) == [
        (" CZ ", "CZ", 1, 0), ("cz", "CZ", 2, 1), ("pl_X", "PL", 1, 1),
    ]


def test_quantiles_are_interpolated(spark):
    hours = [("CZ", f"2025-01-01 0{i}:00:00", float(i)) for i in range(4)] + [("CZ", "2025-01-02 00:00:00", None)]
    table = spark.createDataFrame(hours, "country string, isp_utc string, rz_fcr double")
    for name in markets.REPORT_MEASURES:
        if name != "rz_fcr":
            table = table.selectExpr("*", f"CAST(NULL AS DOUBLE) AS {name}")
    (row,) = markets.monthly_price_statistics(table.withColumn("isp_utc", table.isp_utc.cast("timestamp_ntz"))).collect()
    assert (row.measure, row.hours, row["mean"], row.median) == ("rz_fcr", 4, 1.5, 1.5) and row.p95 == pytest.approx(2.85)
