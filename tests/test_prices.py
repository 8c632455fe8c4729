"""Jobs on single prices, coupled markets and forecasts against reference SQL and small cases made up for the tests."""

from __future__ import annotations

import datetime
import os
import random

import pytest

from balmarket import rules
from balmarket.operators import prices
from balmarket.operators.report import REPORT_MEASURES
from balmarket.operators.reserves import reserves_hourly
from balmarket.plans import prices as jobs

from .helpers import collect, duckdb_rows, energy_raw, reserve_raw, ts

JOBS = {
    "price_outlier_impact": jobs.PRICE_OUTLIER_IMPACT_SQL,
    "published_price_history": jobs.PUBLISHED_PRICE_HISTORY_SQL,
    "unpriced_block_hours": jobs.UNPRICED_BLOCK_HOURS_SQL,
    "price_coupling": jobs.PRICE_COUPLING_SQL,
}
LINE = {
    "file_name": f"2025_01_{rules.RESERVES_KEYWORD}.csv", "isp_utc": "2025-01-01 00:00:00", "area_map_code": "CZ",
    "reserve_type": rules.AFRR, "time_horizon": "Daily", "type_of_product": "Standard", "direction": "Up",
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql(spark, data_dir, name, folder):
    folder = os.path.join(data_dir, folder)
    found = getattr(jobs, name)(spark, folder)
    expected, columns = duckdb_rows(folder, JOBS[name])
    assert found.columns == columns and collect(found) == expected


def raw_lines(spark, lines):
    return reserve_raw(spark, [{**LINE, **line} for line in lines]), energy_raw(spark, [])


def test_means_without_extreme_prices(spark):
    """Two extreme prices share an hour; an extreme one alone in its hour leaves nothing."""
    usual = [{"price_mw_isp": str(10 + i % 3), "isp_utc": f"2025-01-02 {i:02}:00:00"} for i in range(20)]
    found = prices.price_outliers(prices.report_prices(*raw_lines(spark, usual + [
        {"price_mw_isp": "12"}, {"price_mw_isp": "1e17"}, {"price_mw_isp": "5000"},
        {"price_mw_isp": "-900", "isp_utc": "2025-01-03 00:00:00"},
    ])))
    assert {r.row_id: (r.price, r.hour_prices, r.mean_without) for r in found.collect()} == {
        22: (1e17, 3, 2506.0), 23: (5000.0, 3, (12 + 1e17) / 2), 24: (-900.0, 1, None),
    }


def test_history_starts_with_undated_prices(spark):
    found = prices.published_history(*raw_lines(spark, [
        {"price_mw_isp": "1"}, {"price_mw_isp": "3", "update_time_utc": "2025-01-05 10:00:00"},
        {"price_mw_isp": "8", "update_time": "2025-02-01 00:00:00"}, {"price_mw_isp": "N/A", "update_time": "2025-03-01 00:00:00"},
    ]))
    first, second = datetime.date(2025, 1, 5), datetime.date(2025, 2, 1)
    assert sorted(tuple(r)[3:] for r in found.collect() if r.known_on) == [(first, second, 2, 2.0), (second, None, 3, 4.0)]
    assert [tuple(r)[3:] for r in found.where("known_on IS NULL").collect()] == [(None, first, 1, 1.0)]


def test_blocks_cover_hours_after_their_start(spark):
    """A block from half past reaches into one hour more; a rejected file covers nothing."""
    raw = reserve_raw(spark, [{**LINE, **line} for line in [
        {"price_mw_isp": "4", "resolution_code": "PT4H"},
        {"price_mw_isp": "6", "resolution_code": "PT4H", "isp_utc": "2025-01-01 00:30:00"},
        {"price_mw_isp": "9", "resolution_code": "PT60M", "isp_utc": "2025-01-01 02:00:00"},
        {"price_mw_isp": "7", "resolution_code": "P1D", "file_name": f"x_{rules.RESERVES_KEYWORD}.csv"},
        {"isp_utc": "2025-02-30 00:00:00", "file_name": f"x_{rules.RESERVES_KEYWORD}.csv"},
    ]])
    found = prices.unpriced_block_hours(raw, reserves_hourly(raw))
    assert sorted((r.isp_utc.hour, r.blocks, r.price) for r in found.collect()) == [(1, 2, 5.0), (3, 2, 5.0), (4, 1, 6.0)]


def hourly(spark, rows):
    """A report with values of one measure only."""
    table = spark.createDataFrame(rows, "country string, isp_utc timestamp_ntz, rz_fcr double")
    return table.selectExpr(
        "country", "isp_utc", *[m if m == "rz_fcr" else f"CAST(NULL AS DOUBLE) AS {m}" for m in REPORT_MEASURES]
    )


def test_coupling_of_constant_and_opposite_prices(spark):
    rows = [(c, ts(f"2025-01-01 0{i}:00:00"), v) for i in range(3) for c, v in [("PL", 1.0 * i), ("AT", -1.0 * i), ("CZ", 2.0)]]
    found = prices.price_coupling(hourly(spark, rows)).collect()
    assert sorted((r.country_a, r.country_b, r.hours, r.equal_hours, r.mean_spread, r.correlation) for r in found) == [
        ("AT", "CZ", 3, 0, -3.0, None), ("AT", "PL", 3, 1, -2.0, pytest.approx(-1.0)), ("CZ", "PL", 3, 1, 1.0, None),
    ]


def test_forecast_uses_earlier_days_only_and_beats_the_last_value(spark):
    rng = random.Random(5)
    start = ts("2025-01-01 00:00:00")
    rows = [("CZ", start + datetime.timedelta(hours=i), 50.0 + i % 24 + rng.gauss(0, 5)) for i in range(24 * 50)]

    def forecasts(rows):
        return {r.isp_utc: r for r in prices.next_day_forecast(hourly(spark, rows), "2025-02").collect()}

    full, day = forecasts(rows), ts("2025-02-10 00:00:00")
    changed = forecasts([(c, t, v if t < day else 1e6) for c, t, v in rows if t < day or t.hour % 2])
    today = [t for t in changed if t.date() == day.date()]
    assert len(today) == 12 and all(changed[t].forecast == full[t].forecast for t in today)
    error = {name: sum(abs(r[name] - r.actual) for r in full.values()) for name in ("naive", "forecast")}
    assert error["forecast"] < 0.7 * error["naive"]


def test_first_day_has_no_forecast_and_gaps_repeat_the_last_value(spark):
    rows = [("CZ", ts("2025-01-01 05:00:00"), 3.0), ("CZ", ts("2025-01-01 07:00:00"), 4.0), ("CZ", ts("2025-03-09 05:00:00"), 9.0)]
    assert [tuple(r)[3:] for r in prices.next_day_forecast(hourly(spark, rows)).collect()] == [(9.0, 4.0, 4.0)]
    assert {tuple(r)[4:] for r in prices.next_day_forecast(hourly(spark, rows), "2025-01").collect()} == {(None, None)}
