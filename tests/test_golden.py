"""Hand-worked report for one October: every row below is made up for the test,
chosen so each rule of the hourly jobs decides at least one value."""

from __future__ import annotations

import datetime

import pytest

from balmarket import rules
from balmarket.operators import energy as energy_ops
from balmarket.operators import report as report_ops
from balmarket.operators import reserves as reserve_ops

from .helpers import canonical, collect, energy_raw, reserve_raw, ts

RES_FILE = "2025_10_AmountAndPricesPaidOfBalancingReservesUnderContract_17.1.B_C_r3.csv"
ENE_FILE = "2025_10_PricesOfActivatedBalancingEnergy_17.1.F_r3.csv"
A, M, F = rules.AFRR, rules.MFRR, rules.FCR


def _res(isp, res, area, rtype, horizon, product, direction, price):
    return {
        "file_name": RES_FILE,
        "isp_utc": isp,
        "resolution_code": res,
        "area_map_code": area,
        "reserve_type": rtype,
        "time_horizon": horizon,
        "type_of_product": product,
        "direction": direction,
        "price_mw_isp": price,
    }


RESERVES = [
    _res("2025-10-01 00:00:00", "PT15M", "CZ", A, "Daily", "Standard", "Up", "2"),  # x4
    _res("2025-10-01 00:15:00", "PT15M", "CZ-CEPS", A, "Daily", "Standard", "Upward", "4"),  # alias, synonym
    _res("2025-10-01 00:30:00", "PT30M", "CZ", M, "Daily", "Standard", "-", "3"),  # x2, sign as direction
    _res("2025-10-01 00:00:00", "PT60M", "CZ", F, "Daily", "Standard", "Symmetric", "10"),  # FCR attached
    _res("2025-10-01 01:00:00", "PT60M", "CZ", F, "Daily", "Standard", "Symmetric", "99"),  # FCR-only hour lost
    _res("2025-10-01 02:00:00", "P1D", "CZ", A, "Daily", "Standard", "Up", "6"),  # unknown resolution x1
    _res("2025-10-01 02:00:00", "PT60M", "CZ", A, "Daily", "Standard", "Up", "abc"),  # not a number
    _res("2025-10-01 03:00:00", "PT60M", "CZ", A, "Daily", "Standard", "Symmetric", "5"),  # hour with no measure
    _res("2025-10-01 00:00:00", "PT60M", "CZ", A, "Weekly", "Standard", "Up", "500"),  # wrong horizon
    _res("2025-10-01 00:00:00", "PT60M", "PL", A, "Hourly", None, "Down", "7"),  # PL needs no product
    _res("2025-10-01 00:00:00", "PT60M", "PL", A, "Hourly", "Standard", "Down", "500"),  # rejected
    _res("2025-11-01 00:00:00", "PT60M", "CZ", A, "Daily", "Standard", "Up", "500"),  # end is exclusive
    _res("2025-10-01 00:00:00", "PT60M", "AT", F, "Daily", "Standard", "Symmetric", "11"),  # FCR-only country
]


def _ene(isp, code, rtype, product, lu=None, ld=None, gu=None, gd=None, nu=None, nd=None):
    return {
        "file_name": ENE_FILE,
        "isp_utc": isp,
        "map_code": code,
        "reserve_type": rtype,
        "type_of_product": product,
        "load_up_price": lu,
        "load_down_price": ld,
        "generation_up_price": gu,
        "generation_down_price": gd,
        "not_specified_up_price": nu,
        "not_specified_down_price": nd,
    }


ENERGY = [
    _ene("2025-10-01 00:00:00", "CZ", A, "Standard", lu="1", gu="2", nu="100", nd="-20"),  # NotSpecified wins
    _ene("2025-10-01 00:15:00", "CZ", A, "Standard", lu="1", gu="50"),  # Generation beats Load
    _ene("2025-10-01 01:00:00", "CZ", M, "Standard", ld="30"),  # Load fallback, zero fill
    _ene("2025-10-01 04:00:00", "CZ", A, "Standard"),  # no price, no hour
    _ene("2025-10-01 00:00:00", "SK", A, "Specific", nu="40"),  # strict only
    _ene("2025-10-01 00:00:00", "DE(Amprion)_LU", A, "Standard", nu="60"),  # tso and lenient
    _ene("2025-10-01 00:00:00", "DE_Amprion", "mFRR DA", None, nu="80"),  # lenient only
    _ene("2025-10-01 00:00:00", "PL", M, "Not Specified", gd="9"),  # all profiles
]

H0, H1, H2, H3 = (datetime.datetime(2025, 10, 1, h) for h in range(4))
N = None

EXPECTED_HOURLY = [
    ("AT", H0, N, N, N, N, 11.0, N, N, N, N),
    ("CZ", H0, 12.0, N, N, 6.0, 10.0, 75.0, 0.0, -20.0, 0.0),
    ("CZ", H1, N, N, N, N, N, 0.0, 0.0, 0.0, 30.0),
    ("CZ", H2, 6.0, N, N, N, N, N, N, N, N),
    ("CZ", H3, N, N, N, N, N, N, N, N, N),
    ("PL", H0, N, 7.0, N, N, N, 0.0, 0.0, 0.0, 9.0),
    ("SK", H0, N, N, N, N, N, 40.0, 0.0, 0.0, 0.0),
]

D = datetime.date(2025, 10, 1)
EXPECTED_DAILY = [
    ("AT", D, N, N, N, N, 11.0, N, N, N, N),
    ("CZ", D, 9.0, N, N, 6.0, 10.0, 37.5, 0.0, -10.0, 15.0),
    ("PL", D, N, 7.0, N, N, N, 0.0, 0.0, 0.0, 9.0),
    ("SK", D, N, N, N, N, N, 40.0, 0.0, 0.0, 0.0),
]


@pytest.fixture(scope="module")
def raws(spark):
    return reserve_raw(spark, RESERVES), energy_raw(spark, ENERGY)


def test_hourly_report(raws):
    res, ene = raws
    got = collect(report_ops.combined_report_hourly(res, ene, "2025-10", "2025-10"))
    assert got == canonical(EXPECTED_HOURLY)


def test_daily_report(raws):
    res, ene = raws
    got = collect(report_ops.combined_report_daily(res, ene, "2025-10", "2025-10"))
    assert got == canonical(EXPECTED_DAILY)


def test_report_columns(raws):
    res, ene = raws
    df = report_ops.combined_report_hourly(res, ene, "2025-10", "2025-10")
    assert df.columns == list(report_ops.HOURLY_COLUMNS)
    types = dict(df.dtypes)
    assert types["isp_utc"] == "timestamp_ntz"
    assert all(types[m] == "double" for m in report_ops.REPORT_MEASURES)


def test_period_end_is_exclusive_and_whole_table_keeps_november(raws):
    res, _ = raws
    whole = collect(reserve_ops.reserves_hourly(res))
    assert ("CZ", ts("2025-11-01 00:00:00"), 500.0, None, None, None, None) in whole
    october = collect(reserve_ops.reserves_hourly(res, "2025-10", "2025-10"))
    assert all(r[1].month == 10 for r in october)


def test_reversed_period_selects_nothing(raws):
    res, ene = raws
    assert report_ops.combined_report_hourly(res, ene, "2025-11", "2025-10").count() == 0
    with pytest.raises(ValueError):
        report_ops.check_period("2025-11", "2025-10")


def test_tso_profile(raws):
    _, ene = raws
    got = collect(energy_ops.energy_hourly(ene, "2025-10", "2025-10", rules.TSO))
    countries = {r[0] for r in got}
    assert "SK" not in countries
    assert ("DE", H0, 60.0, 0.0, 0.0, 0.0) in got


def test_lenient_profile(raws):
    _, ene = raws
    got = collect(energy_ops.energy_hourly(ene, "2025-10", "2025-10", rules.LENIENT))
    assert "SK" not in {r[0] for r in got}
    assert ("DE", H0, 60.0, 80.0, 0.0, 0.0) in got


def test_strict_and_tso_agree_outside_germany(raws):
    _, ene = raws
    strict = energy_ops.energy_hourly(ene, profile=rules.STRICT).filter("country IN ('CZ','AT','PL')")
    tso = energy_ops.energy_hourly(ene, profile=rules.TSO).filter("country IN ('CZ','AT','PL')")
    assert collect(strict) == collect(tso)


def test_result_does_not_depend_on_partitioning_or_time_zone(spark, raws):
    res, ene = raws
    base = collect(report_ops.combined_report_hourly(res, ene))
    spark.conf.set("spark.sql.session.timeZone", "Europe/Prague")
    try:
        shuffled = collect(
            report_ops.combined_report_hourly(res.repartition(5), ene.repartition(3))
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shuffled == base


def test_hour_floor_ignores_session_zone(spark):
    rows = [_res("2025-03-30 02:15:00", "PT60M", "CZ", A, "Daily", "Standard", "Up", "1")]
    spark.conf.set("spark.sql.session.timeZone", "Europe/Prague")
    try:
        got = collect(reserve_ops.reserves_hourly(reserve_raw(spark, rows)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [("CZ", ts("2025-03-30 02:00:00"), 1.0, None, None, None, None)]
