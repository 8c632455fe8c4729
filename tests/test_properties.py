"""Random dirty reserve lines: the Spark job equals a plain-Python reading of the rules.

All values are made up for the test, drawn from small pools so that keys,
files and hours collide often.
"""

from __future__ import annotations

import datetime
import re
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from balmarket import rules
from balmarket.functions.text import NULL_TOKENS
from balmarket.operators import energy as energy_ops
from balmarket.operators import reserves as reserve_ops

from .helpers import canonical, collect, energy_raw, reserve_raw

FILES = [
    "2025_10_AmountAndPricesPaidOfBalancingReservesUnderContract_r3.csv",
    "2025_10_AmountAndPricesPaidOfBalancingReservesUnderContract_r3 (1).csv",
    "2025_11_AmountAndPricesPaidOfBalancingReservesUnderContract_r3.csv",
    "2025_11_AmountAndPricesPaidOfBalancingReservesUnderContract_r3.CSV",
]
TIMES = [
    "2025-10-01 00:00:00", "2025-10-01 00:15:00", "2025-10-01 00:45:00", "2025-10-01 01:30:00",
    "2025-10-31 23:45:00", "2025-11-01 00:00:00", "2025-02-30 00:00:00", "#VALUE!", "", "N/A", None,
]
AREAS = ["CZ", "CZ-CEPS", "DE_LU", "DE_TransnetBW_SCA", "AT", "SK", "PL", "cz", "CZ ", "FR", "NA", None]
TYPES = [rules.AFRR, rules.MFRR, rules.FCR, rules.FCR + " ", "mFRR", None]
HORIZONS = ["Daily", "Hourly", "daily", "Weekly", None]
PRODUCTS = ["Standard", "Specific", "N/A", "", None]
DIRECTIONS = ["Up", " upward ", "UPWARDS", "+", "Down", "down\t", "-", "Symmetric", None]
RESOLUTIONS = ["PT15M", "PT30M", "PT60M", "P1D", None]
PRICES = ["10", "-2.5", "0", "1e1", "1,5", "abc", "-", "NaN", "", None]

LINE = st.fixed_dictionaries(
    {
        "file_name": st.sampled_from(FILES),
        "isp_utc": st.sampled_from(TIMES),
        "area_map_code": st.sampled_from(AREAS),
        "reserve_type": st.sampled_from(TYPES),
        "time_horizon": st.sampled_from(HORIZONS),
        "type_of_product": st.sampled_from(PRODUCTS),
        "direction": st.sampled_from(DIRECTIONS),
        "resolution_code": st.sampled_from(RESOLUTIONS),
        "price_mw_isp": st.sampled_from(PRICES),
    }
)


def _nt(v):
    return None if v is None or v in NULL_TOKENS else v


def _time(v):
    if v is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", v):
        return None
    try:
        return datetime.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _number(v):
    if v is None or not re.fullmatch(r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?", v):
        return None
    return float(v)


def expected_hourly(lines: list[dict]) -> list[tuple]:
    """The reserves hourly rules, written out in plain Python."""
    country_of = {code: c for c, codes in rules.RESERVES_AREAS.items() for code in codes}
    eligible = []
    for r in lines:
        name = r["file_name"]
        if rules.RESERVES_KEYWORD not in name or not name.endswith(".csv"):
            continue
        rtype, area = _nt(r["reserve_type"]), _nt(r["area_map_code"])
        horizon, product = _nt(r["time_horizon"]), _nt(r["type_of_product"])
        if rtype not in rules.RESERVE_TYPES:
            continue
        country = country_of.get(area)
        if country in rules.RESERVES_DAILY_STANDARD and horizon == "Daily" and product == "Standard":
            pass
        elif area == "PL" and horizon == "Hourly" and product is None:
            country = "PL"
        else:
            continue
        text = _nt(r["isp_utc"])
        isp = _time(text)
        eligible.append((name, country, rtype, isp, text is not None and isp is None, r))
    rejected = {e[0] for e in eligible if e[4]}
    sums = defaultdict(lambda: defaultdict(list))
    fcr_hours = defaultdict(set)
    frr_hours = defaultdict(set)
    for name, country, rtype, isp, _, r in eligible:
        if name in rejected or isp is None:
            continue
        hour = isp.replace(minute=0, second=0)
        mult = {"PT15M": 4, "PT30M": 2}.get(_nt(r["resolution_code"]), 1)
        price = _number(_nt(r["price_mw_isp"]))
        adj = None if price is None else price * mult
        d = (_nt(r["direction"]) or "").strip().lower()
        direction = "Up" if d in ("up", "upward", "upwards", "+") else "Down" if d in ("down", "downward", "downwards", "-") else None
        key = (country, hour)
        if rtype == rules.FCR:
            fcr_hours[country].add(hour)
            if adj is not None:
                sums[key]["fcr"].append(adj)
        else:
            if adj is not None:
                frr_hours[country].add(hour)
                short = "afrr" if rtype == rules.AFRR else "mfrr"
                if direction:
                    sums[key][f"{short}_{direction.lower()}"].append(adj)
    out = []
    for country in set(fcr_hours) | set(frr_hours):
        hours = frr_hours[country] if frr_hours[country] else fcr_hours[country]
        for hour in hours:
            m = sums[(country, hour)]

            def mean(k):
                return sum(m[k]) / len(m[k]) if m[k] else None

            out.append((country, hour, mean("afrr_up"), mean("afrr_down"), mean("mfrr_up"), mean("mfrr_down"), mean("fcr")))
    return canonical(out)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(LINE, min_size=1, max_size=40))
def test_reserves_hourly_matches_plain_python(spark, lines):
    raw = reserve_raw(spark, lines)
    assert collect(reserve_ops.reserves_hourly(raw)) == expected_hourly(lines)


ENERGY_FILES = [
    "2025_10_PricesOfActivatedBalancingEnergy_r3.csv",
    "2025_10_PricesOfActivatedBalancingEnergy_r3 (1).csv",
    "2025_10_PricesOfActivatedBalancingEnergy_r3.csv.txt",
]
MAP_CODES = ["CZ", "DE_LU", "DE(Amprion)_LU", "DE_LU ", "DEX", "PL", "SK", "AT", "cz", "FR", "N/A", None]
ENERGY_TYPES = [rules.AFRR, rules.MFRR, "mFRR DA", " aFRR LS", "Replacement Reserve (RR)", None]
ENERGY_PRODUCTS = ["Standard", "Not Specified", "Specific", "standard", "N/A", None]
ENERGY_PRICES = ["5", "-1.25", "1,5", "abc", "", None]

ENERGY_LINE = st.fixed_dictionaries(
    {
        "file_name": st.sampled_from(ENERGY_FILES),
        "isp_utc": st.sampled_from(TIMES),
        "map_code": st.sampled_from(MAP_CODES),
        "reserve_type": st.sampled_from(ENERGY_TYPES),
        "type_of_product": st.sampled_from(ENERGY_PRODUCTS),
        **{
            c: st.sampled_from(ENERGY_PRICES)
            for c in (
                "load_up_price", "load_down_price", "generation_up_price",
                "generation_down_price", "not_specified_up_price", "not_specified_down_price",
            )
        },
    }
)


def _energy_country(profile, code, rtype, product):
    if profile == rules.LENIENT:
        low = (rtype or "").lower()
        if rtype is None or not ("afrr" in low or "mfrr" in low):
            return None
        if product not in (None, "Standard", "Not Specified"):
            return None
        if code in ("CZ", "AT", "PL"):
            return code
        return "DE" if code is not None and code.startswith("DE") else None
    if rtype not in rules.ENERGY_TYPES:
        return None
    for country, codes in rules.energy_areas(profile).items():
        if code in codes and product == rules.ENERGY_PRODUCT[country]:
            return country
    return None


def _energy_type(profile, rtype):
    if profile == rules.LENIENT:
        low = rtype.strip().lower()
        return "aFRR" if "afrr" in low else "mFRR"
    return "aFRR" if rtype == rules.AFRR else "mFRR"


def expected_energy(lines: list[dict], profile: str) -> list[tuple]:
    """The energy hourly rules, written out in plain Python."""
    eligible = []
    for r in lines:
        name = r["file_name"]
        if rules.ENERGY_KEYWORD not in name or not name.endswith(".csv"):
            continue
        rtype, code, product = _nt(r["reserve_type"]), _nt(r["map_code"]), _nt(r["type_of_product"])
        country = _energy_country(profile, code, rtype, product)
        if country is None:
            continue
        text = _nt(r["isp_utc"])
        isp = _time(text)
        eligible.append((name, country, _energy_type(profile, rtype), isp, text is not None and isp is None, r))
    rejected = {e[0] for e in eligible if e[4]}
    values = defaultdict(lambda: defaultdict(list))
    hours = set()
    for name, country, etype, isp, _, r in eligible:
        if name in rejected or isp is None:
            continue

        def price(side):
            for source in ("not_specified", "generation", "load"):
                v = _number(_nt(r[f"{source}_{side}_price"]))
                if v is not None:
                    return v
            return None

        up, down = price("up"), price("down")
        if up is None and down is None:
            continue
        key = (country, isp.replace(minute=0, second=0))
        hours.add(key)
        if up is not None:
            values[key][f"{etype}_up"].append(up)
        if down is not None:
            values[key][f"{etype}_down"].append(down)

    def mean(v):
        return sum(v) / len(v) if v else 0.0

    return canonical(
        (c, h, mean(values[(c, h)]["aFRR_up"]), mean(values[(c, h)]["mFRR_up"]),
         mean(values[(c, h)]["aFRR_down"]), mean(values[(c, h)]["mFRR_down"]))
        for c, h in hours
    )


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(ENERGY_LINE, min_size=1, max_size=40), profile=st.sampled_from(rules.PROFILES))
def test_energy_hourly_matches_plain_python(spark, lines, profile):
    raw = energy_raw(spark, lines)
    assert collect(energy_ops.energy_hourly(raw, profile=profile)) == expected_energy(lines, profile)
