"""Scalar conversions of raw text, on odd inputs."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from balmarket.functions import text


def _one(spark, values, expr_fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr_fn(F.col("v")).alias("x")).collect()]


def test_null_tokens_are_exact(spark):
    values = ["N/A", "NA", "nan", "", None, " NA", "na", "None", "#N/A N/A", "x"]
    got = _one(spark, values, text.null_if_token)
    assert got == [None, None, None, None, None, " NA", "na", None, None, "x"]
    by_name = spark.createDataFrame([(v,) for v in values], "v string").select(
        text.null_if_token("v"), text.is_null_token("v")
    )
    rows = by_name.collect()
    assert [r[0] for r in rows] == got
    assert [r[1] for r in rows] == [True, True, True, True, False, False, False, True, True, False]


def test_timestamps_must_be_exact_and_real(spark):
    values = [
        "2025-10-01 00:15:00",
        "2025-02-30 00:00:00",  # no such day
        "2025-10-01 24:00:00",
        "2025-10-01T00:00:00",
        " 2025-10-01 00:00:00",
        "31.06.2025 24:00",
        "#VALUE!",
        "yesterday",
        "2024-02-29 23:59:59",  # leap day
        None,
    ]
    got = _one(spark, values, text.parse_timestamp)
    assert got == [
        datetime.datetime(2025, 10, 1, 0, 15),
        None, None, None, None, None, None, None,
        datetime.datetime(2024, 2, 29, 23, 59, 59),
        None,
    ]


def test_a_line_break_after_a_time_makes_it_unparsable(spark):
    assert _one(spark, ["2025-10-01 00:00:00\n", "2025-10-01 00:00:00\r"], text.parse_timestamp) == [None, None]


def test_numbers_follow_a_plain_decimal_grammar(spark):
    values = ["12.5", "-3", "+4", "4.", ".5", "1e3", "-2.5E-1", "1,5", "abc", "-", "NaN", "Infinity", " 5", "1d", None]
    assert _one(spark, ["12.5\n", "3\r"], text.parse_number) == [None, None]
    got = _one(spark, values, text.parse_number)
    assert got == [12.5, -3.0, 4.0, None, None, 1000.0, -0.25, None, None, None, None, None, None, None, None]


def test_strip_removes_unicode_space(spark):
    values = [" up ", "\tdown\t", " Up ", " x　", "a b", None]
    got = _one(spark, values, text.strip_text)
    assert got == ["up", "down", "Up", "x", "a b", None]


@pytest.mark.parametrize(
    "raw,resolved",
    [
        ("Up", "Up"), (" upward ", "Up"), ("UPWARDS", "Up"), ("+", "Up"), ("up\t", "Up"), (" up", "Up"),
        ("Down", "Down"), ("DOWNWARDS", "Down"), ("-", "Down"), ("down\t", "Down"),
        ("Symmetric", None), ("Sym", None), ("u p", None), (None, None),
    ],
)
def test_direction_spellings(spark, raw, resolved):
    assert _one(spark, [raw], text.normalize_direction) == [resolved]


def test_hour_floor_and_month_helpers(spark):
    ts = [datetime.datetime(2025, 3, 30, 2, 45, 59), datetime.datetime(2025, 12, 31, 23, 0)]
    got = _one(spark, ts, text.floor_hour, "timestamp_ntz")
    assert got == [datetime.datetime(2025, 3, 30, 2), datetime.datetime(2025, 12, 31, 23)]
    assert text.month_bounds("2024-11", "2025-12") == ("2024-11-01 00:00:00", "2026-01-01 00:00:00")
    assert text.month_bounds(None, "2025-01") is None
    with pytest.raises(ValueError):
        text.month_start("2025-13")


def test_file_month_and_multiplier(spark):
    names = ["2025_03_X.csv", "2025_13_X.csv", "X_2025_03.csv", None]
    got = _one(spark, names, text.file_month)
    assert got == [datetime.date(2025, 3, 1), None, None, None]
    codes = ["PT15M", "PT30M", "PT60M", "P1D", "pt15m", None]
    assert _one(spark, codes, text.resolution_multiplier) == [4, 2, 1, 1, 1, 1]


def test_digest_tells_lists_of_values_apart(spark):
    # Made-up values that are equal when joined without care; the last is a repeat.
    rows = [("a", "b"), ("ab", ""), ("ab", None), (None, "ab"), ("-", None), (None, None), ("1:a", "b"), ("a", "b")]
    table = spark.createDataFrame(rows, "x string, y string")
    found = [r[0] for r in table.selectExpr(text.digest_sql(["x", "y"])).collect()]
    assert len(set(found)) == len(rows) - 1 and found[0] == found[-1]
