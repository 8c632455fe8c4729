"""Export files with awkward lines, and their landing file by file. All lines are made up for the tests."""

from __future__ import annotations

import os

import pytest

from balmarket import rules
from balmarket.__main__ import main
from balmarket.operators import exports as export_ops
from balmarket.plans import exports
from balmarket.sinks.landing import deliver, file_numbers, files_without_lines, landed_lines
from balmarket.sources.export_lines import folder_lines

from .helpers import collect, duckdb_rows

RES = f"2025_01_{rules.RESERVES_KEYWORD}"
ENE = f"2025_01_{rules.ENERGY_KEYWORD}"
HEADER = "ISP(UTC)\tMapCode\tReserveType\tTimeHorizon\tTypeOfProduct\tPrice(MW/ISP)"
GOOD = f"2025-01-01 00:00:00\tCZ\t{rules.AFRR}\tDaily\tStandard\t5"


def table(spark, files: dict[str, list[str]], first_id: int = 1):
    rows = [(name, no, line) for name, text in files.items() for no, line in enumerate(text, 1)]
    rows = [(first_id + i, *row) for i, row in enumerate(rows)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, line string")


@pytest.mark.parametrize("part", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (exports.header_problems, exports.HEADER_PROBLEMS_SQL),
        (exports.skipped_export_files, exports.SKIPPED_EXPORT_FILES_SQL),
        (exports.export_folder_report, exports.EXPORT_FOLDER_REPORT_SQL),
    ],
)
def test_jobs_match_reference_sql(spark, data_dir, part, job, sql):
    folder = os.path.join(data_dir, part)
    found = job(spark, folder)
    expected, columns = duckdb_rows(folder, sql)
    assert found.columns == columns and collect(found) == expected


def test_landing_matches_reference_sql(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    landed = exports.export_landing(spark, folder).persist()
    expected, columns = duckdb_rows(folder, exports.EXPORT_LANDING_SQL)
    assert collect(landed.select(*columns)) == expected
    assert landed.select("row_id").distinct().count() == landed.count() == landed.where("row_id IS NOT NULL").count()


def test_first_reason_and_first_line(spark):
    files = {
        f"{RES}_a.csv": ["", HEADER, GOOD, GOOD + "\t1"],
        f"{RES}_b.csv": [HEADER.replace("TimeHorizon", "Time Horizon"), GOOD, GOOD + "\tx\ty"],
        f"{RES}_c.csv": [HEADER, GOOD.replace("01-01", "02-30"), GOOD],
        f"{RES}_d.csv": [HEADER, GOOD.replace("01-01", "02-30").replace("CZ", "FR"), "2025-01-01 00:00:00"],
        f"{RES}_e.csv": ["", ""],
        f"{RES}_f.csv": [HEADER],
        f"{ENE}_g.csv": ["\t" * 30, "\t" * 16],
        f"{ENE}_h.csv": ["x", "", "\t" * 17],
        f"{ENE}_i.CSV": ["x", "\t" * 17],
    }
    lines = table(spark, files)
    found = export_ops.skipped_files(lines, export_ops.file_layouts(lines)).collect()
    assert sorted((r.file_name[-5], r.reason, r.first_line, r.data_lines) for r in found) == [
        ("a", "surplus_fields", 4, 2), ("b", "surplus_fields", 3, 2), ("c", "bad_time", 2, 2),
        ("e", "empty", None, 0), ("h", "surplus_fields", 3, 1),
    ]


def test_empty_table(spark):
    lines = table(spark, {}).where("false")
    layouts = export_ops.file_layouts(lines)
    assert export_ops.skipped_files(lines, layouts).count() == export_ops.bind_energy(lines, layouts).count() == 0


def test_delivery_replaces_the_file_and_nothing_else(spark, tmp_path):
    place = str(tmp_path / "landing")
    a, b, other = f"{RES}.csv", f"{RES} (1).csv", f"{ENE}.csv"
    deliver(spark, table(spark, {a: [HEADER, GOOD, GOOD], b: [HEADER, GOOD]}), place)
    first = {(r.file_name, r.line_no): r.row_id for r in landed_lines(spark, place).collect()}
    assert len(first) == len(set(first.values())) == 3
    # The file comes again with one line less, beside a file that was not there before.
    deliver(spark, table(spark, {other: ["x", "2025-01-01 00:00:00"], a: [HEADER, GOOD]}, 100), place)
    second = {(r.file_name, r.line_no): r.row_id for r in landed_lines(spark, place).collect()}
    assert set(second) == {(a, 2), (b, 2), (other, 2)}
    assert all(second[key] == first[key] for key in second if key in first)
    # It comes once more, now without any usable line.
    deliver(spark, table(spark, {a: ["", ""]}), place)
    assert {r.file_name for r in landed_lines(spark, place).collect()} == {b, other}
    assert [tuple(r) for r in files_without_lines(spark, place).collect()] == [("reserves", a, "empty")]


def test_many_files_land_in_few_folders(spark, tmp_path):
    place = tmp_path / "landing"
    files = {f"{RES}_{i}.csv": [HEADER, GOOD] for i in range(40)}
    for _ in range(2):
        deliver(spark, table(spark, files), str(place))
    assert landed_lines(spark, str(place)).count() == 40
    assert sum(path.is_dir() for path in place.rglob("*")) < 10


def test_file_numbers_never_repeat(spark):
    names = spark.createDataFrame([(f"file {i}",) for i in range(12)], "file_name string")
    few = file_numbers(names.limit(5), numbers=16).persist()
    all_files = {r.file_name: r.file_no for r in file_numbers(names, few, numbers=16).collect()}
    assert len(set(all_files.values())) == 12
    assert all(all_files[r.file_name] == r.file_no for r in few.collect())


def test_folder_lines_are_numbered_across_blocks(spark, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    text = [f"line {i}" for i in range(3000)]
    (folder / "long name.csv").write_text("﻿" + "\r\n".join(text))
    (folder / "none.csv").write_text("")
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "4096")
    try:
        rows = folder_lines(spark, str(folder)).collect()
    finally:
        spark.conf.set(setting, before)
    assert sorted((r.line_no, r.line) for r in rows if r.file_name == "long name.csv") == list(enumerate(text, 1))
    assert [(r.line_no, r.line) for r in rows if r.file_name == "none.csv"] == [(1, "")]


def test_landing_twice_from_the_command_line(spark, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    (folder / f"{RES}.csv").write_text("\n".join([HEADER, GOOD, GOOD]))
    for _ in range(2):
        assert main(["land", "--exports", str(folder), "--out", str(tmp_path / "lines")]) == 0
        assert main(["deliver", "--exports", str(folder), "--location", str(tmp_path / "landing")]) == 0
    raw = spark.read.parquet(str(tmp_path / "lines" / "reserve_rows.parquet"))
    landed = landed_lines(spark, str(tmp_path / "landing"))
    assert raw.count() == landed.count() == 2
    assert {r.row_id for r in raw.collect()} == {r.row_id for r in landed.collect()}
