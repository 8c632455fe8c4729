"""Export files as they arrive: which ones can be used, and their lines bound to columns.

A file's first line that is not empty is its header; the other lines that are
not empty are data. Reserve values are found by the name their own file's
header gives a column, energy values by position. A file that cannot be used
is skipped whole and listed with the reason:

* ``empty``: it has no line,
* ``surplus_fields``: a data line has more fields than the header (energy: than 17),
* ``missing_column``: its header lacks a column the reserve rules need,
* ``bad_time``: a line that the report would use has an unparsable time.

Only the table of files, one small row each, is ever joined to the lines. It
is measured first, so the planner broadcasts it while it is small, and a file
that holds most of all lines costs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balmarket.functions.text import in_list_sql, null_if_token_sql, parse_timestamp_sql, quote, sql_string
from balmarket.operators.eligibility import energy_country_sql, reserves_country_sql
from balmarket.sources.tables import (
    ENERGY_ROWS_COLUMNS,
    RESERVE_ROWS_COLUMNS,
    energy_name_rule,
    reserves_name_rule,
)

# Raw reserve column -> its name in a header; old headers use the names of the second generation.
RESERVE_HEADER_NAMES = {
    "isp_utc": "ISP(UTC)",
    "resolution_code": "ResolutionCode",
    "area_map_code": "AreaMapCode",
    "map_code": "MapCode",
    "area_display_name": "AreaDisplayName",
    "area_name": "AreaName",
    "reserve_type": "ReserveType",
    "time_horizon": "TimeHorizon",
    "type_of_product": "TypeOfProduct",
    "direction": "Direction",
    "price_mw_isp": "Price(MW/ISP)",
    "update_time_utc": "UpdateTime(UTC)",
    "update_time": "UpdateTime",
    "instance_code": "InstanceCode",
}

# Columns without which no reserve line can be judged; MapCode serves as AreaMapCode.
REQUIRED_NAMES = ("ISP(UTC)", "AreaMapCode", "ReserveType", "TimeHorizon", "TypeOfProduct")

ENERGY_FIELDS = ENERGY_ROWS_COLUMNS[2:]


def fields_sql(line: str) -> str:
    """SQL: the texts between a line's tabs.

    A field in double quotes may hold tabs, and doubled quotes for a quote. A
    line whose quotes do not pair up is split at every tab.
    """
    mark = "chr(1)"
    tab = "chr(9)"
    # Between quotes lie the pieces with odd numbers; only tabs in the others separate fields.
    outside = (
        f"array_join(transform(split({line}, '\"'), "
        f"(part, i) -> CASE WHEN i % 2 = 0 THEN translate(part, {tab}, {mark}) ELSE part END), '\"')"
    )
    bare = "CASE WHEN f RLIKE '^\".*\"$' THEN replace(substring(f, 2, length(f) - 2), '\"\"', '\"') ELSE f END"
    quoted = f"transform(split({outside}, {mark}), f -> {bare})"
    paired = f"contains({line}, '\"') AND size(split({line}, '\"')) % 2 = 1"
    return f"(CASE WHEN {paired} THEN {quoted} ELSE split({line}, {tab}) END)"


def of_datasets(lines: DataFrame) -> DataFrame:
    """The lines of export files of either dataset, with ``dataset``."""
    dataset = F.when(reserves_name_rule(), "reserves").when(energy_name_rule(), "energy")
    return lines.withColumn("dataset", dataset).where("dataset IS NOT NULL")


def file_layouts(lines: DataFrame) -> DataFrame:
    """One row per file: dataset, header place and width, number of data lines, what its header lacks.

    ``at`` gives the place of every reserve column in the file's header.
    ``surplus`` tells whether a data line has too many fields. The table is
    kept, since every use of the lines needs it.
    """
    lines = of_datasets(lines)
    width = f"size({fields_sql('line')})"
    energy_width = len(ENERGY_FIELDS)
    files = lines.groupBy("dataset", "file_name").agg(
        F.expr("min(CASE WHEN line <> '' THEN line_no END) AS header_no"),
        F.expr("count_if(line <> '') AS n_lines"),
        F.expr(f"max(CASE WHEN line <> '' THEN {width} END) AS widest"),
        F.expr(f"count_if({width} > {energy_width}) AS n_wide"),
    ).persist()
    # Headers stand at the very beginning: this bound lets a scan skip nearly all lines.
    last = files.agg(F.max("header_no")).first()[0] or 0
    headers = lines.where(f"line_no <= {last} AND line <> ''").selectExpr(
        "file_name", "line_no AS header_no", f"{fields_sql('line')} AS names"
    )
    known = "array_contains(names, name) OR (name = 'AreaMapCode' AND array_contains(names, 'MapCode'))"
    missing = f"filter(array{in_list_sql(REQUIRED_NAMES)}, name -> names IS NULL OR NOT ({known}))"
    places = ", ".join(f"array_position(names, {sql_string(n)})" for n in RESERVE_HEADER_NAMES.values())
    surplus = (
        f"CASE dataset WHEN 'reserves' THEN widest > size(names) "
        f"ELSE n_wide > CASE WHEN size(names) > {energy_width} THEN 1 ELSE 0 END END"
    )
    layouts = files.join(headers, ["file_name", "header_no"], "left").selectExpr(
        "dataset", "file_name", "header_no",
        "greatest(n_lines - 1, 0) AS data_lines",
        f"CASE dataset WHEN 'reserves' THEN size(names) ELSE {energy_width} END AS width",
        f"coalesce({surplus}, false) AS surplus",
        f"CASE dataset WHEN 'reserves' THEN {missing} ELSE array() END AS missing",
        f"array({places}) AS at",
    ).persist()
    layouts.count()
    files.unpersist()
    return layouts


def usable(layouts: DataFrame) -> DataFrame:
    """The files whose lines can be read; some may still hold a bad time."""
    return layouts.where("header_no IS NOT NULL AND NOT surplus AND size(missing) = 0")


def unusable_files(layouts: DataFrame) -> DataFrame:
    """``(dataset, file_name, problem)`` of the files whose lines cannot be read."""
    return layouts.selectExpr(
        "dataset", "file_name",
        "CASE WHEN header_no IS NULL THEN 'empty' WHEN surplus THEN 'surplus_fields' "
        "WHEN size(missing) > 0 THEN 'missing_column' END AS problem",
    ).where("problem IS NOT NULL")


def _data_lines(lines: DataFrame, layouts: DataFrame, dataset: str) -> DataFrame:
    """A dataset's data lines as ``fields``, with their file's layout."""
    rule = reserves_name_rule() if dataset == "reserves" else energy_name_rule()
    places = layouts.where(F.col("dataset") == dataset).select("file_name", "header_no", "width", "at")
    return (
        lines.where(rule).where("line <> ''").join(places, "file_name").where("line_no > header_no")
        .withColumn("fields", F.expr(fields_sql("line")))
    )


def bind_reserves(lines: DataFrame, layouts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw reserve lines of the files in ``layouts``, each column by its name in the file's own header.

    A column that the header lacks, and a field missing at a line's end, is
    NULL. Numbers each line by ``row_id``, its ``line_id``.
    """
    bound = [f"try_element_at(fields, nullif(CAST(at[{i}] AS INT), 0)) AS {raw}"
             for i, raw in enumerate(RESERVE_HEADER_NAMES)]
    table = _data_lines(lines, layouts, "reserves")
    return table.selectExpr("line_id AS row_id", "file_name", *bound, *map(quote, keep)).select(
        *RESERVE_ROWS_COLUMNS, *keep
    )


def bind_energy(lines: DataFrame, layouts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw energy lines of the files in ``layouts``, each column by its position whatever the header says."""
    bound = [f"get(fields, {i}) AS {raw}" for i, raw in enumerate(ENERGY_FIELDS)]
    table = _data_lines(lines, layouts, "energy")
    return table.selectExpr("line_id AS row_id", "file_name", *bound, *map(quote, keep))


def header_problems(layouts: DataFrame) -> DataFrame:
    """Reserve files whose header lacks a column the rules need, and the lines lost with them."""
    return layouts.where("dataset = 'reserves' AND size(missing) > 0").selectExpr(
        "file_name",
        f"CASE WHEN size(missing) = {len(REQUIRED_NAMES)} THEN 'no_header' ELSE 'missing_column' END AS problem",
        "missing AS missing_columns",
        # Without a header, the first line was data too.
        f"CASE WHEN size(missing) = {len(REQUIRED_NAMES)} AND header_no IS NOT NULL "
        "THEN data_lines + 1 ELSE data_lines END AS lost_lines",
    )


def skipped_files(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Files of either dataset that a report must skip: the first reason that applies and its first line."""
    isp = null_if_token_sql("isp_utc")
    bad_time = f"{isp} IS NOT NULL AND {parse_timestamp_sql(isp)} IS NULL"

    def offences(bound: DataFrame, country: str) -> DataFrame:
        return bound.groupBy("file_name").agg(
            F.expr("min(CASE WHEN size(fields) > width THEN line_no END) AS surplus_no"),
            F.expr(f"min(CASE WHEN {country} IS NOT NULL AND {bad_time} THEN line_no END) AS bad_no"),
        )

    keep = ("line_no", "fields", "width")
    found = offences(bind_reserves(lines, layouts, keep), reserves_country_sql(on_raw=True)).unionByName(
        offences(bind_energy(lines, layouts, keep), energy_country_sql(on_raw=True))
    )
    return (
        layouts.join(found, "file_name", "left")
        .selectExpr(
            "dataset", "file_name",
            "CASE WHEN header_no IS NULL THEN 'empty' WHEN surplus_no IS NOT NULL THEN 'surplus_fields' "
            "WHEN size(missing) > 0 THEN 'missing_column' WHEN bad_no IS NOT NULL THEN 'bad_time' END AS reason",
            "CASE WHEN surplus_no IS NOT NULL THEN surplus_no WHEN size(missing) > 0 THEN header_no "
            "ELSE bad_no END AS first_line",
            "data_lines",
        )
        .where("reason IS NOT NULL")
    )
