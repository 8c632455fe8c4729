"""Raw line tables: export-file lines landed as text, one table per dataset.

``reserve_rows`` and ``energy_rows`` keep every value of a line as text plus
its lineage (``row_id``, ``file_name``). They come either from a Parquet
folder (as produced by :mod:`balmarket.sources.tsv` or an upstream loader) or
straight from the tab-separated export files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balmarket import rules

# Raw reserve lines: both header generations side by side; a line fills the
# columns of its own generation and leaves the other generation's NULL.
RESERVE_ROWS_COLUMNS = (
    "row_id",
    "file_name",
    "isp_utc",
    "resolution_code",
    "area_map_code",
    "map_code",
    "area_display_name",
    "area_name",
    "reserve_type",
    "time_horizon",
    "type_of_product",
    "direction",
    "price_mw_isp",
    "update_time_utc",
    "update_time",
    "instance_code",
)

# Raw energy lines: 17 positional columns of the export file.
ENERGY_ROWS_COLUMNS = (
    "row_id",
    "file_name",
    "isp_utc",
    "resolution_code",
    "area_code",
    "area_display_name",
    "area_type_code",
    "map_code",
    "reserve_type",
    "type_of_product",
    "load_up_price",
    "load_down_price",
    "generation_up_price",
    "generation_down_price",
    "not_specified_up_price",
    "not_specified_down_price",
    "price_type",
    "currency",
    "update_time",
)


def raw_schema(columns: tuple[str, ...]) -> str:
    """DDL of a raw line table: ``row_id`` bigint, every other column text."""
    return ", ".join(f"`{c}` {'BIGINT' if c == 'row_id' else 'STRING'}" for c in columns)


def read_table(spark: SparkSession, folder: str, name: str, schema: str | None = None) -> DataFrame:
    """Reads ``<folder>/<name>.parquet`` (a file or a folder of part files).

    With a ``schema`` nothing is inferred from file footers, and columns a
    file lacks read as NULL.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(os.path.join(folder, f"{name}.parquet"))


def reserve_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw reserve lines of ``<folder>/reserve_rows.parquet``."""
    return read_table(spark, folder, "reserve_rows", raw_schema(RESERVE_ROWS_COLUMNS))


def energy_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw energy lines of ``<folder>/energy_rows.parquet``."""
    return read_table(spark, folder, "energy_rows", raw_schema(ENERGY_ROWS_COLUMNS))


def file_listing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "file_listing")


def name_rule(keyword: str, name_col: str = "file_name"):
    """A dataset's files: the name contains its keyword and ends ``.csv``, case-sensitive."""
    return F.expr(f"contains(`{name_col}`, '{keyword}') AND endswith(`{name_col}`, '.csv')")


def reserves_name_rule(name_col: str = "file_name"):
    return name_rule(rules.RESERVES_KEYWORD, name_col)


def energy_name_rule(name_col: str = "file_name"):
    return name_rule(rules.ENERGY_KEYWORD, name_col)
