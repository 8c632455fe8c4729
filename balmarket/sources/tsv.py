"""Reads folders of tab-separated export files into raw line tables.

Files are found without recursion: the name must contain the dataset keyword
and end ``.csv`` (case-sensitive). Which files can be used, and how their
lines are bound to columns, is decided by ``operators.exports``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from balmarket.operators import exports as export_ops
from balmarket.sinks.landing import with_line_ids
from balmarket.sources import fs
from balmarket.sources.export_lines import folder_lines


def dataset_files(spark: SparkSession, folder: str, keyword: str) -> DataFrame:
    """``(path, file_name, length, modified_ms)`` of a dataset's files, empty files included."""
    rows = fs.glob_files(spark, f"{folder.rstrip('/')}/*{keyword}*.csv")
    return spark.createDataFrame(rows, "path string, file_name string, length bigint, modified_ms bigint")


def export_files(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """``(lines, layouts)`` of the export files in ``folder``; every line has a lasting ``line_id``."""
    lines = with_line_ids(export_ops.of_datasets(folder_lines(spark, folder)).drop("dataset"))
    return lines, export_ops.file_layouts(lines)


def read_reserve_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw reserve lines of every usable reserve file in ``folder``, bound by header name."""
    lines, layouts = export_files(spark, folder)
    return export_ops.bind_reserves(lines, export_ops.usable(layouts))


def read_energy_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw energy lines of every usable energy file in ``folder``, bound by position."""
    lines, layouts = export_files(spark, folder)
    return export_ops.bind_energy(lines, export_ops.usable(layouts))
