"""Export files as text lines: ``(file_name, line_no, line)``, one row per line.

The lines come from a landed table (:func:`export_lines`) or straight from a
folder of export files (:func:`folder_lines`). ``operators.exports`` turns them
into raw reserve and energy lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from balmarket.sources import fs
from balmarket.sources.tables import read_table

EXPORT_LINES_SCHEMA = "line_id BIGINT, file_name STRING, line_no BIGINT, line STRING"


def export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Text lines of ``<folder>/export_lines.parquet``, with their unique ``line_id``."""
    return read_table(spark, folder, "export_lines", EXPORT_LINES_SCHEMA)


def folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_name, line_no, line)`` of every ``.csv`` file in ``folder``, numbered from 1.

    Large files are read in blocks. A line's number is its place in its block
    plus the lines of the file's earlier blocks, which a small table counts.
    A file of zero bytes has one empty line. A byte-order mark is dropped.
    """
    text = (
        spark.read.option("pathGlobFilter", "*.csv")
        .text(folder)
        .select(
            F.url_decode("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("place"),
            F.regexp_replace("value", "^\\x{FEFF}", "").alias("line"),
        )
    )
    blocks = text.groupBy("file_name", "block").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    numbered = text.join(blocks, ["file_name", "block"]).select(
        "file_name", F.expr("before + place - first + 1 AS line_no"), "line"
    )
    empty = [(name, 1, "") for _, name, length, _ in fs.glob_files(spark, folder.rstrip("/") + "/*.csv") if not length]
    return numbered.unionByName(spark.createDataFrame(empty, "file_name string, line_no bigint, line string"))
