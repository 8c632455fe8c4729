"""A landing table that export files are delivered to, each file whole.

Each delivery writes the typed data lines of both datasets to a folder of its
own below ``lines``, however many files it brings. Then it lists its files
below ``files``; a file's lines are those of the last delivery that lists it.
So a file that comes again replaces all its earlier lines and no others, and
lines of an interrupted delivery never count. Replaced lines stay on disk.

Files are listed even if none of their lines can be used: the list keeps each
file's lasting number, and the reason why it landed nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balmarket.operators import exports as export_ops
from balmarket.operators.landing import energy_landing, reserves_landing
from balmarket.sources import fs

LANDING_SCHEMA = (
    "row_id BIGINT, line_id BIGINT, line_no BIGINT, dataset STRING, file_name STRING, file_month DATE, "
    "isp TIMESTAMP_NTZ, isp_bad BOOLEAN, resolution_code STRING, area_code STRING, area_display_name STRING, "
    "area_type_code STRING, map_code STRING, reserve_type STRING, time_horizon STRING, product STRING, "
    "direction STRING, price DOUBLE, load_up DOUBLE, load_down DOUBLE, gen_up DOUBLE, gen_down DOUBLE, "
    "ns_up DOUBLE, ns_down DOUBLE, price_type STRING, currency STRING, update_time TIMESTAMP_NTZ, "
    "instance_code STRING"
)
FILES_SCHEMA = "dataset STRING, file_name STRING, file_no BIGINT, problem STRING, delivery STRING, place BIGINT"
LANDING_COLUMNS = tuple(field.split()[0] for field in LANDING_SCHEMA.split(", "))

# A row id is the file's number times this, plus the line's number.
LINES_PER_FILE = 1 << 32
FILE_NUMBERS = 1 << 31


def file_numbers(files: DataFrame, known: DataFrame | None = None, numbers: int = FILE_NUMBERS) -> DataFrame:
    """``(file_name, file_no)`` for the files of ``files`` and ``known``; no number repeats.

    A file's number is a hash of its name, so it does not depend on the files
    it arrives with. A file whose number belongs to another one takes the
    next hash; ``known`` keeps such numbers for later deliveries.
    """
    done = known if known is not None else files.sparkSession.createDataFrame([], "file_name string, file_no bigint")
    waiting = files.select("file_name").distinct().join(done, "file_name", "left_anti")
    attempt = 0
    while not waiting.isEmpty():
        hashed = F.pmod(F.xxhash64("file_name", F.lit(attempt)), F.lit(numbers))
        free = waiting.withColumn("file_no", hashed).join(done.select("file_no"), "file_no", "left_anti")
        placed = free.groupBy("file_no").agg(F.min("file_name").alias("file_name"))
        done = done.unionByName(placed)
        # Plans double with every attempt; one in many thousand files needs a second, none a fourth.
        done = done.localCheckpoint() if attempt > 2 else done.persist()
        waiting = waiting.join(done, "file_name", "left_anti")
        attempt += 1
    return done


def with_line_ids(lines: DataFrame) -> DataFrame:
    """Adds a unique ``line_id`` to numbered lines; it is the same whenever the file is read."""
    numbers = file_numbers(lines)
    return lines.join(numbers, "file_name").withColumn(
        "line_id", F.col("file_no") * LINES_PER_FILE + F.col("line_no")
    ).drop("file_no")


def _delivered_files(spark: SparkSession, location: str) -> DataFrame:
    """Every file as its last delivery lists it."""
    files = spark.read.schema(FILES_SCHEMA).parquet(f"{location}/files")
    last = F.max_by(F.struct("dataset", "file_no", "problem", "delivery", "place"), "place").alias("last")
    return files.groupBy("file_name").agg(last).select("file_name", "last.*")


def deliver(spark: SparkSession, lines: DataFrame, location: str) -> None:
    """Lands the files whose lines are given; each replaces all that it landed before.

    ``lines`` has ``line_id, file_name, line_no, line``. A file with an
    unparsable time lands too; one that is empty, has surplus fields or lacks
    a column lands nothing. After a stop, deliver the same files again.
    """
    layouts = export_ops.file_layouts(lines)
    known, place = None, 1
    if fs.exists(spark, f"{location}/files"):
        landed = _delivered_files(spark, location).persist()
        known = landed.select("file_name", "file_no")
        place = (landed.agg(F.max("place")).first()[0] or 0) + 1
    numbers = file_numbers(layouts, known)
    files = export_ops.usable(layouts)
    keep = ("line_id", "line_no")
    reserves = reserves_landing(export_ops.bind_reserves(lines, files, keep), keep).withColumn(
        "dataset", F.lit("reserves")
    )
    energy = energy_landing(export_ops.bind_energy(lines, files, keep), keep).withColumn("dataset", F.lit("energy"))
    rows = reserves.unionByName(energy, allowMissingColumns=True).drop("row_id").join(numbers, "file_name")
    rows = rows.withColumn("row_id", F.col("file_no") * LINES_PER_FILE + F.col("line_no"))
    delivery = f"d{uuid.uuid4().hex}"
    rows.select(*LANDING_COLUMNS).write.parquet(f"{location}/lines/delivery={delivery}")
    # Listed last: from here on the new lines count.
    problems = export_ops.unusable_files(layouts).drop("dataset")
    listed = layouts.select("dataset", "file_name").join(problems, "file_name", "left").join(numbers, "file_name")
    listed.select(
        "dataset", "file_name", "file_no", "problem", F.lit(delivery).alias("delivery"),
        F.lit(place).cast("bigint").alias("place"),
    ).write.mode("append").parquet(f"{location}/files")


def landed_lines(spark: SparkSession, location: str) -> DataFrame:
    """All lines landed at ``location``."""
    files = _delivered_files(spark, location).where("problem IS NULL").select("file_no", "delivery")
    # Folders whose files have all come again are not read.
    current = [row.delivery for row in files.select("delivery").distinct().collect()]
    lines = spark.read.schema(LANDING_SCHEMA + ", delivery STRING").parquet(f"{location}/lines")
    lines = lines.where(F.col("delivery").isin(current)).withColumn("file_no", F.expr(f"row_id DIV {LINES_PER_FILE}"))
    return lines.join(files, ["delivery", "file_no"], "left_semi").select(*LANDING_COLUMNS)


def files_without_lines(spark: SparkSession, location: str) -> DataFrame:
    """``(dataset, file_name, problem)`` of the delivered files that could not be used."""
    return _delivered_files(spark, location).where("problem IS NOT NULL").select("dataset", "file_name", "problem")
