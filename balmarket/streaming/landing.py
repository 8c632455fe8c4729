"""Incremental landing: typed line tables appended as new export files arrive.

The landing transforms are plain projections, so they run unchanged on a
stream. The Parquet file sink commits each micro-batch's files in its own
metadata log together with the stream checkpoint; after a stop and restart,
a batch that was cut short is written again and only committed files are
visible to readers, so every line lands exactly once.

Before it writes, a task sorts its lines by month in memory, so
:func:`bounded_tasks` limits how much of the waiting files one task takes.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from balmarket.operators.landing import energy_landing, reserves_landing

TASK_BYTES = 16 << 20


@contextmanager
def bounded_tasks(spark: SparkSession) -> Iterator[None]:
    """While it is open, tasks of ``spark`` read at most ``TASK_BYTES`` of files each, however many are waiting.

    A landing stream looks the limit up at every batch, so keep this open until
    the stream ends.
    """
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, str(TASK_BYTES))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _start(landed: DataFrame, state: str, available_now: bool) -> StreamingQuery:
    writer = (
        landed.writeStream.format("parquet")
        .option("path", posixpath.join(state, "table"))
        .option("checkpointLocation", posixpath.join(state, "checkpoint"))
        .partitionBy("file_month")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_reserves_landing(lines: DataFrame, state: str, available_now: bool = True) -> StreamingQuery:
    """Lands raw reserve lines (header generations reconciled) under ``<state>/table``."""
    return _start(reserves_landing(lines), state, available_now)


def start_energy_landing(lines: DataFrame, state: str, available_now: bool = True) -> StreamingQuery:
    """Lands raw energy lines (bound by position) under ``<state>/table``."""
    return _start(energy_landing(lines), state, available_now)


def landed_table_path(state: str) -> str:
    return posixpath.join(state, "table")
