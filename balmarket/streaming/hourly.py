"""Hourly tables kept current while raw lines arrive as a stream.

Each micro-batch is reduced, as a batch, to the same per-file partial sums the
batch jobs use (``operators.partials``) and written under
``<state>/partials/batch_id=<n>``. A rerun of a batch after a failure
overwrites its own folder, so no line is counted twice; the stream's
checkpoint records which input files were taken, so none is lost.

The hourly table is a view over all partials: merging them applies late
lines to their hours, drops every contribution of a file as soon as one of
its eligible lines has a bad time (even if it arrived later), and applies the
per-country FCR rule to the current state only. The partial table is bounded
by files x keys x hours, so the view stays cheap however many lines arrive.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from balmarket import rules
from balmarket.operators import energy as energy_ops
from balmarket.operators import report as report_ops
from balmarket.operators import reserves as reserve_ops
from balmarket.sources import fs


def _partials_path(state: str) -> str:
    return posixpath.join(state, "partials")


def start_partials_stream(
    lines: DataFrame,
    to_partials: Callable[[DataFrame], DataFrame],
    state: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts a stream that appends per-batch partial aggregates under ``state``."""
    target = _partials_path(state)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        to_partials(batch).write.mode("overwrite").parquet(
            posixpath.join(target, f"batch_id={batch_id}")
        )

    writer = lines.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", posixpath.join(state, "checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_reserves_stream(lines: DataFrame, state: str, available_now: bool = True) -> StreamingQuery:
    """Keeps reserve partials for :func:`current_reserves_hourly`."""
    return start_partials_stream(
        lines, lambda b: reserve_ops.reserve_partials(b, None), state, available_now
    )


def start_energy_stream(
    lines: DataFrame, state: str, profile: str = rules.STRICT, available_now: bool = True
) -> StreamingQuery:
    """Keeps energy partials for :func:`current_energy_hourly`."""
    return start_partials_stream(
        lines, lambda b: energy_ops.energy_partials(b, None, profile), state, available_now
    )


def _read_partials(spark: SparkSession, state: str, empty: DataFrame) -> DataFrame:
    path = _partials_path(state)
    if not fs.exists(spark, path):
        return empty
    return spark.read.parquet(path).drop("batch_id")


def current_reserves_hourly(spark: SparkSession, state: str, schema_source: DataFrame) -> DataFrame:
    """The reserves hourly table as of the batches processed so far.

    ``schema_source`` is any raw reserve line table; it only supplies the
    partial schema when no batch has been written yet.
    """
    empty = reserve_ops.reserve_partials(schema_source.limit(0), None)
    partials = _read_partials(spark, state, empty)
    return reserve_ops.reserves_hourly_from_partials(partials)


def current_energy_hourly(spark: SparkSession, state: str, schema_source: DataFrame) -> DataFrame:
    """The strict energy hourly table as of the batches processed so far."""
    empty = energy_ops.energy_partials(schema_source.limit(0), None)
    partials = _read_partials(spark, state, empty)
    return energy_ops.hourly_from_energy_partials(partials, ("country",))


def current_combined_report(
    spark: SparkSession,
    reserve_state: str,
    energy_state: str,
    reserve_schema: DataFrame,
    energy_schema: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """The combined hourly report and its daily means, from both streams' partials."""
    hourly = report_ops.merge_hourly(
        current_reserves_hourly(spark, reserve_state, reserve_schema),
        current_energy_hourly(spark, energy_state, energy_schema),
    )
    return hourly, report_ops.daily_means(hourly)
