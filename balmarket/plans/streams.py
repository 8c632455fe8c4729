"""Streaming jobs over a folder of raw line tables.

Each job streams ``reserve_rows`` and/or ``energy_rows`` from ``folder``,
processes everything available (``availableNow``), and returns the table it
maintains. State and checkpoints live under ``root``, by default the shared
checkpoint folder, one place per job and source folder, so calling a job again
resumes where the last call stopped: input already taken is not read or
counted again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balmarket.plans import landing
from balmarket.sources.tables import read_table
from balmarket.streaming import hourly as hourly_stream
from balmarket.streaming import landing as landing_stream
from balmarket.streaming.sources import state_dir, table_stream

RESERVES_LANDING_STREAM_COLUMNS = (
    "row_id", "file_name", "isp", "isp_bad", "area_code", "reserve_type", "time_horizon",
    "product", "direction", "resolution_code", "price",
)
ENERGY_LANDING_STREAM_COLUMNS = (
    "row_id", "file_name", "isp", "isp_bad", "map_code", "reserve_type", "product",
    "load_up", "load_down", "gen_up", "gen_down", "ns_up", "ns_down",
)


def streaming_reserves_hourly(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Reserves hourly table maintained from a stream of raw reserve lines."""
    state = state_dir(spark, "streaming_reserves_hourly", folder, root)
    hourly_stream.start_reserves_stream(table_stream(spark, folder, "reserve_rows"), state).awaitTermination()
    return hourly_stream.current_reserves_hourly(spark, state, read_table(spark, folder, "reserve_rows"))


def streaming_energy_hourly(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Strict energy hourly table maintained from a stream of raw energy lines."""
    state = state_dir(spark, "streaming_energy_hourly", folder, root)
    hourly_stream.start_energy_stream(table_stream(spark, folder, "energy_rows"), state).awaitTermination()
    return hourly_stream.current_energy_hourly(spark, state, read_table(spark, folder, "energy_rows"))


def _combined_states(spark: SparkSession, folder: str, root: str | None = None) -> tuple[str, str]:
    reserve_state = state_dir(spark, "streaming_combined_report/reserves", folder, root)
    energy_state = state_dir(spark, "streaming_combined_report/energy", folder, root)
    r = hourly_stream.start_reserves_stream(table_stream(spark, folder, "reserve_rows"), reserve_state)
    e = hourly_stream.start_energy_stream(table_stream(spark, folder, "energy_rows"), energy_state)
    r.awaitTermination()
    e.awaitTermination()
    return reserve_state, energy_state


def streaming_combined_report(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Combined hourly report maintained from two independent line streams."""
    reserve_state, energy_state = _combined_states(spark, folder, root)
    hourly, _ = hourly_stream.current_combined_report(
        spark,
        reserve_state,
        energy_state,
        read_table(spark, folder, "reserve_rows"),
        read_table(spark, folder, "energy_rows"),
    )
    return hourly


def streaming_combined_report_daily(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Daily means maintained from the streamed combined hourly report."""
    reserve_state, energy_state = _combined_states(spark, folder, root)
    _, daily = hourly_stream.current_combined_report(
        spark,
        reserve_state,
        energy_state,
        read_table(spark, folder, "reserve_rows"),
        read_table(spark, folder, "energy_rows"),
    )
    return daily


def _read_landed(spark: SparkSession, state: str, columns) -> DataFrame:
    return spark.read.parquet(landing_stream.landed_table_path(state)).select(*[F.col(c) for c in columns])


def incremental_reserves_landing(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Typed reserve landing table appended once per arriving line."""
    state = state_dir(spark, "incremental_reserves_landing", folder, root)
    with landing_stream.bounded_tasks(spark):
        landing_stream.start_reserves_landing(table_stream(spark, folder, "reserve_rows"), state).awaitTermination()
    return _read_landed(spark, state, RESERVES_LANDING_STREAM_COLUMNS)


def incremental_energy_landing(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Typed energy landing table appended once per arriving line."""
    state = state_dir(spark, "incremental_energy_landing", folder, root)
    with landing_stream.bounded_tasks(spark):
        landing_stream.start_energy_landing(table_stream(spark, folder, "energy_rows"), state).awaitTermination()
    return _read_landed(spark, state, ENERGY_LANDING_STREAM_COLUMNS)


# Reference SQL: the landed columns the incremental jobs keep.
INCREMENTAL_RESERVES_LANDING_SQL = (
    f"SELECT {', '.join(RESERVES_LANDING_STREAM_COLUMNS)} FROM ({landing.RESERVES_LANDING_SQL})"
)
INCREMENTAL_ENERGY_LANDING_SQL = (
    f"SELECT {', '.join(ENERGY_LANDING_STREAM_COLUMNS)} FROM ({landing.ENERGY_LANDING_SQL})"
)
