"""Helpers for comparing result tables in tests."""

from __future__ import annotations

import datetime
import decimal
import math

from pyspark.sql import DataFrame, SparkSession

from balmarket.sources.tables import ENERGY_ROWS_COLUMNS, RESERVE_ROWS_COLUMNS


def _norm(value):
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        # Sums taken in a different order differ in the last bits.
        return round(value + 1e-9, 6)
    return value


def canonical(rows) -> list[tuple]:
    """Order-free, float-tolerant form of a result: sorted normalised tuples."""
    normed = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(normed, key=lambda r: tuple((v is None, str(v)) for v in r))


def collect(df: DataFrame) -> list[tuple]:
    return canonical(tuple(r) for r in df.collect())


def duckdb_rows(folder: str, sql: str) -> tuple[list[tuple], list[str]]:
    """Runs reference SQL with DuckDB over the Parquet tables of ``folder``."""
    import duckdb

    con = duckdb.connect()
    for table in ("reserve_rows", "energy_rows", "file_listing", "area_catalog", "export_lines"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    rel = con.sql(sql)
    return canonical(rel.fetchall()), list(rel.columns)


def reserve_raw(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Raw reserve line table from dicts; missing columns are NULL, row ids are assigned."""
    data = []
    for i, r in enumerate(rows):
        r = {"row_id": i + 1, **r}
        data.append(tuple(r.get(c) for c in RESERVE_ROWS_COLUMNS))
    schema = ", ".join(f"{c} {'bigint' if c == 'row_id' else 'string'}" for c in RESERVE_ROWS_COLUMNS)
    return spark.createDataFrame(data, schema)


def energy_raw(spark: SparkSession, rows: list[dict]) -> DataFrame:
    data = []
    for i, r in enumerate(rows):
        r = {"row_id": i + 1, **r}
        data.append(tuple(r.get(c) for c in ENERGY_ROWS_COLUMNS))
    schema = ", ".join(f"{c} {'bigint' if c == 'row_id' else 'string'}" for c in ENERGY_ROWS_COLUMNS)
    return spark.createDataFrame(data, schema)


def ts(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text)
