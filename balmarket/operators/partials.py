"""Shared machinery of the hourly jobs: per-file partial aggregates.

The hourly jobs must drop every row of a file that holds an eligible line
with an unparsable timestamp. Instead of joining the raw lines against a
list of rejected files (a shuffle of the full input keyed by file name,
where one file may hold a large share of all lines), each job first reduces
the raw lines to sums and counts per ``(file_name, key, hour)``. That is a
map-side-combined aggregate, so skew in any key costs nothing; its output is
bounded by files x keys x hours, not by the number of lines. Rejection, the
final means and the per-country rules then run on that small table.

Lines with an unparsable time land in the group whose hour is NULL and only
carry the ``bad_rows`` count there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balmarket.functions.text import in_period_sql


def sum_count(value: Column, cond: Column, name: str) -> list[Column]:
    """Partial mean of ``value`` over rows where ``cond``: a sum and a count."""
    picked = F.when(cond, value)
    return [F.sum(picked).alias(f"s_{name}"), F.count(picked).alias(f"n_{name}")]


def sum_count_sql(value: str, cond: str, name: str) -> list[Column]:
    """As :func:`sum_count`, from SQL text for the value and the condition."""
    picked = f"CASE WHEN {cond} THEN {value} END"
    return [F.expr(f"sum({picked}) AS s_{name}"), F.expr(f"count({picked}) AS n_{name}")]


def merged_mean(name: str) -> Column:
    """Mean from partial sums and counts, NULL when no value was counted."""
    return F.expr(f"CASE WHEN sum(n_{name}) > 0 THEN sum(s_{name}) / sum(n_{name}) END")


def rejected_files(partials: DataFrame) -> DataFrame:
    """``(file_name, eligible_rows, bad_time_rows)`` of the files with a bad time on an eligible line."""
    return (
        partials.groupBy("file_name")
        .agg(F.sum("eligible_rows").alias("eligible_rows"), F.sum("bad_rows").alias("bad_time_rows"))
        .where("bad_time_rows > 0")
    )


def within(partials: DataFrame, bounds: tuple[str, str] | None) -> DataFrame:
    """The partials of hours in ``bounds`` (whole hours), and those that reject a file."""
    return partials if bounds is None else partials.where(f"bad_rows > 0 OR {in_period_sql('hour', bounds)}")


def drop_rejected(partials: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """Removes every partial row of a file whose ``bad_rows`` total is positive.

    ``scope`` adds keys that rejection is decided within (such as the rule
    profile). The window partitions the (small) partial table by file; each
    partition holds one file's groups, never its lines.
    """
    per_file = Window.partitionBy(*scope, "file_name")
    return (
        partials.withColumn("_file_bad", F.max("bad_rows").over(per_file))
        .filter(F.col("_file_bad") == 0)
        .drop("_file_bad", "bad_rows")
    )


def drop_rejected_files(partials: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """Removes every partial of a file that has any eligible bad-time line,
    then the bad-time groups themselves."""
    return drop_rejected(partials, scope).filter(F.col("hour").isNotNull())

