"""The single prices behind the hourly report: outliers, revisions, uncovered blocks, coupling and forecasts.

A report price is one price that the report averages: a reserve line's price
per hour, or an energy line's up or down price. Lines meet only small tables
here, of files and of hours; everything else is an aggregate.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balmarket import rules
from balmarket.functions.text import floor_hour_sql, month_start
from balmarket.operators.energy import eligible_energy, energy_partials, energy_prices_sql
from balmarket.operators.markets import long_report
from balmarket.operators.partials import drop_rejected, drop_rejected_files, rejected_files
from balmarket.operators.reserves import eligible_reserves, reserve_measure_sql, reserve_partials

CELL = ("country", "measure", "isp_utc")
HOUR_SQL = floor_hour_sql("isp")

# Prices further outside the fences than this count as outliers, so that rounding alone makes none.
LEAST_EXCESS = 0.000001

# Hours that a contracted block lasts, by resolution code.
BLOCK_HOURS = {"PT4H": 4, "P1D": 24}

# Values closer than this are equal: means of the same prices may differ in their last digits.
SAME_VALUE = 1e-9

# Days that a forecast looks back.
SHORT_MEMORY, LONG_MEMORY = 7, 28


def _in_reported_hours(table: DataFrame, priced: str) -> DataFrame:
    """The rows of hours that the reserves report keeps; ``priced`` tells which rows have aFRR or mFRR prices.

    An hour needs such a row, unless its country has none at all. The table
    must be summed up already: a window holds all rows of a country.
    """
    return (
        table.withColumn("_hour", F.expr(f"bool_or({priced}) OVER (PARTITION BY country, isp_utc)"))
        .withColumn("_country", F.expr("bool_or(_hour) OVER (PARTITION BY country)"))
        .where("_hour OR NOT _country")
        .drop("_hour", "_country")
    )


def report_prices(reserve_raw: DataFrame, energy_raw: DataFrame) -> DataFrame:
    """Every price that the combined report averages, with its line, hour and measure.

    Repeated lines count each time. Zeros that the report fills in are not
    prices, and neither are FCR prices of hours that the report leaves out.
    """
    cell = ["file_name", "country", "isp_utc"]
    kept = drop_rejected_files(reserve_partials(reserve_raw, None)).withColumnRenamed("hour", "isp_utc")
    reserves = eligible_reserves(reserve_raw).selectExpr(
        "row_id", "file_name", "country", f"{HOUR_SQL} AS isp_utc", f"{reserve_measure_sql()} AS measure", "adj_price AS price"
    )
    energy = eligible_energy(energy_raw).where("isp IS NOT NULL").join(
        rejected_files(energy_partials(energy_raw, None)), "file_name", "left_anti"
    )
    return (
        reserves.join(_in_reported_hours(kept, "frr_priced > 0").select(*cell), cell, "left_semi")
        .select("row_id", *cell, "measure", "price")
        .unionByName(energy.selectExpr("row_id", "file_name", "country", f"{HOUR_SQL} AS isp_utc", f"inline({energy_prices_sql()})"))
        .where("measure IS NOT NULL AND price IS NOT NULL")
    )


def price_outliers(prices: DataFrame, k: float = 3.0) -> DataFrame:
    """Prices far outside the middle half of their country, measure and month, with their hour's mean with and without.

    The fences lie ``k`` times the distance between the quartiles beyond them.
    Quartiles are exact; equal prices are counted first, so that one group
    holds a month's different prices, never its lines.
    """
    group = ["country", "measure", "month"]
    prices = prices.withColumn("month", F.trunc(F.col("isp_utc").cast("date"), "month"))
    fences = (
        prices.groupBy(*group, "price").agg(F.count("*").alias("n"))
        .groupBy(*group).agg(F.expr("percentile(price, array(0.25D, 0.75D), n) AS q"))
        .selectExpr(*group, f"q[0] - {float(k)!r}D * (q[1] - q[0]) AS lower", f"q[1] + {float(k)!r}D * (q[1] - q[0]) AS upper")
    )
    judged = prices.join(fences, group).selectExpr(
        "*", f"price < lower - {LEAST_EXCESS}D OR price > upper + {LEAST_EXCESS}D AS outside"
    )
    hours = judged.groupBy(*CELL).agg(
        F.count("*").alias("hour_prices"),
        F.avg("price").alias("hour_mean"),
        F.expr("coalesce(sum(CASE WHEN NOT outside THEN price END), 0D) AS inside"),
        F.expr("count_if(outside) AS outliers"),
    ).where("outliers > 0")
    # The others are added up anew: taking an extreme price off the hour's sum would lose their digits.
    cell = Window.partitionBy(*CELL)
    before = F.sum("price").over(cell.orderBy("row_id").rowsBetween(Window.unboundedPreceding, -1))
    after = F.sum("price").over(cell.orderBy(F.desc("row_id")).rowsBetween(Window.unboundedPreceding, -1))
    others = judged.where("outside").select("*", before.alias("before"), after.alias("after"))
    return others.join(hours, list(CELL)).selectExpr(
        "measure", "row_id", "file_name", "country", "isp_utc", "price", "lower", "upper", "hour_prices", "hour_mean",
        "CASE WHEN hour_prices > 1 THEN (inside + coalesce(before, 0D) + coalesce(after, 0D)) / (hour_prices - 1) END"
        " AS mean_without",
    )


def published_history(reserve_raw: DataFrame, energy_raw: DataFrame) -> DataFrame:
    """What the report showed for each hour from each date on at which prices of it were published.

    Prices without a publication time count as known from the start; they
    form a row without a date, before all others. Lines are summed by file,
    hour and date in one pass, and all else is decided on these sums.
    """
    line = ("file_name", "country", f"{HOUR_SQL} AS isp_utc", "CAST(update_time AS DATE) AS known_on", "isp_bad")
    reserves = eligible_reserves(reserve_raw).selectExpr(
        *line, f"{reserve_measure_sql()} AS measure", "adj_price AS price", "rtype <> 'FCR' AS frr"
    )
    energy = eligible_energy(energy_raw).selectExpr(*line, f"inline({energy_prices_sql()})", "true AS frr")

    def sums(lines: DataFrame) -> DataFrame:
        keys = [*CELL, "known_on", "frr"]
        partials = lines.groupBy("file_name", *keys).agg(
            F.expr("count_if(isp_bad) AS bad_rows"), F.sum("price").alias("total"), F.count("price").alias("n")
        )
        kept = drop_rejected(partials).where("isp_utc IS NOT NULL AND n > 0")
        return kept.groupBy(*keys).agg(F.sum("total").alias("total"), F.sum("n").alias("n"))

    dates = _in_reported_hours(sums(reserves), "frr").unionByName(sums(energy)).where("measure IS NOT NULL")
    in_order = Window.partitionBy(*CELL).orderBy(F.asc_nulls_first("known_on"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    return dates.select(
        "country", "isp_utc", "measure", "known_on",
        F.lead("known_on").over(in_order).alias("superseded_on"),
        F.sum("n").over(so_far).alias("prices"),
        (F.sum("total").over(so_far) / F.sum("n").over(so_far)).alias("price"),
    )


def unpriced_block_hours(raw: DataFrame, hourly: DataFrame) -> DataFrame:
    """Hours within a contracted block for which the ``hourly`` reserves table has no price of its measure.

    The table counts a block in the hour it starts in only. Blocks are summed
    by start before they are spread over their hours.
    """
    length = "CASE resolution_code " + " ".join(f"WHEN '{c}' THEN {h}" for c, h in BLOCK_HOURS.items()) + " END"
    starts = (
        eligible_reserves(raw)
        .selectExpr("file_name", "country", f"{reserve_measure_sql()} AS measure", f"{length} AS length", "isp", "isp_bad",
                    "adj_price")
        .groupBy("file_name", "country", "measure", "length", F.expr("CASE WHEN length IS NOT NULL THEN isp END AS isp"))
        .agg(F.expr("count_if(isp_bad) AS bad_rows"), F.sum("adj_price").alias("total"), F.count("adj_price").alias("n"))
    )
    first = f"timestampadd(HOUR, 1, {HOUR_SQL})"
    last = floor_hour_sql("timestampadd(SECOND, 3600 * length - 1, isp)")
    covered = (
        drop_rejected(starts)
        .where("measure IS NOT NULL AND length IS NOT NULL AND isp IS NOT NULL AND n > 0")
        .selectExpr("country", "measure", "total", "n", f"explode(sequence({first}, {last}, INTERVAL 1 HOUR)) AS isp_utc")
        .groupBy("country", "isp_utc", "measure")
        .agg(F.sum("n").alias("blocks"), (F.sum("total") / F.sum("n")).alias("price"))
    )
    priced = long_report(hourly, tuple(c for c in hourly.columns if c.startswith("rz_")))
    return covered.join(priced, ["country", "isp_utc", "measure"], "left_anti")


def price_coupling(hourly: DataFrame) -> DataFrame:
    """How closely each measure moves together in two countries, month by month.

    ``hourly`` must hold NULL where an hour has no price. An hour's values are
    set side by side, one column for each country, so nothing is joined.
    """
    countries = sorted(rules.COUNTRIES)
    hours = long_report(hourly).groupBy("measure", "isp_utc").agg(
        *[F.expr(f"max(CASE WHEN country = '{c}' THEN value END) AS {c}") for c in countries]
    )
    pairs = ", ".join(
        f"named_struct('country_a', '{a}', 'country_b', '{b}', 'a', {a}, 'b', {b})" for a, b in combinations(countries, 2)
    )
    month = F.trunc(F.col("isp_utc").cast("date"), "month").alias("month")
    table = (
        hours.selectExpr("measure", "isp_utc", f"inline(array({pairs}))")
        .where("a IS NOT NULL AND b IS NOT NULL")
        .groupBy(month, "measure", "country_a", "country_b")
        .agg(
            F.count("*").alias("hours"),
            F.expr("count_if(abs(a - b) <= 0.000001D) AS equal_hours"),
            F.expr("avg(a - b) AS mean_spread"),
            F.expr("avg(abs(a - b)) AS mean_abs_spread"),
            F.expr("covar_pop(a, b) AS shared"),
            F.expr("stddev_pop(a) * stddev_pop(b) AS spread"),
            F.expr(f"least(max(a) - min(a), max(b) - min(b)) > {SAME_VALUE}D AS both_vary"),
        )
    )
    return table.selectExpr("* EXCEPT (shared, spread, both_vary)", "CASE WHEN both_vary THEN shared / spread END AS correlation")


def _median(values: str) -> str:
    """SQL: the middle one of an array's values, the upper of two; NULL for an empty array."""
    return f"try_element_at(array_sort({values}), CAST(size({values}) DIV 2 + 1 AS INT))"


def next_day_forecast(hourly: DataFrame, month: str | None = None) -> DataFrame:
    """Forecasts each price of the report a day ahead over one month (``yyyy-MM``, default the latest).

    Three forecasts compete: the median of the last week, that of the last
    four weeks, and that of the same hour in the last four weeks. For every
    day, country and measure the one with the least error on all earlier days
    is taken. ``naive`` repeats the last value of an earlier day; it steps in
    where the days looked back on are empty. Nothing of the day itself or
    later is used. A window holds one country's days of one measure.
    """
    def memory(keys: tuple[str, ...], days: int):
        return Window.partitionBy(*keys).orderBy("n").rangeBetween(-days, -1)

    series = ("country", "measure")
    values = long_report(hourly).selectExpr("*", "CAST(isp_utc AS DATE) AS day", "hour(isp_utc) AS hour")
    values = values.withColumn("n", F.unix_date("day")).withColumn(
        "same_hour", F.collect_list("value").over(memory((*series, "hour"), LONG_MEMORY))
    )
    days = values.groupBy(*series, "n").agg(
        F.expr(f"collect_list(struct(isp_utc, value, {_median('same_hour')} AS by_hour)) AS prices"),
        F.collect_list("value").alias("values"),
        F.max_by("value", "isp_utc").alias("latest"),
    )
    in_order = Window.partitionBy(*series).orderBy("n")
    days = days.select(
        *series, "n", "prices",
        F.lag("latest").over(in_order).alias("naive"),
        F.flatten(F.collect_list("values").over(memory(series, SHORT_MEMORY))).alias("week"),
        F.flatten(F.collect_list("values").over(memory(series, LONG_MEMORY))).alias("weeks"),
    ).selectExpr(
        *series, "n", "prices", "naive", f"coalesce({_median('week')}, naive) AS by_week",
        f"coalesce({_median('weeks')}, naive) AS by_weeks",
    ).selectExpr(
        *series, "n", "naive",
        "transform(prices, p -> named_struct('isp_utc', p.isp_utc, 'actual', p.value, 'forecasts', "
        "array(by_week, by_weeks, coalesce(p.by_hour, naive)))) AS prices",
    )
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    errors = [
        F.sum(F.expr(f"aggregate(prices, 0D, (e, p) -> e + coalesce(abs(p.forecasts[{i}] - p.actual), 0D))")).over(earlier)
        for i in range(3)
    ]
    days = days.withColumn("errors", F.array(*errors))
    table = days.selectExpr(
        "country", "measure", "naive", "coalesce(array_position(errors, array_min(errors)), 1) AS best", "inline(prices)"
    ).selectExpr("country", "isp_utc", "measure", "actual", "naive", "forecasts[CAST(best AS INT) - 1] AS forecast")
    of_month = F.trunc(F.col("isp_utc").cast("date"), "month")
    if month is not None:
        return table.where(of_month == F.lit(month_start(month)).cast("date"))
    latest = hourly.agg(F.max(of_month).alias("month"))
    return table.withColumn("month", of_month).join(F.broadcast(latest), "month", "left_semi").drop("month")
