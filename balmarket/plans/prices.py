"""Jobs on the single prices behind the report, on coupled markets, and on the next day's prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from balmarket.operators import prices as price_ops
from balmarket.operators.energy import energy_hourly
from balmarket.operators.report import combined_report_hourly, merge_hourly
from balmarket.operators.reserves import RESERVE_MEASURES, reserves_hourly
from balmarket.plans.reports import combined_hourly_sql
from balmarket.plans.sql_common import nt, ts
from balmarket.sources.tables import energy_rows, reserve_rows


def price_outlier_impact(spark: SparkSession, folder: str, k: float = 3.0) -> DataFrame:
    """Single extreme prices that distort the report, with their hour's mean with and without each."""
    return price_ops.price_outliers(price_ops.report_prices(reserve_rows(spark, folder), energy_rows(spark, folder)), k)


def published_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """What each hour of the report showed on any earlier date, for back-tests without hindsight."""
    return price_ops.published_history(reserve_rows(spark, folder), energy_rows(spark, folder))


def unpriced_block_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours that a contracted reserve block covers but the report leaves without a price."""
    raw = reserve_rows(spark, folder)
    return price_ops.unpriced_block_hours(raw, reserves_hourly(raw))


def price_coupling(spark: SparkSession, folder: str) -> DataFrame:
    """Spread and correlation of every price between each two countries, month by month."""
    return price_ops.price_coupling(
        merge_hourly(reserves_hourly(reserve_rows(spark, folder)), energy_hourly(energy_rows(spark, folder), zero_fill=False))
    )


def next_day_price_forecast(spark: SparkSession, folder: str, month: str | None = None) -> DataFrame:
    """Day-ahead forecasts of every price of one month's report, beside what came."""
    return price_ops.next_day_forecast(
        combined_report_hourly(reserve_rows(spark, folder), energy_rows(spark, folder)), month
    )


# Reference SQL. The forecast has none; it is tested by its error and by changing later days.
_RESERVE_MEASURE = (
    "CASE WHEN rtype = 'FCR' THEN 'rz_fcr' WHEN dir IS NOT NULL THEN 'rz_' || lower(rtype) || '_' || lower(dir) END"
)
_PRICES = (
    combined_hourly_sql().removesuffix("SELECT * FROM combined")
    + f""",
prices AS (
  SELECT k.row_id, k.file_name, k.country, k.hour AS isp_utc, {_RESERVE_MEASURE} AS measure, k.adj_price AS price,
    {ts(f"coalesce({nt('r.update_time_utc')}, {nt('r.update_time')})")} AS published
  FROM reserves_kept k JOIN reserve_rows r USING (row_id)
  WHERE rtype <> 'FCR' OR EXISTS (SELECT 1 FROM reserves_hourly h WHERE h.country = k.country AND h.isp_utc = k.hour)
  UNION ALL
  SELECT k.row_id, k.file_name, k.country, k.hour, 're_' || lower(etype) || '_' || side, CASE side WHEN 'up' THEN up ELSE down END,
    {ts(nt('r.update_time'))}
  FROM energy_hourly_kept k JOIN energy_rows r USING (row_id), (VALUES ('up'), ('down')) sides(side)
),
report_prices AS (SELECT * FROM prices WHERE measure IS NOT NULL AND price IS NOT NULL)"""
)

PRICE_OUTLIER_IMPACT_SQL = _PRICES + """,
fences AS (
  SELECT country, measure, date_trunc('month', isp_utc) AS month, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3
  FROM report_prices GROUP BY ALL
)
SELECT p.measure, p.row_id, p.file_name, p.country, p.isp_utc, p.price, q1 - 3 * (q3 - q1) AS lower, q3 + 3 * (q3 - q1) AS upper,
  (SELECT count(*) FROM report_prices o WHERE o.country = p.country AND o.measure = p.measure AND o.isp_utc = p.isp_utc) AS hour_prices,
  (SELECT avg(price) FROM report_prices o WHERE o.country = p.country AND o.measure = p.measure AND o.isp_utc = p.isp_utc) AS hour_mean,
  (SELECT avg(price) FROM report_prices o WHERE o.country = p.country AND o.measure = p.measure AND o.isp_utc = p.isp_utc
    AND o.row_id <> p.row_id) AS mean_without
FROM report_prices p JOIN fences f ON f.country = p.country AND f.measure = p.measure AND f.month = date_trunc('month', p.isp_utc)
WHERE p.price < q1 - 3 * (q3 - q1) - 0.000001 OR p.price > q3 + 3 * (q3 - q1) + 0.000001"""

PUBLISHED_PRICE_HISTORY_SQL = _PRICES + """,
dates AS (SELECT DISTINCT country, isp_utc, measure, CAST(published AS DATE) AS known_on FROM report_prices)
SELECT d.country, d.isp_utc, d.measure, d.known_on,
  (SELECT min(known_on) FROM dates n WHERE n.country = d.country AND n.isp_utc = d.isp_utc AND n.measure = d.measure
    AND (d.known_on IS NULL OR n.known_on > d.known_on)) AS superseded_on,
  count(*) AS prices, avg(p.price) AS price
FROM dates d JOIN report_prices p ON p.country = d.country AND p.isp_utc = d.isp_utc AND p.measure = d.measure
  AND (p.published IS NULL OR CAST(p.published AS DATE) <= d.known_on)
GROUP BY ALL"""

UNPRICED_BLOCK_HOURS_SQL = _PRICES + f""",
blocks AS (
  SELECT country, {_RESERVE_MEASURE} AS measure, price, isp, isp + CASE resolution_code WHEN 'PT4H' THEN INTERVAL 4 HOUR
    ELSE INTERVAL 24 HOUR END AS finish, unnest(generate_series(hour, hour + INTERVAL 24 HOUR, INTERVAL 1 HOUR)) AS isp_utc
  FROM reserves_kept WHERE resolution_code IN ('PT4H', 'P1D') AND price IS NOT NULL
),
priced AS (UNPIVOT reserves_hourly ON {", ".join(RESERVE_MEASURES)} INTO NAME measure VALUE price)
SELECT country, isp_utc, measure, count(*) AS blocks, avg(price) AS price FROM blocks b
WHERE measure IS NOT NULL AND isp_utc > isp AND isp_utc < finish
  AND NOT EXISTS (SELECT 1 FROM priced p WHERE p.country = b.country AND p.isp_utc = b.isp_utc AND p.measure = b.measure)
GROUP BY ALL"""

PRICE_COUPLING_SQL = _PRICES + """,
hours AS (SELECT country, isp_utc, measure, avg(price) AS v FROM report_prices GROUP BY ALL)
SELECT CAST(date_trunc('month', a.isp_utc) AS DATE) AS month, a.measure, a.country AS country_a, b.country AS country_b,
  count(*) AS hours, count(*) FILTER (abs(a.v - b.v) <= 0.000001) AS equal_hours, avg(a.v - b.v) AS mean_spread,
  avg(abs(a.v - b.v)) AS mean_abs_spread,
  CASE WHEN least(max(a.v) - min(a.v), max(b.v) - min(b.v)) > 1e-9 THEN corr(a.v, b.v) END AS correlation
FROM hours a JOIN hours b ON a.measure = b.measure AND a.isp_utc = b.isp_utc AND a.country < b.country GROUP BY ALL"""
