"""Plain SQL statements of the jobs that compare forced sale prices, used to test them."""

from __future__ import annotations

from repsales.plans.benchmark_sql import (
    CLEANED_SALES_CTE,
    HISTORY_CTE,
    INDEX_CTE,
    LOOKUP_CTE,
    _with,
    candidates_cte,
    detail_cte,
)

COMPARABLE_SALES_DISCOUNT_SQL = _with(CLEANED_SALES_CTE) + """
, sales AS (SELECT DISTINCT * FROM cleaned WHERE price > 10000 AND property_type <> 'other')
SELECT s.transaction_id, s.transfer_date, s.price, count(c.price) AS comparables, median(c.price) AS median_price,
  (median(c.price) - s.price) / median(c.price) AS discount
FROM sales s LEFT JOIN sales c
  ON c.ppd_category = 'a' AND c.property_type = s.property_type
  AND c.district = s.district AND c.county = s.county AND s.district <> '' AND s.county <> ''
  AND c.transfer_date < date_trunc('month', s.transfer_date)
  AND c.transfer_date >= date_trunc('month', s.transfer_date) - INTERVAL 12 MONTH
WHERE s.ppd_category = 'b' AND s.transfer_date >= DATE '2013-10-01'
GROUP BY 1, 2, 3"""


def _level(alias: str, new_build: str, property_type: str) -> str:
    return f"""CASE WHEN {new_build} THEN {alias}.hpi_newbuild
    WHEN {property_type} = 'detached' THEN {alias}.hpi_detached
    WHEN {property_type} = 'semi-detached' THEN {alias}.hpi_semidetached
    WHEN {property_type} = 'terraced' THEN {alias}.hpi_terraced
    WHEN {property_type} = 'flat/maisonette' THEN {alias}.hpi_flatmaisonette ELSE {alias}.hpi END"""


DISCOUNT_AGAINST_STANDARD_RESALES_SQL = _with(CLEANED_SALES_CTE, HISTORY_CTE, INDEX_CTE, LOOKUP_CTE) + f"""
, typed AS (
  SELECT *, lag(property_type) OVER w AS property_type_lag, lag(new_build) OVER w AS new_build_lag
  FROM history_m
  WINDOW w AS (PARTITION BY full_address ORDER BY transfer_date ASC NULLS FIRST, transaction_id ASC NULLS FIRST)
),
levels AS (
  SELECT coalesce(l.country, 'unknown') AS region, t.ppd_category, t.price, t.price_lag,
    {_level('i', 't.new_build', 't.property_type')} AS level, {_level('j', 't.new_build_lag', 't.property_type_lag')} AS level_lag
  FROM typed t LEFT JOIN lookup l ON substr(t.postcode, 1, 2) = l.postcode_area
  JOIN idx i ON i.region = coalesce(l.country, 'unknown') AND i.date = date_trunc('month', t.transfer_date)
  JOIN idx j ON j.region = i.region AND j.date = date_trunc('month', t.transfer_date_lag)
  WHERE t.ppd_category_lag = 'a' AND t.ppd_category IN ('a', 'b') AND t.months_since_last_sale > 12
    AND t.transfer_date >= DATE '2013-10-01' AND t.price > 10000 AND t.price_lag > 10000
    AND t.property_type <> 'other' AND t.property_type_lag <> 'other'
),
pairs AS (
  SELECT region, ppd_category, 1 - price / (price_lag * (level / level_lag)) AS discount
  FROM levels WHERE level <> 0 AND level_lag <> 0
)
SELECT region, count(*) FILTER (ppd_category = 'b') AS forced_pairs, count(*) FILTER (ppd_category = 'a') AS standard_pairs,
  avg(discount) FILTER (ppd_category = 'b' AND discount > 0) AS forced_discount,
  avg(discount) FILTER (ppd_category = 'a' AND discount > 0) AS standard_discount,
  forced_discount - standard_discount AS excess
FROM pairs GROUP BY 1"""

FORCED_SALE_PRICE_BACKTEST_SQL = _with(
    CLEANED_SALES_CTE, HISTORY_CTE, candidates_cte(), INDEX_CTE, LOOKUP_CTE, detail_cte()
) + """
, pairs AS (SELECT region, year(transfer_date) AS year, price, price_lag, fsd FROM detail WHERE fsd > 0),
rates AS (
  SELECT y.region, y.year, avg(p.fsd) AS rate
  FROM (SELECT DISTINCT region, year FROM pairs) y JOIN pairs p ON p.region = y.region AND p.year < y.year
  GROUP BY 1, 2
),
errors AS (
  SELECT p.region, p.year, r.rate, (p.price_lag * (1 - r.rate) - p.price) / p.price AS error
  FROM pairs p JOIN rates r ON r.region = p.region AND r.year = p.year
)
SELECT region, year, count(*) AS pairs, any_value(rate) AS rate, median(error) AS median_error,
  median(abs(error)) AS median_absolute_error
FROM errors GROUP BY 1, 2"""
