"""Plain SQL statements of the report jobs, used to test them.

Like ``benchmark_sql``, each statement runs in DuckDB over the raw tables
registered as views under their own names and states, with ordinary window
functions and exact aggregates, what the corresponding Spark job returns.
"""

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

# Deduplicated raw sales (one row per cleaned id) and the same rows cleaned.
DEDUP_CTE = r"""
dedup AS (
  SELECT regexp_replace(regexp_replace(transaction_id, '^\{', ''), '\}$', '') AS transaction_id,
    any_value(price) AS price, any_value(transfer_date) AS transfer_date, any_value(postcode) AS postcode,
    any_value(property_type) AS property_type, any_value(new_build) AS new_build, any_value(tenure) AS tenure,
    any_value(paon) AS paon, any_value(saon) AS saon, any_value(street) AS street,
    any_value(locality) AS locality, any_value(town_city) AS town_city, any_value(district) AS district,
    any_value(county) AS county, any_value(ppd_category) AS ppd_category,
    any_value(record_status) AS record_status, count(*) AS copies
  FROM ppd_transactions GROUP BY 1
),
dsales AS (
  SELECT transaction_id, price,
    CAST(strptime(split_part(transfer_date, ' ', 1), '%Y-%m-%d') AS DATE) AS transfer_date,
    lower(postcode) AS postcode,
    CASE lower(property_type) WHEN 'd' THEN 'detached' WHEN 's' THEN 'semi-detached'
      WHEN 't' THEN 'terraced' WHEN 'f' THEN 'flat/maisonette' WHEN 'o' THEN 'other' END AS property_type,
    lower(new_build) = 'y' AS new_build, lower(street) AS street, town_city,
    lower(ppd_category) AS ppd_category
  FROM dedup
),
rsales AS (
  SELECT s.*, coalesce(l.country, 'unknown') AS region
  FROM dsales s LEFT JOIN lookup l ON substr(s.postcode, 1, 2) = l.postcode_area
)"""

_DETAIL = (CLEANED_SALES_CTE, HISTORY_CTE, candidates_cte(), INDEX_CTE, LOOKUP_CTE, detail_cte())

DEDUPLICATE_TRANSACTIONS_SQL = _with(LOOKUP_CTE, DEDUP_CTE) + "\nSELECT * FROM dedup"

DUPLICATE_SALE_ROWS_SQL = """
SELECT transaction_id, count(*) AS copies FROM ppd_transactions GROUP BY 1 HAVING count(*) > 1"""

TIMES_SOLD_DISTRIBUTION_SQL = _with(CLEANED_SALES_CTE) + """
SELECT times_sold, count(*) AS addresses FROM (
  SELECT full_address, count(*) AS times_sold FROM cleaned WHERE full_address IS NOT NULL GROUP BY 1
) GROUP BY 1"""

ADDRESS_SUMMARY_SQL = _with(CLEANED_SALES_CTE) + """
SELECT full_address, count(*) AS sales, count(*) FILTER (WHERE ppd_category = 'b') AS b_sales,
  min(transfer_date) AS first_date, max(transfer_date) AS last_date,
  arg_max({'p': price}, (transfer_date IS NOT NULL, transfer_date, transaction_id)).p AS last_price
FROM cleaned WHERE full_address IS NOT NULL GROUP BY 1"""

SAME_DAY_RESALES_SQL = _with(CLEANED_SALES_CTE) + """
SELECT full_address, transfer_date, count(DISTINCT transaction_id) AS sales, count(*) AS rows
FROM cleaned WHERE full_address IS NOT NULL AND transfer_date IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT transaction_id) >= 2"""

MONTHLY_SALES_BY_REGION_SQL = _with(LOOKUP_CTE, DEDUP_CTE) + """
SELECT region, CAST(date_trunc('month', transfer_date) AS DATE) AS month, ppd_category,
  count(*) AS sales, sum(price) AS total_price
FROM rsales WHERE transfer_date IS NOT NULL GROUP BY 1, 2, 3"""

MEDIAN_PRICE_BY_REGION_YEAR_SQL = _with(LOOKUP_CTE, DEDUP_CTE) + """
SELECT region, year(transfer_date) AS year, property_type, count(*) AS sales,
  CAST(median(price) AS DOUBLE) AS median_price
FROM rsales WHERE price IS NOT NULL AND transfer_date IS NOT NULL GROUP BY 1, 2, 3"""

TOP_STREETS_BY_TOWN_SQL = _with(LOOKUP_CTE, DEDUP_CTE) + """
SELECT town, street, rank, sales FROM (
  SELECT upper(town_city) AS town, street, count(*) AS sales,
    row_number() OVER (PARTITION BY upper(town_city) ORDER BY count(*) DESC, street ASC NULLS FIRST) AS rank
  FROM dsales WHERE street IS NULL OR street <> '' GROUP BY 1, 2
) WHERE rank <= 5"""

DISCOUNT_SUMMARY_WITH_COUNTS_SQL = _with(*_DETAIL) + """
SELECT region, count(*) AS pairs, count(*) FILTER (WHERE fsd > 0) AS positive,
  count(*) FILTER (WHERE fsd = 0) AS zero, count(*) FILTER (WHERE fsd < 0) AS negative,
  avg(fsd) FILTER (WHERE fsd > 0) AS fsd_positive,
  avg(fsd_conservative) FILTER (WHERE fsd > 0) AS fsd_conservative_positive,
  avg(fsd) AS fsd_all
FROM detail GROUP BY region"""

DISCOUNT_BY_REGION_YEAR_SQL = _with(*_DETAIL) + """
SELECT region, year(transfer_date) AS year, count(*) AS pairs, avg(fsd) AS fsd,
  avg(fsd_conservative) AS fsd_conservative
FROM detail WHERE fsd > 0 GROUP BY 1, 2"""

DISCOUNT_HISTOGRAM_BY_REGION_SQL = _with(*_DETAIL) + """
SELECT region, CAST(floor(fsd / 0.05) AS BIGINT) AS bucket, count(*) AS pairs
FROM detail WHERE fsd IS NOT NULL GROUP BY 1, 2"""

DISCOUNT_ROLLING_12M_BY_REGION_SQL = _with(*_DETAIL) + """
, monthly AS (
  SELECT region, CAST(date_trunc('month', transfer_date) AS DATE) AS month, count(*) AS n, sum(fsd) AS s
  FROM detail WHERE fsd > 0 GROUP BY 1, 2
)
SELECT a.region, a.month, sum(b.n) AS pairs, sum(b.s) / sum(b.n) AS fsd
FROM monthly a JOIN monthly b ON a.region = b.region
  AND b.month > a.month - INTERVAL 12 MONTH AND b.month <= a.month
GROUP BY 1, 2"""

EXCLUDED_DISCOUNT_PAIRS_SQL = _with(*_DETAIL) + """
SELECT transaction_id, region, price, price_lag, fsd,
  CASE WHEN fsd IS NULL THEN 'null' WHEN fsd = 0 THEN 'zero' ELSE 'negative' END AS reason
FROM detail WHERE fsd IS NULL OR fsd <= 0"""

DISCOUNT_RANK_WITHIN_REGION_SQL = _with(*_DETAIL) + """
SELECT transaction_id, region, fsd, rank, CASE WHEN n = 1 THEN 0.0 ELSE (rank - 1) / (n - 1) END AS pct_rank
FROM (
  SELECT transaction_id, region, fsd, rank() OVER (PARTITION BY region ORDER BY fsd DESC) AS rank,
    count(*) OVER (PARTITION BY region) AS n
  FROM detail WHERE fsd IS NOT NULL
)"""

INDEX_SERIES_LONG_SQL = _with(INDEX_CTE) + """
SELECT region, date, series, level FROM (
  UNPIVOT idx ON hpi, hpi_detached, hpi_semidetached, hpi_terraced, hpi_flatmaisonette, hpi_newbuild
  INTO NAME series VALUE level
) WHERE level IS NOT NULL"""

INDEX_REBASED_SQL = _with(INDEX_CTE) + """
, long AS (
  SELECT region, date, series, level FROM (
    UNPIVOT idx ON hpi, hpi_detached, hpi_semidetached, hpi_terraced, hpi_flatmaisonette, hpi_newbuild
    INTO NAME series VALUE level
  ) WHERE level IS NOT NULL
)
SELECT a.region, a.date, a.series, 100 * a.level / nullif(b.level, 0) AS rebased
FROM long a LEFT JOIN long b ON a.region = b.region AND a.series = b.series AND b.date = DATE '2005-01-01'"""

INDEX_SLICE_SQL = _with(INDEX_CTE) + """
SELECT * FROM index_all
WHERE date BETWEEN DATE '2005-01-01' AND DATE '2009-12-01' AND region IN ('england', 'wales')"""

_HIST = (CLEANED_SALES_CTE, HISTORY_CTE, LOOKUP_CTE)

REPEAT_SALE_PAIRS_SQL = _with(CLEANED_SALES_CTE, HISTORY_CTE) + """
SELECT transaction_id, full_address, transfer_date_lag, transfer_date, ppd_category_lag, ppd_category,
  price_lag, price, months_since_last_sale,
  CASE WHEN price > 0 AND price_lag > 0 THEN ln(price / price_lag) END AS log_return
FROM history_m WHERE ppd_category_lag IS NOT NULL"""

HOLDING_PERIOD_DISTRIBUTION_SQL = _with(*_HIST) + """
SELECT coalesce(l.country, 'unknown') AS region, CAST(floor(months_since_last_sale / 12) AS BIGINT) AS held_years,
  count(*) AS pairs
FROM history_m h LEFT JOIN lookup l ON substr(h.postcode, 1, 2) = l.postcode_area
WHERE months_since_last_sale IS NOT NULL GROUP BY 1, 2"""

CATEGORY_B_SHARE_BY_REGION_MONTH_SQL = _with(LOOKUP_CTE, DEDUP_CTE) + """
SELECT region, CAST(date_trunc('month', transfer_date) AS DATE) AS month, count(*) AS sales,
  count(*) FILTER (WHERE ppd_category = 'b') AS b_sales,
  count(*) FILTER (WHERE ppd_category = 'b') / count(*) AS b_share
FROM rsales WHERE transfer_date IS NOT NULL GROUP BY 1, 2"""

NEW_BUILD_SHARE_BY_REGION_YEAR_SQL = _with(LOOKUP_CTE, DEDUP_CTE) + """
SELECT region, year(transfer_date) AS year, count(*) AS sales, count(*) FILTER (WHERE new_build) AS new_builds,
  count(*) FILTER (WHERE new_build) / count(*) AS share
FROM rsales WHERE transfer_date IS NOT NULL GROUP BY 1, 2"""

LOOKUP_AREA_COVERAGE_SQL = _with(LOOKUP_CTE, DEDUP_CTE) + """
SELECT a.area, a.sales, l.country FROM (
  SELECT substr(postcode, 1, 2) AS area, count(*) AS sales FROM dsales WHERE postcode IS NOT NULL GROUP BY 1
) a LEFT JOIN lookup l ON a.area = l.postcode_area"""

PROPERTY_TYPE_CHANGES_SQL = _with(CLEANED_SALES_CTE) + """
SELECT full_address, count(DISTINCT property_type) AS types, list_sort(list_distinct(list(property_type))) AS type_list
FROM cleaned WHERE full_address IS NOT NULL AND property_type IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT property_type) >= 2"""

DISCOUNT_BY_PROPERTY_TYPE_SQL = _with(*_DETAIL) + """
SELECT region, property_type, new_build, count(*) AS pairs, avg(fsd) AS fsd,
  avg(fsd_conservative) AS fsd_conservative
FROM detail WHERE fsd > 0 GROUP BY 1, 2, 3"""

DISCOUNT_BY_HOLDING_PERIOD_SQL = _with(*_DETAIL) + """
SELECT region, CAST(floor(months_since_last_sale / 12) AS BIGINT) AS held_years, count(*) AS pairs, avg(fsd) AS fsd
FROM detail WHERE fsd > 0 GROUP BY 1, 2"""

DISCOUNT_BY_PRICE_BAND_SQL = _with(*_DETAIL) + """
SELECT region,
  CASE WHEN price_lag < 100000 THEN 'under 100k' WHEN price_lag < 250000 THEN '100k-250k'
       WHEN price_lag < 500000 THEN '250k-500k' WHEN price_lag < 1000000 THEN '500k-1m'
       ELSE '1m and over' END AS band,
  count(*) AS pairs, avg(fsd) AS fsd
FROM detail WHERE fsd > 0 GROUP BY 1, 2"""

DISCOUNT_BY_POSTCODE_AREA_SQL = _with(*_DETAIL) + """
SELECT region, substr(lower(postcode), 1, 2) AS area, count(*) AS pairs, avg(fsd) AS fsd,
  avg(fsd_conservative) AS fsd_conservative
FROM detail WHERE fsd > 0 GROUP BY 1, 2"""

UNMATCHED_CANDIDATE_SALES_SQL = _with(CLEANED_SALES_CTE, HISTORY_CTE, candidates_cte(), INDEX_CTE, LOOKUP_CTE) + """
, located AS (
  SELECT c.*, coalesce(l.country, 'unknown') AS region
  FROM candidates c LEFT JOIN lookup l ON substr(c.postcode, 1, 2) = l.postcode_area
)
SELECT transaction_id, full_address, postcode, transfer_date, region,
  CASE WHEN region = 'unknown' THEN 'unknown_region' ELSE 'no_index_month' END AS reason
FROM located x
WHERE NOT EXISTS (SELECT 1 FROM idx i WHERE i.region = x.region AND i.date = date_trunc('month', x.transfer_date))"""

INDEX_ANNUAL_CHANGE_SQL = _with(INDEX_CTE) + """
, long AS (
  SELECT region, date, series, level FROM (
    UNPIVOT idx ON hpi, hpi_detached, hpi_semidetached, hpi_terraced, hpi_flatmaisonette, hpi_newbuild
    INTO NAME series VALUE level
  ) WHERE level IS NOT NULL
)
SELECT a.region, a.date, a.series, a.level, a.level / nullif(b.level, 0) - 1 AS annual_change
FROM long a LEFT JOIN long b ON a.region = b.region AND a.series = b.series
  AND b.date = CAST(a.date - INTERVAL 12 MONTH AS DATE)"""

INDEX_COVERAGE_GAPS_SQL = _with(INDEX_CTE) + """
, grid AS (
  SELECT r.region, s.series, CAST(m.date AS DATE) AS date
  FROM (SELECT DISTINCT region FROM idx) r,
       (SELECT unnest(['hpi', 'hpi_detached', 'hpi_semidetached', 'hpi_terraced', 'hpi_flatmaisonette',
                       'hpi_newbuild']) AS series) s,
       (SELECT unnest(generate_series(DATE '1996-01-01', DATE '2019-12-01', INTERVAL 1 MONTH)) AS date) m
),
long AS (
  SELECT region, date, series FROM (
    UNPIVOT idx ON hpi, hpi_detached, hpi_semidetached, hpi_terraced, hpi_flatmaisonette, hpi_newbuild
    INTO NAME series VALUE level
  ) WHERE level IS NOT NULL
)
SELECT g.region, g.series, g.date FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM long l WHERE l.region = g.region AND l.series = g.series AND l.date = g.date)"""

_RAW_AS_TEXT = ", ".join(
    f"CAST({c} AS VARCHAR) AS {c}"
    for c in [
        "transaction_id", "price", "transfer_date", "postcode", "property_type", "new_build", "tenure", "paon",
        "saon", "street", "locality", "town_city", "district", "county", "ppd_category", "record_status",
    ]
)

SALES_DATA_PROFILE_SQL = f"""
WITH raw_text AS (SELECT {_RAW_AS_TEXT} FROM ppd_transactions)
SELECT "column", count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS nulls,
  count(*) FILTER (WHERE value = '') AS empty, count(DISTINCT value) AS "distinct"
FROM raw_text UNPIVOT INCLUDE NULLS (value FOR "column" IN (
  transaction_id, price, transfer_date, postcode, property_type, new_build, tenure, paon, saon, street,
  locality, town_city, district, county, ppd_category, record_status))
GROUP BY 1"""

ADDRESS_VARIANTS_SQL = _with(CLEANED_SALES_CTE) + r"""
SELECT variant_key, count(DISTINCT full_address) AS variants, count(*) AS sales FROM (
  SELECT full_address, trim(regexp_replace(full_address, '\s+', ' ', 'g'), ' ') AS variant_key
  FROM cleaned WHERE full_address IS NOT NULL
) GROUP BY 1 HAVING count(DISTINCT full_address) >= 2"""

_SERIES_OF = """CASE WHEN {nb} THEN 'hpi_newbuild' WHEN {pt} = 'detached' THEN 'hpi_detached'
    WHEN {pt} = 'semi-detached' THEN 'hpi_semidetached' WHEN {pt} = 'terraced' THEN 'hpi_terraced'
    WHEN {pt} = 'flat/maisonette' THEN 'hpi_flatmaisonette' ELSE 'hpi' END"""

_LEVELS_CTE = """
levels AS (
  SELECT region, date, series, level FROM (
    UNPIVOT idx ON hpi, hpi_detached, hpi_semidetached, hpi_terraced, hpi_flatmaisonette, hpi_newbuild
    INTO NAME series VALUE level
  ) WHERE level IS NOT NULL
)"""

INDEXED_VALUE_ESTIMATE_SQL = _with(CLEANED_SALES_CTE, INDEX_CTE, LOOKUP_CTE, _LEVELS_CTE) + f"""
, last_sale AS (
  SELECT full_address, s.price, s.transfer_date, s.postcode, s.new_build, s.property_type FROM (
    SELECT full_address, arg_max({{'price': price, 'transfer_date': transfer_date, 'postcode': postcode,
      'new_build': new_build, 'property_type': property_type}},
      (transfer_date IS NOT NULL, transfer_date, transaction_id)) AS s
    FROM cleaned WHERE full_address IS NOT NULL GROUP BY 1
  )
),
located AS (
  SELECT x.*, coalesce(l.country, 'unknown') AS region,
    {_SERIES_OF.format(nb="x.new_build", pt="x.property_type")} AS series
  FROM last_sale x LEFT JOIN lookup l ON substr(x.postcode, 1, 2) = l.postcode_area
  WHERE x.price IS NOT NULL AND x.transfer_date IS NOT NULL
)
SELECT x.full_address, x.region, x.transfer_date, x.price, x.series, x.price * t.level / s.level AS value
FROM located x
JOIN levels s ON s.region = x.region AND s.series = x.series AND s.date = date_trunc('month', x.transfer_date)
JOIN levels t ON t.region = x.region AND t.series = x.series AND t.date = DATE '2019-12-01'
WHERE s.level <> 0"""

INDEX_TRACKING_ERROR_SQL = _with(CLEANED_SALES_CTE, INDEX_CTE, LOOKUP_CTE, _LEVELS_CTE) + f"""
, hist AS (
  SELECT *, lag(ppd_category) OVER w AS ppd_category_lag, lag(price) OVER w AS price_lag,
    lag(transfer_date) OVER w AS transfer_date_lag, lag(new_build) OVER w AS new_build_lag,
    lag(property_type) OVER w AS property_type_lag
  FROM cleaned WHERE full_address IS NOT NULL
  WINDOW w AS (PARTITION BY full_address ORDER BY transfer_date ASC NULLS FIRST, transaction_id ASC NULLS FIRST)
),
pairs AS (
  SELECT h.*, coalesce(l.country, 'unknown') AS region,
    {_SERIES_OF.format(nb="h.new_build", pt="h.property_type")} AS series,
    {_SERIES_OF.format(nb="h.new_build_lag", pt="h.property_type_lag")} AS series_lag
  FROM hist h LEFT JOIN lookup l ON substr(h.postcode, 1, 2) = l.postcode_area
  WHERE ppd_category_lag IS NOT NULL AND price > 10000 AND price_lag > 10000
),
scored AS (
  SELECT p.region, p.transfer_date, ln(p.price / p.price_lag) AS log_return, ln(a.level / b.level) AS predicted
  FROM pairs p
  JOIN levels a ON a.region = p.region AND a.series = p.series AND a.date = date_trunc('month', p.transfer_date)
  JOIN levels b ON b.region = p.region AND b.series = p.series_lag AND b.date = date_trunc('month', p.transfer_date_lag)
  WHERE a.level <> 0 AND b.level <> 0
)
SELECT region, year(transfer_date) AS year, count(*) AS pairs, avg(log_return) AS mean_log_return,
  avg(predicted) AS mean_predicted, avg(log_return - predicted) AS mean_error
FROM scored GROUP BY 1, 2"""

HTML_FIRST_TABLES_SQL = r"""
WITH first_tables AS (
  SELECT page_id, regexp_extract(html, '(?is)(<table\b.*?</table\s*>)', 1) AS t FROM lookup_pages
),
table_rows AS (
  SELECT page_id, r.row_text, r.row_no - 2 AS row_no
  FROM first_tables, unnest(regexp_split_to_array(t, '(?i)<tr\b')) WITH ORDINALITY AS r(row_text, row_no)
  WHERE t <> ''
)
SELECT page_id, CAST(row_no AS BIGINT) AS row, CAST(c.cell_no - 2 AS BIGINT) AS col,
  trim(replace(replace(replace(replace(
    regexp_replace(regexp_replace(regexp_replace(c.cell_text, '(?is)</t(r|able)\b.*$', ''), '^[^>]*>', ''), '<[^>]*>', '', 'g'),
    '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'), ' ' || chr(9) || chr(10) || chr(13)) AS text
FROM table_rows, unnest(regexp_split_to_array(row_text, '(?i)<t[hd]\b')) WITH ORDINALITY AS c(cell_text, cell_no)
WHERE row_no >= 0 AND c.cell_no >= 2"""

# Records of every payload flattened with a recursive walk of the JSON text.
JSON_PAYLOAD_RECORDS_SQL = r"""
WITH RECURSIVE payload_lists AS (
  SELECT payload_id,
    CASE WHEN json_type(payload::JSON) = 'ARRAY' THEN payload::JSON
    ELSE json_extract(payload::JSON, '$."' || list_filter(json_keys(payload::JSON), lambda k:
           json_type(payload::JSON, '$."' || k || '"') = 'ARRAY'
           AND json_array_length(payload::JSON, '$."' || k || '"') > 0
           AND json_type(payload::JSON, '$."' || k || '"[0]') = 'OBJECT')[1] || '"') END AS recs
  FROM hpi_payloads
),
records AS (
  SELECT payload_id, CAST(r.i - 1 AS BIGINT) AS record, r.rec
  FROM payload_lists, unnest(CAST(json_extract(recs, '$[*]') AS JSON[])) WITH ORDINALITY AS r(rec, i)
),
nodes(payload_id, record, key, path, v) AS (
  SELECT payload_id, record, '', []::INTEGER[], rec FROM records
  UNION ALL
  SELECT n.payload_id, n.record, c.key, c.path, c.v
  FROM nodes n, unnest(
    CASE WHEN json_type(n.v) = 'OBJECT' THEN
      list_transform(json_keys(n.v), lambda k, i: {'key': CASE WHEN n.key = '' THEN k ELSE n.key || '_' || k END,
        'path': list_append(n.path, CAST(i AS INTEGER)),
        'v': json_extract(n.v, '$."' || replace(k, '"', '\"') || '"')})
    WHEN json_type(n.v) = 'ARRAY' AND json_array_length(n.v) = 1 THEN
      [{'key': n.key, 'path': n.path, 'v': json_extract(n.v, '$[0]')}]
    ELSE [] END) AS t(c)
)
SELECT payload_id, record, key, arg_max(CAST(v AS VARCHAR), path) AS value
FROM nodes WHERE NOT (json_type(v) = 'OBJECT' OR (json_type(v) = 'ARRAY' AND json_array_length(v) = 1)) GROUP BY 1, 2, 3
"""
