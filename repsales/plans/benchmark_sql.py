"""Plain SQL statements of the benchmark jobs, used to test them.

Each statement runs in DuckDB over the raw tables registered as views under
their own names (``ppd_transactions``, ``hpi_payloads``, ``lookup_pages``).
They state what the Spark jobs of ``repsales.plans.benchmark`` return, in a
second engine and without the skew-safe rewrites, so a test can compare the
two row for row.
"""

from __future__ import annotations

# Cleaned sales: one row per raw row.
CLEANED_SALES_CTE = r"""
cleaned AS (
  SELECT
    regexp_replace(regexp_replace(transaction_id, '^\{', ''), '\}$', '') AS transaction_id,
    price,
    CAST(strptime(split_part(transfer_date, ' ', 1), '%Y-%m-%d') AS DATE) AS transfer_date,
    lower(postcode) AS postcode,
    CASE lower(property_type) WHEN 'd' THEN 'detached' WHEN 's' THEN 'semi-detached'
      WHEN 't' THEN 'terraced' WHEN 'f' THEN 'flat/maisonette' WHEN 'o' THEN 'other' END AS property_type,
    lower(new_build) = 'y' AS new_build,
    lower(tenure) AS tenure, lower(paon) AS paon, lower(saon) AS saon, lower(street) AS street,
    lower(locality) AS locality, town_city, lower(district) AS district, lower(county) AS county,
    lower(ppd_category) AS ppd_category, lower(record_status) AS record_status,
    lower(paon || ', ' || saon || ', ' || street || ', ' || locality || ', ' || town_city || ', '
          || district || ', ' || postcode) AS full_address
  FROM ppd_transactions
)"""

HISTORY_CTE = r"""
history AS (
  SELECT *,
    lag(transfer_date) OVER w AS transfer_date_lag,
    lag(ppd_category) OVER w AS ppd_category_lag,
    lag(price) OVER w AS price_lag,
    lead(ppd_category) OVER w AS ppd_category_lead,
    count(*) OVER (PARTITION BY full_address) AS no_of_times_sold,
    lag(transaction_id) OVER w AS transaction_id_lag
  FROM cleaned
  WHERE full_address IS NOT NULL
  WINDOW w AS (PARTITION BY full_address ORDER BY transfer_date ASC NULLS FIRST, transaction_id ASC NULLS FIRST)
),
history_m AS (
  SELECT *, CAST(datesub('month', transfer_date_lag, transfer_date) AS BIGINT) AS months_since_last_sale
  FROM history
)"""


def candidates_cte(min_price_op: str = ">", held_op: str = ">") -> str:
    return rf"""
candidates AS (
  SELECT * FROM history_m
  WHERE ((ppd_category = 'b' AND ppd_category_lag = 'a') OR (ppd_category = 'a' AND ppd_category_lead = 'b'))
    AND price {min_price_op} 10000
    AND postcode IS NOT NULL
    AND (ppd_category = 'a' OR (ppd_category = 'b' AND transfer_date >= DATE '2013-10-01'))
    AND property_type <> 'other'
    AND no_of_times_sold > 1
    AND (ppd_category = 'a' OR (ppd_category = 'b' AND months_since_last_sale {held_op} 12))
)"""


INDEX_CTE = r"""
payload_lists AS (
  SELECT payload_id,
    CASE WHEN json_type(payload::JSON) = 'ARRAY' THEN payload::JSON
    ELSE json_extract(payload::JSON, '$."' || list_filter(json_keys(payload::JSON), lambda k:
           json_type(payload::JSON, '$."' || k || '"') = 'ARRAY'
           AND json_array_length(payload::JSON, '$."' || k || '"') > 0
           AND json_type(payload::JSON, '$."' || k || '"[0]') = 'OBJECT')[1] || '"') END AS recs
  FROM hpi_payloads
),
payload_rows AS (
  SELECT payload_id, unnest(json_extract(recs, '$[*]')) AS rec FROM payload_lists
),
index_all AS (
  SELECT
    CAST(strptime(rec -> 'ukhpi:refMonth' ->> '@value', '%Y-%m') AS DATE) AS date,
    regexp_extract(rec -> 'ukhpi:refRegion' -> 0 ->> '@id', '[^/]*$') AS region,
    CAST(rec -> 'ukhpi:housePriceIndex' ->> 0 AS DOUBLE) AS hpi,
    CAST(rec -> 'ukhpi:housePriceIndexDetached' ->> 0 AS DOUBLE) AS hpi_detached,
    CAST(rec -> 'ukhpi:housePriceIndexSemiDetached' ->> 0 AS DOUBLE) AS hpi_semidetached,
    CAST(rec -> 'ukhpi:housePriceIndexTerraced' ->> 0 AS DOUBLE) AS hpi_terraced,
    CAST(rec -> 'ukhpi:housePriceIndexFlatMaisonette' ->> 0 AS DOUBLE) AS hpi_flatmaisonette,
    CAST(rec -> 'ukhpi:housePriceIndexNewBuild' ->> 0 AS DOUBLE) AS hpi_newbuild
  FROM payload_rows
),
idx AS (
  SELECT * FROM index_all WHERE date BETWEEN DATE '1996-01-01' AND DATE '2019-12-01'
)"""

LOOKUP_CTE = r"""
lookup_table AS (
  SELECT regexp_extract(html, '(?is)(<table\b.*?</table\s*>)', 1) AS t
  FROM lookup_pages WHERE url = 'https://postcodes.example.test/uk-postcode-areas.html'
  QUALIFY row_number() OVER (ORDER BY fetched_at DESC, page_id DESC) = 1
),
lookup_rows AS (
  SELECT r.row_text, r.row_no - 2 AS row_no
  FROM lookup_table, unnest(regexp_split_to_array(t, '(?i)<tr\b')) WITH ORDINALITY AS r(row_text, row_no)
),
lookup_cells AS (
  SELECT row_no, c.cell_no - 2 AS col_no,
    trim(replace(replace(replace(replace(
      regexp_replace(regexp_replace(c.cell_text, '^[^>]*>', ''), '<[^>]*>', '', 'g'),
      '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&'), ' ' || chr(9) || chr(10) || chr(13)) AS text
  FROM lookup_rows, unnest(regexp_split_to_array(row_text, '(?i)<t[hd]\b')) WITH ORDINALITY AS c(cell_text, cell_no)
  WHERE row_no >= 0 AND c.cell_no >= 2
),
lookup_header AS (
  SELECT col_no, replace(lower(text), ' ', '_') AS name FROM lookup_cells WHERE row_no = 0
),
lookup AS (
  SELECT max(CASE WHEN h.name = 'postcode_area' THEN lower(c.text) END) AS postcode_area,
         max(CASE WHEN h.name = 'country' THEN lower(c.text) END) AS country
  FROM lookup_cells c JOIN lookup_header h USING (col_no)
  WHERE c.row_no > 0
  GROUP BY c.row_no
)"""


def detail_cte(area_expr: str = "substr(c.postcode, 1, 2)", conservative: str | None = None) -> str:
    conservative = conservative or "(price_lag - (price - price_lag * 0.05)) / price_lag"
    return rf"""
located AS (
  SELECT c.*, coalesce(l.country, 'unknown') AS region
  FROM candidates c LEFT JOIN lookup l ON {area_expr} = l.postcode_area
),
priced AS (
  SELECT x.*,
    CASE WHEN x.new_build THEN i.hpi_newbuild
         WHEN x.property_type = 'detached' THEN i.hpi_detached
         WHEN x.property_type = 'semi-detached' THEN i.hpi_semidetached
         WHEN x.property_type = 'terraced' THEN i.hpi_terraced
         WHEN x.property_type = 'flat/maisonette' THEN i.hpi_flatmaisonette
         ELSE i.hpi END AS hpi
  FROM located x JOIN idx i ON i.region = x.region AND i.date = date_trunc('month', x.transfer_date)
),
seq AS (
  SELECT *,
    lag(hpi) OVER w AS hpi_lag,
    lag(transaction_id) OVER w AS kept_prev_id
  FROM priced
  WINDOW w AS (PARTITION BY full_address ORDER BY transfer_date ASC NULLS FIRST, transaction_id ASC NULLS FIRST)
),
ratio AS (
  SELECT * EXCLUDE (price_lag),
    price_lag AS price_lag_raw,
    CASE WHEN hpi_lag <> 0 THEN hpi / hpi_lag END AS hpi_ratio
  FROM seq
),
detail_base AS (
  SELECT *, price_lag_raw * hpi_ratio AS price_lag
  FROM ratio
  WHERE hpi_ratio IS NOT NULL AND ppd_category = 'b' AND ppd_category_lag = 'a'
),
detail AS (
  SELECT *,
    CASE WHEN price_lag <> 0 THEN (price_lag - price) / price_lag END AS fsd,
    CASE WHEN price_lag <> 0 THEN {conservative} END AS fsd_conservative
  FROM detail_base
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


ADDRESS_SALE_HISTORY_SQL = _with(CLEANED_SALES_CTE, HISTORY_CTE) + """
SELECT transaction_id, price, transfer_date, postcode, property_type, new_build, tenure, paon, saon,
  street, locality, town_city, district, county, ppd_category, record_status, full_address,
  transfer_date_lag, ppd_category_lag, price_lag, ppd_category_lead, no_of_times_sold, months_since_last_sale
FROM history_m"""

REPEAT_SALE_CANDIDATES_SQL = _with(CLEANED_SALES_CTE, HISTORY_CTE, candidates_cte()) + """
SELECT transaction_id, price, transfer_date, postcode, property_type, new_build, tenure, paon, saon,
  street, locality, town_city, district, county, ppd_category, record_status, full_address,
  transfer_date_lag, ppd_category_lag, price_lag, ppd_category_lead, no_of_times_sold, months_since_last_sale
FROM candidates"""

PREPARE_INDEX_SQL = _with(INDEX_CTE) + "\nSELECT * FROM idx"

PREPARE_POSTCODE_LOOKUP_SQL = _with(LOOKUP_CTE) + "\nSELECT postcode_area, country FROM lookup"

_DETAIL_COLUMNS = """transaction_id, full_address, region, property_type, new_build, transfer_date,
  transfer_date_lag, months_since_last_sale, price, price_lag, hpi, hpi_lag, hpi_ratio, fsd, fsd_conservative"""

_BASE = (CLEANED_SALES_CTE, HISTORY_CTE)

DISCOUNT_DETAIL_SQL = _with(*_BASE, candidates_cte(), INDEX_CTE, LOOKUP_CTE, detail_cte()) + f"""
SELECT {_DETAIL_COLUMNS} FROM detail"""

_SUMMARY = """
SELECT region, avg(fsd) AS fsd, avg(fsd_conservative) AS fsd_conservative
FROM detail WHERE fsd {op} 0{extra} GROUP BY region"""

DISCOUNT_BENCHMARK_SQL = _with(*_BASE, candidates_cte(), INDEX_CTE, LOOKUP_CTE, detail_cte()) + _SUMMARY.format(
    op=">", extra=""
)

DISCOUNT_BENCHMARK_ALIGNED_PAIRS_SQL = _with(
    *_BASE, candidates_cte(), INDEX_CTE, LOOKUP_CTE, detail_cte()
) + _SUMMARY.format(op=">", extra=" AND transaction_id_lag = kept_prev_id")

DISCOUNT_BENCHMARK_LETTER_AREAS_SQL = _with(
    *_BASE, candidates_cte(), INDEX_CTE, LOOKUP_CTE, detail_cte("regexp_extract(lower(c.postcode), '^[a-z]+', 0)")
) + _SUMMARY.format(op=">", extra="")

DISCOUNT_BENCHMARK_INCLUSIVE_BOUNDS_SQL = _with(
    *_BASE, candidates_cte(">=", ">="), INDEX_CTE, LOOKUP_CTE, detail_cte()
) + _SUMMARY.format(op=">=", extra="")

DISCOUNT_BENCHMARK_REDUCED_BENCHMARK_SQL = _with(
    *_BASE, candidates_cte(), INDEX_CTE, LOOKUP_CTE, detail_cte(conservative="1 - price / (0.95 * price_lag)")
) + _SUMMARY.format(op=">", extra="")

CHECK_JOIN_CARDINALITY_SQL = _with(INDEX_CTE, LOOKUP_CTE) + """
SELECT 'lookup' AS side, postcode_area AS key, count(*) AS rows FROM lookup GROUP BY postcode_area HAVING count(*) > 1
UNION ALL
SELECT 'index', region || '|' || strftime(date, '%Y-%m-%d'), count(*) FROM idx GROUP BY region, date HAVING count(*) > 1"""

SORT_SALE_HISTORY_SQL = _with(CLEANED_SALES_CTE) + """
SELECT transaction_id, full_address, transfer_date, ppd_category, price FROM cleaned
ORDER BY full_address ASC NULLS FIRST, transfer_date ASC NULLS FIRST, transaction_id ASC NULLS FIRST"""
