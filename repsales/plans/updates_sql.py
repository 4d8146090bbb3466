"""Plain SQL statements of the change-file jobs, used to test them.

DuckDB over the raw tables registered as views under their names; the
change lines are split with a regular expression and validated with the same
rules as ``repsales.operators.updates``.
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

_FIELD = r'"(?:[^"]|"")*"|[^,"]*'

PARSED_LINES_CTE = rf"""
split_lines AS (
  SELECT line_id, file_name, landed_at, line,
    regexp_full_match(line, '(?:{_FIELD})(?:,(?:{_FIELD}))*') AS well_formed,
    list_transform(regexp_extract_all(line, '(?:^|,)({_FIELD})', 1), lambda f:
      CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') WHEN f = '' THEN NULL ELSE f END) AS f
  FROM ppd_update_lines
),
fields AS (
  SELECT line_id, file_name, landed_at, line, well_formed, len(f) AS n,
    f[1] AS transaction_id, f[2] AS price, f[3] AS transfer_date, f[4] AS postcode, f[5] AS property_type,
    f[6] AS new_build, f[7] AS tenure, f[8] AS paon, f[9] AS saon, f[10] AS street, f[11] AS locality,
    f[12] AS town_city, f[13] AS district, f[14] AS county, f[15] AS ppd_category, f[16] AS record_status
  FROM split_lines
),
parsed AS (
  SELECT *,
    well_formed AND n = 16 AND coalesce(transaction_id, '') <> ''
    AND (price IS NULL OR (regexp_full_match(price, '-?[0-9]+') AND TRY_CAST(price AS BIGINT) IS NOT NULL))
    AND (transfer_date IS NULL OR (regexp_full_match(split_part(transfer_date, ' ', 1), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         AND try_strptime(split_part(transfer_date, ' ', 1), '%Y-%m-%d') IS NOT NULL))
    AND coalesce(upper(record_status) IN ('A', 'C', 'D'), false) AS valid
  FROM fields
),
changes AS (
  SELECT line_id, file_name, landed_at, transaction_id, CAST(price AS BIGINT) AS price, transfer_date, postcode,
    property_type, new_build, tenure, paon, saon, street, locality, town_city, district, county, ppd_category,
    record_status
  FROM parsed WHERE valid
)"""

_SALE_FIELDS = """price, transfer_date, postcode, property_type, new_build, tenure, paon, saon, street, locality,
  town_city, district, county, ppd_category, record_status"""

_CLEAN_ID = r"regexp_replace(regexp_replace(transaction_id, '^\{', ''), '\}$', '')"


def _merged_cte(change_filter: str = "") -> str:
    return rf"""
base_rows AS (
  SELECT {_CLEAN_ID} AS transaction_id, any_value(price) AS price, any_value(transfer_date) AS transfer_date,
    any_value(postcode) AS postcode, any_value(property_type) AS property_type, any_value(new_build) AS new_build,
    any_value(tenure) AS tenure, any_value(paon) AS paon, any_value(saon) AS saon, any_value(street) AS street,
    any_value(locality) AS locality, any_value(town_city) AS town_city, any_value(district) AS district,
    any_value(county) AS county, any_value(ppd_category) AS ppd_category, any_value(record_status) AS record_status
  FROM ppd_transactions GROUP BY 1
),
deciding AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT {_CLEAN_ID} AS transaction_id, {_SALE_FIELDS},
      row_number() OVER (PARTITION BY {_CLEAN_ID} ORDER BY file_name DESC, landed_at DESC, line_id DESC) AS rn
    FROM changes {change_filter}
  ) WHERE rn = 1
),
merged AS (
  SELECT transaction_id, {_SALE_FIELDS} FROM deciding WHERE upper(record_status) <> 'D'
  UNION ALL
  SELECT b.* FROM base_rows b WHERE NOT EXISTS (SELECT 1 FROM deciding d WHERE d.transaction_id = b.transaction_id)
)"""


INGEST_UPDATE_FILES_SQL = _with(PARSED_LINES_CTE) + "\nSELECT * FROM changes"

UPDATE_FILE_AUDIT_SQL = _with(PARSED_LINES_CTE) + """
, per AS (
  SELECT file_name, landed_at, count(*) AS lines,
    count(*) FILTER (WHERE valid AND upper(record_status) = 'A') AS added,
    count(*) FILTER (WHERE valid AND upper(record_status) = 'C') AS changed,
    count(*) FILTER (WHERE valid AND upper(record_status) = 'D') AS deleted,
    count(*) FILTER (WHERE NOT valid) AS malformed
  FROM parsed GROUP BY 1, 2
)
SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY landed_at) > 1 AS redelivery FROM per"""

APPLY_MONTHLY_UPDATES_SQL = _with(PARSED_LINES_CTE, _merged_cte()) + "\nSELECT * FROM merged"

TRANSACTIONS_AS_OF_SQL = _with(
    PARSED_LINES_CTE, _merged_cte("WHERE landed_at <= TIMESTAMP '2022-06-30 23:59:59'")
) + "\nSELECT * FROM merged"

REGISTRATION_LAG_REPORT_SQL = _with(PARSED_LINES_CTE) + rf"""
, firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT {_CLEAN_ID} AS id, file_name, transfer_date,
      row_number() OVER (PARTITION BY {_CLEAN_ID} ORDER BY landed_at, file_name, line_id) AS rn
    FROM changes WHERE upper(record_status) = 'A' AND transfer_date IS NOT NULL
  ) WHERE rn = 1
),
dated AS (
  SELECT CAST(strptime(regexp_extract(file_name, '(\d{{4}}-\d{{2}})\.csv$', 1), '%Y-%m') AS DATE) AS period,
    CAST(strptime(split_part(transfer_date, ' ', 1), '%Y-%m-%d') AS DATE) AS td
  FROM firsts
)
SELECT period, CAST((year(period) * 12 + month(period)) - (year(td) * 12 + month(td)) AS BIGINT) AS lag_months,
  count(*) AS sales
FROM dated GROUP BY 1, 2"""

SALE_CHANGE_HISTORY_SQL = _with(PARSED_LINES_CTE, _merged_cte()) + rf"""
, v0 AS (
  SELECT transaction_id, 'base' AS status, CAST(NULL AS TIMESTAMP) AS valid_from, '' AS f, {_SALE_FIELDS}
  FROM base_rows
),
vn AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT {_CLEAN_ID} AS transaction_id, upper(record_status) AS status,
      min(landed_at) OVER (PARTITION BY {_CLEAN_ID}, file_name) AS valid_from, file_name AS f, {_SALE_FIELDS},
      row_number() OVER (PARTITION BY {_CLEAN_ID}, file_name ORDER BY landed_at, line_id) AS rn
    FROM changes
  ) WHERE rn = 1
),
allv AS (SELECT * FROM v0 UNION ALL SELECT * FROM vn)
SELECT transaction_id,
  CAST(row_number() OVER w - max(CASE WHEN status = 'base' THEN 1 ELSE 0 END) OVER (PARTITION BY transaction_id) AS BIGINT) AS version,
  status, valid_from, lead(valid_from) OVER w AS valid_to, {_SALE_FIELDS}
FROM allv
WINDOW w AS (PARTITION BY transaction_id ORDER BY f)"""

REFRESH_BENCHMARK_AFTER_UPDATES_SQL = _with(
    PARSED_LINES_CTE,
    _merged_cte(),
    CLEANED_SALES_CTE.replace("FROM ppd_transactions", "FROM merged"),
    HISTORY_CTE,
    candidates_cte(),
    INDEX_CTE,
    LOOKUP_CTE,
    detail_cte(),
) + """
SELECT region, avg(fsd) AS fsd, avg(fsd_conservative) AS fsd_conservative FROM detail WHERE fsd > 0 GROUP BY region"""

STREAM_MONTHLY_REGISTRATIONS_SQL = _with(PARSED_LINES_CTE, LOOKUP_CTE) + rf"""
, adds AS (
  SELECT DISTINCT {_CLEAN_ID} AS id,
    CAST(date_trunc('month', strptime(split_part(transfer_date, ' ', 1), '%Y-%m-%d')) AS DATE) AS month,
    coalesce(l.country, 'unknown') AS region, price
  FROM changes c LEFT JOIN lookup l ON substr(lower(c.postcode), 1, 2) = l.postcode_area
  WHERE upper(record_status) = 'A' AND transfer_date IS NOT NULL
)
SELECT month, region, count(*) AS sales, sum(price) AS total_price FROM adds GROUP BY 1, 2"""
