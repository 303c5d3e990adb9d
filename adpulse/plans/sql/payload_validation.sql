-- Per (network, account, report_date): fetch count and the latest fetch's pages, repeats and status.
WITH pg AS (
  SELECT *,
    CASE WHEN NOT json_valid(body) THEN 'malformed'
         WHEN network = 'digital_turbine' AND coalesce(json_type(body, '$.performance'), '') NOT IN ('ARRAY', 'OBJECT') THEN 'no_records_key'
         WHEN network <> 'digital_turbine' AND coalesce(json_type(body, '$.data'), '') <> 'ARRAY' THEN 'no_records_key'
    END AS bad
  FROM report_payloads
), counted AS (
  SELECT *,
    CASE WHEN bad IS NOT NULL THEN 0
         WHEN network = 'digital_turbine' AND json_type(body, '$.performance') = 'OBJECT' THEN 1
         WHEN network = 'digital_turbine' THEN json_array_length(body, '$.performance')
         ELSE json_array_length(body, '$.data') END AS n
  FROM pg
), per_page AS (
  SELECT network, account, report_date, fetched_at, page, count(*) AS copies,
         max(CASE WHEN bad = 'malformed' THEN 1 ELSE 0 END) AS malformed,
         max(CASE WHEN bad = 'no_records_key' THEN 1 ELSE 0 END) AS no_key,
         arg_min(n, delivery_id) AS records
  FROM counted GROUP BY ALL
), per_fetch AS (
  SELECT network, account, report_date, fetched_at, count(*) AS pages, CAST(sum(copies) - count(*) AS BIGINT) AS duplicate_pages,
         max(malformed) AS malformed, max(no_key) AS no_key, sum(records) AS records
  FROM per_page GROUP BY ALL
), ranked AS (
  SELECT *, count(*) OVER (PARTITION BY network, account, report_date) AS fetches,
         row_number() OVER (PARTITION BY network, account, report_date ORDER BY fetched_at DESC) AS rn
  FROM per_fetch
)
SELECT network, account, report_date, fetches, fetched_at AS latest_fetched_at, pages, duplicate_pages,
       CASE WHEN malformed = 1 THEN 'malformed' WHEN no_key = 1 THEN 'no_records_key'
            WHEN records = 0 THEN 'empty' ELSE 'ok' END AS status,
       CASE WHEN malformed = 0 AND no_key = 0 AND records > 0 THEN CAST(records AS BIGINT) END AS records
FROM ranked WHERE rn = 1
