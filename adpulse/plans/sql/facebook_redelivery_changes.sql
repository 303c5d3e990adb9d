-- Spend of the first and the last good facebook fetch per (account, report_date) with two or more.
WITH landed AS (
  SELECT * FROM report_payloads
  WHERE network = 'facebook'
), parsed AS (
  SELECT *, json_valid(body) AS valid FROM landed
), paged AS (
  SELECT *, CASE WHEN valid THEN CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data[*]') END END AS recs FROM parsed
), facts AS (
  SELECT *, recs IS NOT NULL AS has_key,
         coalesce(list_bool_or(list_transform(recs, lambda r: (json_extract_string(r, '$.frequency') IS NOT NULL AND NOT coalesce(regexp_full_match(json_extract_string(r, '$.frequency'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), FALSE)) OR (json_extract_string(r, '$.impressions') IS NOT NULL AND NOT coalesce(regexp_full_match(json_extract_string(r, '$.impressions'), '[+-]?[0-9]+'), FALSE)) OR (json_extract_string(r, '$.clicks') IS NOT NULL AND NOT coalesce(regexp_full_match(json_extract_string(r, '$.clicks'), '[+-]?[0-9]+'), FALSE)) OR (json_extract_string(r, '$.reach') IS NOT NULL AND NOT coalesce(regexp_full_match(json_extract_string(r, '$.reach'), '[+-]?[0-9]+'), FALSE)) OR (json_extract_string(r, '$.spend') IS NOT NULL AND NOT coalesce(regexp_full_match(json_extract_string(r, '$.spend'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), FALSE)) OR coalesce(json_extract_string(r, '$.date_start') <> strftime(report_date, '%Y-%m-%d'), TRUE))), FALSE) AS bad_record,
         CASE WHEN recs IS NULL THEN 0 ELSE coalesce(len(recs), 0) END AS units
  FROM paged
), per_page AS (
  SELECT network, account, report_date, fetched_at, page, min(delivery_id) AS delivery_id,
         count(DISTINCT md5(body)) AS bodies, bool_or(NOT valid) AS malformed, bool_and(has_key) AS has_key,
         bool_or(bad_record) AS bad_record, max(units) AS units
  FROM facts GROUP BY ALL
), fetches AS (
  SELECT network, account, report_date, fetched_at,
         NOT bool_or(malformed) AND bool_and(has_key) AND max(bodies) = 1 AND NOT bool_or(bad_record) AND sum(units) > 0 AS good
  FROM per_page GROUP BY ALL
), good_pages AS (
  SELECT p.account, p.report_date, p.fetched_at, l.body
  FROM per_page p JOIN fetches f USING (network, account, report_date, fetched_at)
  JOIN landed l ON l.delivery_id = p.delivery_id
  WHERE f.good
), spend AS (
  SELECT account, report_date, fetched_at,
         sum(CASE WHEN regexp_full_match(json_extract_string(r, '$.spend'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  THEN TRY_CAST(json_extract_string(r, '$.spend') AS DECIMAL(18,4)) END) AS spend
  FROM (SELECT account, report_date, fetched_at, unnest(json_extract(body, '$.data[*]')) AS r FROM good_pages)
  GROUP BY ALL
), per_fetch AS (
  SELECT f.account, f.report_date, f.fetched_at, s.spend
  FROM fetches f LEFT JOIN spend s USING (account, report_date, fetched_at) WHERE f.good
)
SELECT account, report_date, count(*) AS fetches, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       CAST(arg_min(spend, fetched_at) AS DECIMAL(38,4)) AS first_spend, CAST(arg_max(spend, fetched_at) AS DECIMAL(38,4)) AS last_spend,
       CAST(arg_max(spend, fetched_at) - arg_min(spend, fetched_at) AS DECIMAL(38,4)) AS change
FROM per_fetch GROUP BY account, report_date HAVING count(*) >= 2
