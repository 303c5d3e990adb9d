-- One row per (campaign record, country child) of each ironSource page; no child gives one row of NULLs.
WITH p AS (
  SELECT delivery_id, report_date, json_extract(body, '$.data[*]') AS recs FROM report_payloads
  WHERE network = 'iron_source' AND (CASE WHEN json_valid(body) THEN json_type(body, '$.data') END) = 'ARRAY'
), r AS (
  SELECT delivery_id, report_date, unnest(recs) AS cmp, generate_subscripts(recs, 1) - 1 AS record_index FROM p
), k AS (
  SELECT *, CASE WHEN json_type(cmp, '$.data') = 'ARRAY' THEN json_extract(cmp, '$.data[*]') END AS kids FROM r
), c AS (
  SELECT *, unnest(CASE WHEN coalesce(len(kids), 0) > 0 THEN range(len(kids)) ELSE [NULL] END) AS child_index FROM k
), x AS (SELECT *, kids[child_index + 1] AS rec FROM c)
SELECT delivery_id, CAST(record_index AS INTEGER) AS record_index, CAST(child_index AS INTEGER) AS child_index,
       report_date AS date, 'iron_source' AS network,
       json_extract_string(cmp, '$.campaign_name') AS campaign_name,
       CAST(CASE WHEN regexp_full_match(json_extract_string(cmp, '$.campaign_id'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(cmp, '$.campaign_id') AS BIGINT) END AS VARCHAR) AS campaign_id,
       CAST(CASE WHEN regexp_full_match(json_extract_string(rec, '$.expense'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(json_extract_string(rec, '$.expense') AS DECIMAL(30,4)) END / 100 AS DECIMAL(18,4)) AS spend,
       CASE WHEN regexp_full_match(json_extract_string(rec, '$.conversions'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$.conversions') AS BIGINT) END AS conversions,
       CASE WHEN regexp_full_match(json_extract_string(rec, '$.clicks'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$.clicks') AS BIGINT) END AS clicks,
       CASE WHEN regexp_full_match(json_extract_string(rec, '$.installs'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$.installs') AS BIGINT) END AS installs,
       json_extract_string(rec, '$.country_code') AS country_code
FROM x
