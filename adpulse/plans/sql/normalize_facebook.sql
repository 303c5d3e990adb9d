-- One typed row per element of each facebook page's 'data' list.
WITH p AS (
  SELECT delivery_id, json_extract(body, '$.data[*]') AS recs FROM report_payloads
  WHERE network = 'facebook' AND (CASE WHEN json_valid(body) THEN json_type(body, '$.data') END) = 'ARRAY'
), r AS (
  SELECT delivery_id, unnest(recs) AS rec, generate_subscripts(recs, 1) - 1 AS record_index FROM p
)
SELECT delivery_id, CAST(record_index AS INTEGER) AS record_index,
       CAST(try_strptime(json_extract_string(rec, '$.date_start'), '%Y-%m-%d') AS DATE) AS date,
       'facebook' AS network,
       json_extract_string(rec, '$.account_name') AS account_name,
       json_extract_string(rec, '$.account_id') AS account_id,
       json_extract_string(rec, '$.campaign_name') AS campaign_name,
       json_extract_string(rec, '$.campaign_id') AS campaign_id,
       json_extract_string(rec, '$.adset_name') AS adset_name,
       json_extract_string(rec, '$.adset_id') AS adset_id,
       json_extract_string(rec, '$.ad_name') AS ad_name,
       json_extract_string(rec, '$.ad_id') AS ad_id,
       CASE WHEN regexp_full_match(json_extract_string(rec, '$.frequency'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(json_extract_string(rec, '$.frequency') AS DOUBLE) END AS frequency,
       CASE WHEN regexp_full_match(json_extract_string(rec, '$.impressions'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$.impressions') AS BIGINT) END AS impressions,
       CASE WHEN regexp_full_match(json_extract_string(rec, '$.clicks'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$.clicks') AS BIGINT) END AS clicks,
       CASE WHEN regexp_full_match(json_extract_string(rec, '$.reach'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$.reach') AS BIGINT) END AS reach,
       CASE WHEN regexp_full_match(json_extract_string(rec, '$.spend'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(json_extract_string(rec, '$.spend') AS DECIMAL(18,4)) END AS spend
FROM r
