-- One row per Pinsight record: money and grouped counts parsed from text, with an error for bad text.
WITH p AS (
  SELECT delivery_id, report_date, json_extract(body, '$.data[*]') AS recs FROM report_payloads
  WHERE network = 'pinsight' AND (CASE WHEN json_valid(body) THEN json_type(body, '$.data') END) = 'ARRAY'
), r AS (
  SELECT delivery_id, report_date, unnest(recs) AS rec, generate_subscripts(recs, 1) - 1 AS record_index FROM p
), t AS (
  SELECT delivery_id, record_index, report_date,
         json_extract_string(rec, '$.cost') AS cost_text,
         json_extract_string(rec, '$.conversions') AS conv_text,
         regexp_replace(json_extract_string(rec, '$.cost'), '[$,]', '', 'g') AS cost_clean,
         regexp_replace(json_extract_string(rec, '$.conversions'), ',', '', 'g') AS conv_clean
  FROM r
), v AS (
  SELECT *, CASE WHEN regexp_full_match(cost_clean, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(cost_clean AS DECIMAL(18,4)) END AS cost,
            CASE WHEN regexp_full_match(conv_clean, '[+-]?[0-9]+') THEN TRY_CAST(conv_clean AS BIGINT) END AS conversions
  FROM t
)
SELECT delivery_id, CAST(record_index AS INTEGER) AS record_index, report_date AS date, 'pinsight' AS network,
       cost, conversions,
       CASE WHEN cost_text IS NOT NULL AND cost IS NULL THEN 'bad_cost'
            WHEN conv_text IS NOT NULL AND conversions IS NULL THEN 'bad_conversions' END AS error
FROM v
