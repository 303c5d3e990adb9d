-- One row per (performance record, campaign, country) of each Digital Turbine page; both payload forms.
WITH p AS (
  SELECT delivery_id, report_date,
         CASE json_type(body, '$.performance') WHEN 'ARRAY' THEN json_extract(body, '$.performance[*]')
              WHEN 'OBJECT' THEN [json_extract(body, '$.performance')] END AS perfs
  FROM report_payloads WHERE network = 'digital_turbine' AND json_valid(body)
), pf AS (
  SELECT delivery_id, report_date, unnest(perfs) AS perf, generate_subscripts(perfs, 1) - 1 AS perf_index FROM p
), cm AS (
  SELECT *, CASE WHEN json_type(perf, '$.campaigns') = 'ARRAY' THEN json_extract(perf, '$.campaigns[*]') END AS cmps FROM pf
), c1 AS (
  SELECT delivery_id, report_date, perf_index, unnest(cmps) AS cmp, generate_subscripts(cmps, 1) - 1 AS campaign_index FROM cm
), c2 AS (
  SELECT *, CASE WHEN json_type(cmp, '$.countries') = 'ARRAY' THEN json_extract(cmp, '$.countries[*]') END AS countries FROM c1
), c3 AS (
  SELECT *, unnest(CASE WHEN coalesce(len(countries), 0) > 0 THEN range(len(countries)) ELSE [NULL] END) AS country_index FROM c2
), x AS (SELECT *, countries[country_index + 1] AS rec FROM c3)
SELECT delivery_id, CAST(perf_index AS INTEGER) AS perf_index,
       CAST(campaign_index AS INTEGER) AS campaign_index, CAST(country_index AS INTEGER) AS country_index,
       report_date AS date, 'digital_turbine' AS network,
       json_extract_string(cmp, '$.campaignName') AS campaignName,
       CAST(CASE WHEN regexp_full_match(json_extract_string(cmp, '$.campaignId'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(cmp, '$.campaignId') AS BIGINT) END AS VARCHAR) AS campaignId,
       CASE WHEN regexp_full_match(json_extract_string(rec, '$.spend'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(json_extract_string(rec, '$.spend') AS DECIMAL(18,4)) END AS spend,
       CASE WHEN regexp_full_match(json_extract_string(rec, '$.installCount'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$.installCount') AS BIGINT) END AS installCount,
       CASE WHEN regexp_full_match(json_extract_string(rec, '$.preloadCount'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$.preloadCount') AS BIGINT) END AS preloadCount,
       CASE WHEN regexp_full_match(json_extract_string(rec, '$.clickCount'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(rec, '$.clickCount') AS BIGINT) END AS clickCount,
       json_extract_string(rec, '$.countryCode') AS countryCode,
       CASE WHEN regexp_full_match(json_extract_string(rec, '$.cpi'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(json_extract_string(rec, '$.cpi') AS DECIMAL(18,4)) END AS cpi,
       CASE WHEN regexp_full_match(json_extract_string(rec, '$.ctr'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(json_extract_string(rec, '$.ctr') AS DOUBLE) END AS ctr
FROM x
