-- Staged TSV lines parsed into typed stats_facebook rows, with a reason for lines that cannot load.
WITH f AS (
  SELECT stage_file, line_no,
         regexp_extract_all(regexp_replace(line, '\r$', '') || chr(9), '("(?:[^"]|"")*"|[^\t]*)\t', 1) AS raw
  FROM tsv_stage_lines
), t AS (
  SELECT stage_file, line_no, len(raw) AS n,
         list_transform(raw, lambda x: CASE WHEN x = '\N' THEN NULL
                                       WHEN regexp_full_match(x, '"(?:[^"]|"")*"') THEN replace(substr(x, 2, length(x) - 2), '""', '"')
                                       ELSE x END) AS v
  FROM f
), typed AS (
  SELECT stage_file, line_no, n,
         CASE WHEN regexp_full_match(v[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(v[1], '%Y-%m-%d') AS DATE) END AS date,
         v[1] IS NULL OR (regexp_full_match(v[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(v[1], '%Y-%m-%d') IS NOT NULL) AS ok_date,
         v[2] AS network, TRUE AS ok_network,
         v[3] AS account_name, TRUE AS ok_account_name,
         v[4] AS account_id, TRUE AS ok_account_id,
         v[5] AS campaign_name, TRUE AS ok_campaign_name,
         v[6] AS campaign_id, TRUE AS ok_campaign_id,
         v[7] AS adset_name, TRUE AS ok_adset_name,
         v[8] AS adset_id, TRUE AS ok_adset_id,
         v[9] AS ad_name, TRUE AS ok_ad_name,
         v[10] AS ad_id, TRUE AS ok_ad_id,
         CASE WHEN regexp_full_match(v[11], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(v[11] AS DOUBLE) END AS frequency,
         v[11] IS NULL OR (regexp_full_match(v[11], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(v[11] AS DOUBLE) IS NOT NULL) AS ok_frequency,
         CASE WHEN regexp_full_match(v[12], '[+-]?[0-9]+') THEN TRY_CAST(v[12] AS BIGINT) END AS impressions,
         v[12] IS NULL OR (regexp_full_match(v[12], '[+-]?[0-9]+') AND TRY_CAST(v[12] AS BIGINT) IS NOT NULL) AS ok_impressions,
         CASE WHEN regexp_full_match(v[13], '[+-]?[0-9]+') THEN TRY_CAST(v[13] AS BIGINT) END AS clicks,
         v[13] IS NULL OR (regexp_full_match(v[13], '[+-]?[0-9]+') AND TRY_CAST(v[13] AS BIGINT) IS NOT NULL) AS ok_clicks,
         CASE WHEN regexp_full_match(v[14], '[+-]?[0-9]+') THEN TRY_CAST(v[14] AS BIGINT) END AS reach,
         v[14] IS NULL OR (regexp_full_match(v[14], '[+-]?[0-9]+') AND TRY_CAST(v[14] AS BIGINT) IS NOT NULL) AS ok_reach,
         CASE WHEN regexp_full_match(v[15], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(v[15] AS DECIMAL(18,4)) END AS spend,
         v[15] IS NULL OR (regexp_full_match(v[15], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(v[15] AS DECIMAL(18,4)) IS NOT NULL) AS ok_spend
  FROM t
), e AS (
  SELECT *, CASE WHEN n <> 15 THEN 'field_count' WHEN NOT (ok_date AND ok_network AND ok_account_name AND ok_account_id AND ok_campaign_name AND ok_campaign_id AND ok_adset_name AND ok_adset_id AND ok_ad_name AND ok_ad_id AND ok_frequency AND ok_impressions AND ok_clicks AND ok_reach AND ok_spend) THEN 'bad_value' END AS error FROM typed
)
SELECT stage_file, line_no,
       CASE WHEN error IS NULL THEN date END AS date,
       CASE WHEN error IS NULL THEN network END AS network,
       CASE WHEN error IS NULL THEN account_name END AS account_name,
       CASE WHEN error IS NULL THEN account_id END AS account_id,
       CASE WHEN error IS NULL THEN campaign_name END AS campaign_name,
       CASE WHEN error IS NULL THEN campaign_id END AS campaign_id,
       CASE WHEN error IS NULL THEN adset_name END AS adset_name,
       CASE WHEN error IS NULL THEN adset_id END AS adset_id,
       CASE WHEN error IS NULL THEN ad_name END AS ad_name,
       CASE WHEN error IS NULL THEN ad_id END AS ad_id,
       CASE WHEN error IS NULL THEN frequency END AS frequency,
       CASE WHEN error IS NULL THEN impressions END AS impressions,
       CASE WHEN error IS NULL THEN clicks END AS clicks,
       CASE WHEN error IS NULL THEN reach END AS reach,
       CASE WHEN error IS NULL THEN spend END AS spend,
       error
FROM e
