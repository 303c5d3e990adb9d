-- Data-quality counts per day and network.
WITH per_row AS (
  SELECT date, network, campaign_name, adset_name, spend, installs, d7_retained, total_predicted_value, loaded_at,
         count(*) AS n
  FROM network_funnel GROUP BY ALL
)
SELECT date, network,
       CAST(sum(n) AS BIGINT) AS rows,
       CAST(sum(CASE WHEN installs IS NULL THEN n ELSE 0 END) AS BIGINT) AS installs_null,
       CAST(sum(CASE WHEN regexp_full_match(installs, '[+-]?[0-9]+') THEN n ELSE 0 END) AS BIGINT) AS installs_strict,
       CAST(sum(CASE WHEN installs IS NOT NULL AND NOT regexp_full_match(installs, '[+-]?[0-9]+')
                      AND regexp_full_match(installs, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN n ELSE 0 END) AS BIGINT) AS installs_lenient_only,
       CAST(sum(CASE WHEN installs IS NOT NULL AND NOT regexp_full_match(installs, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN n ELSE 0 END) AS BIGINT) AS installs_invalid,
       CAST(sum(CASE WHEN total_predicted_value IS NOT NULL AND NOT regexp_full_match(total_predicted_value, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN n ELSE 0 END) AS BIGINT) AS predicted_invalid,
       CAST(sum(CASE WHEN spend IS NULL THEN n ELSE 0 END) AS BIGINT) AS spend_null,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows
FROM per_row GROUP BY date, network
