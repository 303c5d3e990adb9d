-- Daily spend, installs and cpi per network and campaign.
WITH g AS (
  SELECT date, network, campaign_name, count(*) AS rows, count(DISTINCT adset_name) AS adsets,
         CAST(sum(spend) AS DECIMAL(28,2)) AS spend,
         sum(CASE WHEN regexp_full_match(installs, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(installs, E' \t\n\r\f') AS DOUBLE) END) AS installs
  FROM network_funnel GROUP BY date, network, campaign_name
)
SELECT *, CAST(spend AS DOUBLE) / NULLIF(installs, 0) AS cpi FROM g
