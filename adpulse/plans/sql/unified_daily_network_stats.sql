-- The four loaded stats tables as one daily table per network.
WITH u AS (
  SELECT date, network, CAST(spend AS DECIMAL(18,4)) AS spend, CAST(NULL AS BIGINT) AS installs, clicks, impressions FROM stats_facebook
  UNION ALL
  SELECT date, network, CAST(spend AS DECIMAL(18,4)), installs, clicks, CAST(NULL AS BIGINT) FROM stats_iron_source
  UNION ALL
  SELECT date, network, CAST(spend AS DECIMAL(18,4)), installCount, clickCount, CAST(NULL AS BIGINT) FROM stats_digital_turbine
  UNION ALL
  SELECT date, network, CAST(cost AS DECIMAL(18,4)), conversions, CAST(NULL AS BIGINT), CAST(NULL AS BIGINT) FROM stats_pinsight
)
SELECT date, network, count(*) AS rows, CAST(sum(spend) AS DECIMAL(38,4)) AS spend, CAST(sum(installs) AS BIGINT) AS installs,
       CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(impressions) AS BIGINT) AS impressions
FROM u GROUP BY date, network
