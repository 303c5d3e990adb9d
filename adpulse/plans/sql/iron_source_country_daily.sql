-- Daily ironSource spend, installs and cpi per country.
WITH g AS (
  SELECT date, country_code, count(*) AS rows, count(DISTINCT campaign_id) AS campaigns,
         CAST(sum(spend) AS DECIMAL(28,4)) AS spend,
         CAST(sum(installs) AS BIGINT) AS installs,
         CAST(sum(clicks) AS BIGINT) AS clicks,
         CAST(sum(conversions) AS BIGINT) AS conversions
  FROM stats_iron_source GROUP BY date, country_code
)
SELECT *, CAST(spend AS DOUBLE) / NULLIF(installs, 0) AS cpi FROM g
