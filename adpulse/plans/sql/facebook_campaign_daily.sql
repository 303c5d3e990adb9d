-- Daily facebook delivery and spend per account and campaign.
WITH g AS (
  SELECT date, account_id, campaign_id, count(DISTINCT ad_id) AS ads, count(*) AS rows,
         CAST(sum(spend) AS DECIMAL(28,4)) AS spend,
         CAST(sum(impressions) AS BIGINT) AS impressions,
         CAST(sum(clicks) AS BIGINT) AS clicks,
         CAST(sum(reach) AS BIGINT) AS reach
  FROM stats_facebook GROUP BY date, account_id, campaign_id
)
SELECT *, CAST(clicks AS DOUBLE) / NULLIF(impressions, 0) AS ctr, CAST(spend AS DOUBLE) / NULLIF(clicks, 0) AS cpc FROM g
