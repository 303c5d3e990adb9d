-- The k ad sets whose spend changed most from D-1 to D.
WITH r AS (
  SELECT network, campaign_name, coalesce(adset_name, '-') AS adset_name, date, coalesce(spend, 0) AS s
  FROM network_funnel
  WHERE date BETWEEN DATE '${day}' - 1 AND DATE '${day}' AND network IS NOT NULL AND campaign_name IS NOT NULL
), g AS (
  SELECT network, campaign_name, adset_name,
         CAST(sum(CASE WHEN date = DATE '${day}' - 1 THEN s END) AS DECIMAL(28,2)) AS spend_prev,
         CAST(sum(CASE WHEN date = DATE '${day}' THEN s END) AS DECIMAL(28,2)) AS spend_curr
  FROM r GROUP BY network, campaign_name, adset_name
)
SELECT network, campaign_name, adset_name, spend_prev, spend_curr,
       CAST(spend_curr - spend_prev AS DECIMAL(29,2)) AS change
FROM g
ORDER BY abs(spend_curr - spend_prev) DESC NULLS LAST, spend_curr - spend_prev DESC NULLS LAST,
         network, campaign_name, adset_name
LIMIT ${k}
