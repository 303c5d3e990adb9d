-- Spend per ad set for each of the fifteen days D, D-1, ..., D-14.
SELECT network, campaign_name, coalesce(adset_name, '-') AS adset_name,
       CAST(sum(CASE WHEN date = DATE '${day}' - 0 THEN coalesce(spend, 0) END) AS DECIMAL(28,2)) AS spend_d0,
       CAST(sum(CASE WHEN date = DATE '${day}' - 1 THEN coalesce(spend, 0) END) AS DECIMAL(28,2)) AS spend_d1,
       CAST(sum(CASE WHEN date = DATE '${day}' - 2 THEN coalesce(spend, 0) END) AS DECIMAL(28,2)) AS spend_d2,
       CAST(sum(CASE WHEN date = DATE '${day}' - 3 THEN coalesce(spend, 0) END) AS DECIMAL(28,2)) AS spend_d3,
       CAST(sum(CASE WHEN date = DATE '${day}' - 4 THEN coalesce(spend, 0) END) AS DECIMAL(28,2)) AS spend_d4,
       CAST(sum(CASE WHEN date = DATE '${day}' - 5 THEN coalesce(spend, 0) END) AS DECIMAL(28,2)) AS spend_d5,
       CAST(sum(CASE WHEN date = DATE '${day}' - 6 THEN coalesce(spend, 0) END) AS DECIMAL(28,2)) AS spend_d6,
       CAST(sum(CASE WHEN date = DATE '${day}' - 7 THEN coalesce(spend, 0) END) AS DECIMAL(28,2)) AS spend_d7,
       CAST(sum(CASE WHEN date = DATE '${day}' - 8 THEN coalesce(spend, 0) END) AS DECIMAL(28,2)) AS spend_d8,
       CAST(sum(CASE WHEN date = DATE '${day}' - 9 THEN coalesce(spend, 0) END) AS DECIMAL(28,2)) AS spend_d9,
       CAST(sum(CASE WHEN date = DATE '${day}' - 10 THEN coalesce(spend, 0) END) AS DECIMAL(28,2)) AS spend_d10,
       CAST(sum(CASE WHEN date = DATE '${day}' - 11 THEN coalesce(spend, 0) END) AS DECIMAL(28,2)) AS spend_d11,
       CAST(sum(CASE WHEN date = DATE '${day}' - 12 THEN coalesce(spend, 0) END) AS DECIMAL(28,2)) AS spend_d12,
       CAST(sum(CASE WHEN date = DATE '${day}' - 13 THEN coalesce(spend, 0) END) AS DECIMAL(28,2)) AS spend_d13,
       CAST(sum(CASE WHEN date = DATE '${day}' - 14 THEN coalesce(spend, 0) END) AS DECIMAL(28,2)) AS spend_d14
FROM network_funnel
WHERE date BETWEEN DATE '${day}' - 14 AND DATE '${day}' AND network IS NOT NULL AND campaign_name IS NOT NULL
GROUP BY network, campaign_name, coalesce(adset_name, '-')
