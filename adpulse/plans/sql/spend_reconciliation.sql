-- Daily funnel spend per network against the spend loaded from the network's own report.
WITH f AS (
  SELECT date, network, CAST(sum(spend) AS DECIMAL(38,2)) AS funnel_spend FROM network_funnel
  WHERE network IN ('facebook', 'iron_source', 'digital_turbine', 'pinsight') GROUP BY date, network
), s AS (
  SELECT date, 'facebook' AS network, CAST(sum(spend) AS DECIMAL(38,4)) AS stats_spend FROM stats_facebook GROUP BY date
  UNION ALL SELECT date, 'iron_source', CAST(sum(spend) AS DECIMAL(38,4)) FROM stats_iron_source GROUP BY date
  UNION ALL SELECT date, 'digital_turbine', CAST(sum(spend) AS DECIMAL(38,4)) FROM stats_digital_turbine GROUP BY date
  UNION ALL SELECT date, 'pinsight', CAST(sum(cost) AS DECIMAL(38,4)) FROM stats_pinsight GROUP BY date
)
SELECT coalesce(f.date, s.date) AS date, coalesce(f.network, s.network) AS network, funnel_spend, stats_spend,
       CAST(funnel_spend - stats_spend AS DECIMAL(38,4)) AS difference
FROM f FULL OUTER JOIN s ON f.date = s.date AND f.network = s.network
