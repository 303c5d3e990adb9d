-- Days on which a campaign's spend lies far from the median of that weekday in the weeks before.
WITH daily AS (
  SELECT network, campaign_name, date, coalesce(sum(spend), 0) AS spend
  FROM network_funnel WHERE network IS NOT NULL AND campaign_name IS NOT NULL GROUP BY ALL
), span AS (
  SELECT network, campaign_name, unnest(generate_series(min(date), (SELECT max(date) FROM network_funnel), INTERVAL 1 DAY))::DATE AS date
  FROM daily GROUP BY network, campaign_name
), days AS (
  SELECT s.*, CAST(coalesce(d.spend, 0) AS DECIMAL(28,2)) AS spend FROM span s LEFT JOIN daily d USING (network, campaign_name, date)
), past AS (
  SELECT x.date, x.network, x.campaign_name, x.spend, p.spend AS value,
         CAST(median(CAST(p.spend AS DECIMAL(28,4))) OVER (PARTITION BY x.network, x.campaign_name, x.date) AS DECIMAL(28,4)) AS baseline
  FROM days x JOIN days p ON p.network = x.network AND p.campaign_name = x.campaign_name
    AND p.date < x.date AND x.date - p.date <= 7 * ${weeks} AND (x.date - p.date) % 7 = 0
), judged AS (
  SELECT date, network, campaign_name, spend, baseline, median(CAST(abs(value - baseline) AS DECIMAL(28,4))) AS deviation
  FROM past GROUP BY date, network, campaign_name, spend, baseline HAVING count(*) >= 4
)
SELECT date, network, campaign_name, spend, CAST(baseline AS DOUBLE) AS baseline, CAST(deviation AS DOUBLE) AS deviation
FROM judged WHERE abs(spend - baseline) > ${k} * deviation
