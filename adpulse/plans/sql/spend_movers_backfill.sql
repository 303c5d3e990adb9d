-- The spend movers for every run date in [start, end], ranked per run date.
WITH runs AS (
  SELECT CAST(d AS DATE) AS run_date FROM generate_series(DATE '${start}', DATE '${end}', INTERVAL 1 DAY) s(d)
), r AS (
  SELECT network, campaign_name, coalesce(adset_name, '-') AS adset_name, date, coalesce(spend, 0) AS s
  FROM network_funnel WHERE network IS NOT NULL AND campaign_name IS NOT NULL
), g AS (
  SELECT run_date, network, campaign_name, adset_name,
         CAST(sum(CASE WHEN date = run_date - 1 THEN s END) AS DECIMAL(28,2)) AS spend_prev,
         CAST(sum(CASE WHEN date = run_date THEN s END) AS DECIMAL(28,2)) AS spend_curr
  FROM runs JOIN r ON r.date BETWEEN run_date - 1 AND run_date
  GROUP BY run_date, network, campaign_name, adset_name
), ranked AS (
  SELECT *, CAST(spend_curr - spend_prev AS DECIMAL(29,2)) AS change,
         CAST(row_number() OVER (PARTITION BY run_date ORDER BY abs(spend_curr - spend_prev) DESC NULLS LAST,
              spend_curr - spend_prev DESC NULLS LAST, network, campaign_name, adset_name) AS INTEGER) AS rank
  FROM g
)
SELECT run_date, rank, network, campaign_name, adset_name, spend_prev, spend_curr, change
FROM ranked WHERE rank <= ${k}
