-- The best ad sets for every run date in [start, end], ranked per run date.
WITH runs AS (
  SELECT CAST(d AS DATE) AS run_date FROM generate_series(DATE '${start}', DATE '${end}', INTERVAL 1 DAY) s(d)
), r AS (
  SELECT date, network, campaign_name, coalesce(adset_name, '-') AS adset_name, spend,
         CASE WHEN regexp_full_match(installs, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(installs, E' \t\n\r\f') AS DOUBLE) END AS inst,
         CASE WHEN regexp_full_match(total_predicted_value, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(total_predicted_value, E' \t\n\r\f') AS DOUBLE) END AS pv
  FROM network_funnel WHERE network IS NOT NULL AND campaign_name IS NOT NULL
), g AS (
  SELECT run_date, network, campaign_name, adset_name,
         CAST(coalesce(sum(spend), 0) AS DECIMAL(28,2)) AS spend,
         coalesce(sum(inst), 0) AS installs,
         coalesce(sum(pv), 0) AS predicted_value
  FROM runs JOIN r ON r.date BETWEEN run_date - 14 AND run_date - 6
  GROUP BY run_date, network, campaign_name, adset_name
), m AS (
  SELECT run_date, network, campaign_name, adset_name, spend, installs,
         CAST(spend AS DOUBLE) / NULLIF(installs, 0) AS cpi,
         predicted_value * ${ltv_factor} / NULLIF(installs, 0) AS ultv,
         predicted_value * ${ltv_factor} / NULLIF(installs, 0) - CAST(spend AS DOUBLE) / NULLIF(installs, 0) AS roas
  FROM g WHERE installs > ${min_installs}
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY run_date ORDER BY roas DESC, network, campaign_name, adset_name) AS INTEGER) AS rank
  FROM m
)
SELECT run_date, rank, network, campaign_name, adset_name, spend, cpi, ultv, roas FROM ranked WHERE rank <= ${k}
