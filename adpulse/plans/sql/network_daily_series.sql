-- Daily spend, lenient installs, retention and predicted value per network, with ratios.
WITH g AS (
  SELECT date, network, count(*) AS rows,
         CAST(sum(spend) AS DECIMAL(28,2)) AS spend,
         sum(CASE WHEN regexp_full_match(installs, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(installs, E' \t\n\r\f') AS DOUBLE) END) AS installs,
         sum(CASE WHEN regexp_full_match(d7_retained, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(d7_retained, E' \t\n\r\f') AS DOUBLE) END) AS d7_retained,
         sum(CASE WHEN regexp_full_match(total_predicted_value, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN CAST(trim(total_predicted_value, E' \t\n\r\f') AS DOUBLE) END) AS predicted_value
  FROM network_funnel GROUP BY date, network
)
SELECT date, network, rows, spend, installs, d7_retained, predicted_value,
       CAST(spend AS DOUBLE) / NULLIF(installs, 0) AS cpi,
       d7_retained / NULLIF(installs, 0) AS d7_rr,
       predicted_value * ${ltv_factor} / NULLIF(installs, 0) AS ultv,
       predicted_value * ${ltv_factor} / NULLIF(installs, 0) - CAST(spend AS DOUBLE) / NULLIF(installs, 0) AS roas
FROM g
